SELECT
    time_bucket(INTERVAL 1 MINUTE, ts) AS time_bucket,
    symbol,
    first(close_24h ORDER BY ts, close_24h) AS open_price,
    max(close_24h) AS high_price,
    min(close_24h) AS low_price,
    last(close_24h ORDER BY ts, close_24h) AS close_price,
    count(*) AS n_ticks
FROM market_ticks
WHERE ts IS NOT NULL
GROUP BY ALL
