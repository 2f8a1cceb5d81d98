SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    symbol,
    count(*) AS n_ticks,
    count(close_24h) AS n_prices,
    avg(close_24h) AS avg_price
FROM <<lake_ticks>>
WHERE t_ms IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
