SELECT
    grain,
    time_bucket(to_minutes(width), ts) AS time_bucket,
    symbol,
    count(*) AS n_ticks,
    avg(close_24h) AS avg_close_price,
    avg(base_volume_24h) AS avg_volume
FROM (
    SELECT
        *,
        unnest(['minute', 'five_minutes', 'hour', 'day']) AS grain,
        unnest([1, 5, 60, 1440]) AS width
    FROM market_ticks
)
WHERE ts IS NOT NULL
GROUP BY ALL
