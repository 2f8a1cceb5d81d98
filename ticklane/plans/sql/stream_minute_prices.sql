SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    symbol,
    count(*) AS n_ticks,
    avg(close_24h) AS avg_price,
    avg(base_volume_24h) AS avg_volume
FROM <<topic_ticks>>
WHERE t_ms IS NOT NULL
GROUP BY ALL
