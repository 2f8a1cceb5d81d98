SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    symbol,
    avg(close_24h) AS avg_price
FROM <<table_ticks>>
GROUP BY ALL
