SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    symbol,
    avg(close_24h) AS avg_close_price,
    avg(base_volume_24h) AS avg_volume
FROM <<table_ticks>>
WHERE symbol = 'BTCUSDT'
GROUP BY ALL
