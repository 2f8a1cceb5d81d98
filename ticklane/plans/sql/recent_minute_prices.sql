SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    symbol,
    avg(close_24h) AS avg_price
FROM <<table_ticks>>
WHERE received_at BETWEEN TIMESTAMPTZ '2025-01-01 05:30:00+00'
    AND TIMESTAMPTZ '2025-01-01 06:00:00+00'
GROUP BY ALL
