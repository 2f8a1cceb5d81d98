WITH ticks AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start
    FROM <<lake_ticks>>
    WHERE t_ms IS NOT NULL
)
(
    SELECT 'recent_prices' AS panel, received_at AS ts, symbol, close_24h AS price
    FROM ticks
    WHERE received_at > TIMESTAMPTZ '2025-01-01 05:50:00+00'
    ORDER BY received_at DESC, symbol NULLS FIRST, price NULLS FIRST
    LIMIT 50
)
UNION ALL
SELECT 'recent_minute_prices', minute_start, symbol, avg(close_24h)
FROM ticks
WHERE received_at BETWEEN TIMESTAMPTZ '2025-01-01 05:30:00+00'
    AND TIMESTAMPTZ '2025-01-01 06:00:00+00'
GROUP BY ALL
UNION ALL
SELECT 'symbol_minute_stats', minute_start, symbol, avg(close_24h)
FROM ticks
WHERE symbol = 'BTCUSDT'
GROUP BY ALL
