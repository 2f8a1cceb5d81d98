SELECT received_at AS ts, symbol, close_24h AS close_price
FROM <<table_ticks>>
WHERE received_at > TIMESTAMPTZ '2025-01-01 05:50:00+00'
ORDER BY received_at DESC, symbol NULLS FIRST, close_price NULLS FIRST
LIMIT 50
