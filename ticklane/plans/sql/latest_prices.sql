SELECT received_at AS ts, symbol, close_24h AS close_price
FROM <<table_ticks>>
ORDER BY received_at DESC NULLS LAST, symbol NULLS FIRST, close_price NULLS FIRST
LIMIT 50
