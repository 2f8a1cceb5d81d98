SELECT
    received_at AS ts,
    symbol,
    close_24h AS close_price,
    open_24h AS open_price,
    high_24h AS high_price,
    low_24h AS low_price,
    base_volume_24h AS volume
FROM <<table_ticks>>
WHERE symbol = 'BTCUSDT'
ORDER BY received_at DESC NULLS LAST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST,
    7 NULLS FIRST
LIMIT 100
