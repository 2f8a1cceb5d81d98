SELECT ts, symbol, close_24h, base_volume_24h, quote_volume_24h, open_24h, high_24h, low_24h
FROM <<table_ticks>>
WHERE symbol IS NOT NULL AND close_24h IS NOT NULL
