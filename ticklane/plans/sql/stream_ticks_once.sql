SELECT DISTINCT ts, symbol, close_24h, base_volume_24h, quote_volume_24h
FROM <<topic_ticks>>
WHERE symbol IS NOT NULL AND close_24h IS NOT NULL AND ts IS NOT NULL
