SELECT symbol, ts, t_ms, close_24h AS close_price, count(*) OVER (PARTITION BY symbol) AS n_ticks
FROM <<topic_ticks>>
WHERE t_ms IS NOT NULL AND symbol IS NOT NULL AND close_24h IS NOT NULL AND ts IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, t_ms DESC, close_24h DESC)
