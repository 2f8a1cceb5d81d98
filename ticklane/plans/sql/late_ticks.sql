SELECT
    symbol,
    t_ms,
    ts AS event_ts,
    max(event_ms) OVER (
        PARTITION BY symbol ORDER BY t_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - event_ms AS behind_ms
FROM <<table_ticks>>
WHERE symbol IS NOT NULL AND t_ms IS NOT NULL AND ts IS NOT NULL
QUALIFY behind_ms > 0
