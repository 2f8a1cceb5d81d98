WITH seen AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_ts
    FROM market_ticks
    WHERE close_24h > 0
)
SELECT window_ts AS window_start, * EXCLUDE (window_ts)
FROM <<event_changes>>
WHERE abs(pct_change) > 1
