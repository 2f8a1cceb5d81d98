WITH seen AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_ts FROM market_ticks),
changes AS <<event_changes>>,
listed AS (
    SELECT
        *,
        lag(window_ts) OVER (PARTITION BY symbol, direction ORDER BY window_ts)
            IS DISTINCT FROM window_ts - INTERVAL 10 MINUTE AS enters
    FROM <<ranking>>
)
SELECT
    listed.window_ts AS window_start,
    direction,
    rank,
    listed.symbol,
    listed.pct_change,
    later.pct_change AS next_pct_change,
    1 + (
        epoch_ms(listed.window_ts) - max(epoch_ms(listed.window_ts)) FILTER (enters)
            OVER (PARTITION BY listed.symbol, direction ORDER BY listed.window_ts)
    ) // 600000 AS streak
FROM listed LEFT JOIN changes later
    ON later.symbol = listed.symbol AND later.window_ts = listed.window_ts + INTERVAL 10 MINUTE
