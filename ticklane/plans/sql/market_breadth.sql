WITH seen AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_ts FROM market_ticks)
SELECT
    window_ts AS window_start,
    count(*) AS n_symbols,
    count(*) FILTER (pct_change > 0) AS n_up,
    count(*) FILTER (pct_change < 0) AS n_down,
    count(*) FILTER (pct_change = 0) AS n_flat,
    list(pct_change ORDER BY pct_change NULLS LAST)[(count(pct_change) + 1) // 2]
        AS median_pct_change
FROM <<event_changes>>
GROUP BY window_ts
