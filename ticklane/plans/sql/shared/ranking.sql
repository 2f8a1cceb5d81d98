-- The five highest and five lowest `changes` of each `window_ts`.
SELECT
    symbol,
    pct_change,
    direction,
    row_number() OVER (
        PARTITION BY window_ts, direction
        ORDER BY if(direction = 'up', -1, 1) * pct_change NULLS LAST, symbol NULLS FIRST
    ) AS rank,
    window_ts,
    n_events
FROM (SELECT *, unnest(['up', 'down']) AS direction FROM changes)
QUALIFY rank <= 5
