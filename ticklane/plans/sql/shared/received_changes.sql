-- Per `window_ts` and symbol of `seen`, the change from the first tick received to the last.
SELECT
    window_ts,
    symbol,
    avg(close_24h) AS avg_price,
    first(close_24h ORDER BY t_ms, event_ms NULLS FIRST, close_24h NULLS FIRST) AS first_price,
    last(close_24h ORDER BY t_ms, event_ms NULLS FIRST, close_24h NULLS FIRST) AS last_price,
    count(*) AS n_events,
    (last_price - first_price) / nullif(first_price, 0) * 100 AS pct_change
FROM seen
GROUP BY window_ts, symbol
