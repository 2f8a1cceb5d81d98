-- Per `window_ts` and symbol of `seen`, the change from the earliest tick to the latest.
SELECT
    window_ts,
    symbol,
    first(close_24h ORDER BY ts, close_24h) AS first_price,
    last(close_24h ORDER BY ts, close_24h) AS last_price,
    (last_price - first_price) / nullif(first_price, 0) * 100 AS pct_change,
    count(*) AS n_events
FROM seen
WHERE ts IS NOT NULL
GROUP BY window_ts, symbol
