WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 10 MINUTE AS opens
    FROM market_ticks
    WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts) AS session_no
    FROM marked
)
SELECT
    symbol,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) AS n_ticks,
    min(close_24h) AS low_price,
    max(close_24h) AS high_price
FROM numbered
GROUP BY symbol, session_no
