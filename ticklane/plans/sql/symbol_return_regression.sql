WITH pairs AS (
    SELECT
        symbol,
        ret_5m_back AS x,
        ret_5m_future AS y,
        sum(x * y) OVER w / nullif(sum(x * x) OVER w, 0) AS slope
    FROM <<price_steps>>
    WHERE prev_close IS NOT NULL AND next_close IS NOT NULL
    WINDOW w AS (PARTITION BY symbol)
)
SELECT
    symbol,
    count(*) AS n_pairs,
    slope,
    sqrt(avg((y - slope * x) ^ 2)) AS rmse,
    sqrt(avg(y ^ 2)) AS baseline_rmse
FROM pairs
GROUP BY symbol, slope
HAVING n_pairs >= 10
