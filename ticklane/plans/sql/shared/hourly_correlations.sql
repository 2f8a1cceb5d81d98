-- The correlation of hourly returns for each pair of symbols with twelve shared hours.
WITH closes AS (
    SELECT
        symbol,
        epoch_ms(ts) // 3600000 AS hour_no,
        last(close_24h ORDER BY ts, close_24h) AS price
    FROM market_ticks
    WHERE ts IS NOT NULL AND close_24h > 0
    GROUP BY ALL
),
steps AS (
    SELECT cur.symbol, cur.hour_no, ln(cur.price / prev.price) AS step
    FROM closes cur JOIN closes prev ON prev.symbol = cur.symbol AND prev.hour_no = cur.hour_no - 1
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS n_hours,
    CASE WHEN min(a.step) < max(a.step) AND min(b.step) < max(b.step)
        THEN corr(a.step, b.step) END AS correlation
FROM steps a JOIN steps b ON a.hour_no = b.hour_no AND a.symbol < b.symbol
GROUP BY ALL
HAVING n_hours >= 12
