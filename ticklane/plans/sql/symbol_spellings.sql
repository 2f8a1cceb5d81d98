SELECT
    symbol,
    first(symbol) OVER (PARTITION BY lower(trim(symbol, ' ')) ORDER BY count(*) DESC, symbol)
        AS usual_symbol,
    count(*) AS n_ticks,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM market_ticks
GROUP BY symbol
QUALIFY symbol != usual_symbol
