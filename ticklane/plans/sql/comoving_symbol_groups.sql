WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM <<hourly_correlations>>
    WHERE correlation >= 0.6
),
reach AS (
    SELECT symbol, symbol AS reached FROM market_ticks WHERE ts IS NOT NULL AND close_24h > 0
    UNION
    SELECT symbol, there FROM reach JOIN links ON here = reached
)
SELECT
    symbol,
    min(reached) AS group_symbol,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE here = symbol) AS n_links
FROM reach
GROUP BY symbol
