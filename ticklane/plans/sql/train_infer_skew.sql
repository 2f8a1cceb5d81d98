WITH marked AS (
    SELECT *, coalesce(ts >= TIMESTAMPTZ '2024-12-30 06:00:00+00', false) AS recent
    FROM market_ticks
),
older AS (SELECT symbol, count(*) AS n FROM marked WHERE NOT recent GROUP BY symbol),
train AS (WITH ticks AS (FROM marked) FROM <<tick_features>>),
infer AS (WITH ticks AS (FROM marked WHERE recent) FROM <<tick_features>>)
SELECT
    infer.symbol,
    infer.seq,
    infer.ts,
    infer.close_24h,
    train.ret_5m_back AS ret_train,
    infer.ret_5m_back AS ret_infer,
    train.sma_3 AS sma_3_train,
    infer.sma_3 AS sma_3_infer,
    train.sma_10 AS sma_10_train,
    infer.sma_10 AS sma_10_infer
FROM infer
JOIN older ON older.symbol = infer.symbol
JOIN train ON train.symbol = infer.symbol AND train.seq = older.n + infer.seq
WHERE infer.seq <= 9
