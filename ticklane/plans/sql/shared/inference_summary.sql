-- Per symbol of `history`, its ticks and the inference rows of the two days before `clock`'s now.
WITH ticks AS (FROM history WHERE ts >= (SELECT now FROM clock) - INTERVAL 48 HOUR),
features AS (
    SELECT
        symbol,
        count(*) AS n,
        max(ts) AS last_feature_ts,
        max(abs(ret_5m_back)) AS max_abs_return,
        avg(sma_10) AS avg_sma_10
    FROM <<tick_features>>
    WHERE complete
    GROUP BY symbol
),
viewed AS (
    SELECT symbol, count(*) AS n_ticks
    FROM history
    WHERE symbol IS NOT NULL AND close_24h IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, n_ticks, coalesce(n, 0) AS n_features, last_feature_ts, max_abs_return, avg_sma_10
FROM viewed LEFT JOIN features USING (symbol)
