WITH ticks AS (FROM market_ticks WHERE ts IS NOT NULL),
inputs AS (
    SELECT
        symbol,
        ts >= TIMESTAMPTZ '2024-12-30 06:00:00+00' AS is_recent,
        unnest(['ret_5m_back', 'sma_3_gap', 'sma_10_gap', 'vol_chg']) AS feature,
        unnest([ret_5m_back, sma_3 / close_24h - 1, sma_10 / close_24h - 1, vol_chg]) AS amount
    FROM <<tick_features>>
    WHERE complete
),
steps AS (
    SELECT
        symbol,
        feature,
        floor(asinh(amount / 0.0002) * 64 + 0.5) AS step,
        count(*) FILTER (NOT is_recent) AS n_before,
        count(*) FILTER (is_recent) AS n_after
    FROM inputs
    GROUP BY ALL
),
quintiles AS (
    SELECT
        *,
        sum(n_before) OVER (w ORDER BY step) - n_before / 2 AS middle_rank,
        least(4, floor(5 * middle_rank / nullif(sum(n_before) OVER w, 0))) AS quintile
    FROM steps
    WINDOW w AS (PARTITION BY symbol, feature)
),
bins AS (
    SELECT
        symbol,
        feature,
        sum(n_before) AS older,
        sum(n_after) AS recent,
        (older + 5e-1) / sum(older + 5e-1) OVER w AS older_share,
        (recent + 5e-1) / sum(recent + 5e-1) OVER w AS recent_share
    FROM quintiles
    GROUP BY symbol, feature, quintile
    WINDOW w AS (PARTITION BY symbol, feature)
),
every_input AS (
    SELECT
        symbol,
        unnest(['ret_5m_back', 'sma_3_gap', 'sma_10_gap', 'vol_chg']) AS feature,
        unnest([1, 2, 5, 1]) AS overlap
    FROM (SELECT DISTINCT symbol FROM market_ticks)
)
SELECT
    symbol,
    feature,
    CAST(coalesce(sum(older), 0) AS BIGINT) AS n_older,
    CAST(coalesce(sum(recent), 0) AS BIGINT) AS n_recent,
    CASE WHEN n_older > 0 AND n_recent > 0
        THEN sum((recent_share - older_share) * ln(recent_share / older_share)) END
            AS stability_index,
    1328e-2 * overlap * (1 / nullif(n_older, 0) + 1 / nullif(n_recent, 0)) AS noise_level,
    coalesce(stability_index > greatest(noise_level, 0.25), false) AS drifted
FROM every_input LEFT JOIN bins USING (symbol, feature)
GROUP BY symbol, feature, overlap
