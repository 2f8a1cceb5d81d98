WITH ticks AS (FROM market_ticks)
SELECT
    threshold_bp,
    symbol,
    count(*) FILTER (ret_5m_future > threshold_bp / 10000) AS n_sube,
    count(*) FILTER (ret_5m_future < -threshold_bp / 10000) AS n_baja,
    count(*) - n_sube - n_baja AS n_dead_zone,
    (n_sube + n_baja) / count(*) AS kept_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20]) AS threshold_bp FROM <<tick_features>>)
WHERE complete AND ret_5m_future IS NOT NULL
GROUP BY threshold_bp, symbol
