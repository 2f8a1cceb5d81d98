WITH ticks AS (FROM market_ticks)
SELECT
    symbol,
    count(*) AS n_ticks,
    count(*) FILTER (ret_5m_back IS NULL) AS n_no_back_return,
    count(*) FILTER (ret_5m_back IS NOT NULL AND vol_chg IS NULL) AS n_no_vol_chg,
    count(*) FILTER (complete AND ret_5m_future IS NULL) AS n_no_future_return,
    count(*) FILTER (complete AND target = 'SUBE') AS n_sube,
    count(*) FILTER (complete AND target = 'BAJA') AS n_baja,
    count(*) FILTER (complete AND ret_5m_future IS NOT NULL AND target IS NULL) AS n_dead_zone
FROM <<tick_features>>
GROUP BY symbol
