-- The training rows of `ticks`.
SELECT
    ts, symbol, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg,
    target
FROM <<tick_features>>
WHERE complete AND target IS NOT NULL
