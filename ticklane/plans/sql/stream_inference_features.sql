WITH ticks AS (FROM market_ticks WHERE ts IS NOT NULL)
SELECT symbol, ts, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg
FROM <<tick_features>>
WHERE next_close IS NULL
