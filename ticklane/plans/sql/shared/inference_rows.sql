-- The inference rows of `history`.
WITH ticks AS (FROM history WHERE ts >= TIMESTAMPTZ '2024-12-30 06:00:00+00')
SELECT ts, symbol, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg
FROM <<tick_features>>
WHERE complete
