WITH ticks AS (FROM market_ticks)
SELECT
    symbol, seq, ts, close_24h, prev_close, next_close, prev_quote_volume,
    ret_5m_back, ret_5m_future
FROM <<tick_features>>
