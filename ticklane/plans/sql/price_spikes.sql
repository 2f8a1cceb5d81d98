SELECT symbol, ts, close_24h, prev_close, next_close, 'spike' AS reason
FROM <<price_steps>>
WHERE (ret_5m_back > 0.05 AND ret_5m_future < -0.05)
    OR (ret_5m_back < -0.05 AND ret_5m_future > 0.05)
UNION ALL
SELECT symbol, ts, close_24h, NULL, NULL, 'non_positive'
FROM market_ticks
WHERE ts IS NOT NULL AND close_24h <= 0
