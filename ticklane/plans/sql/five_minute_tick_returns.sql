WITH ticks AS (SELECT symbol, ts, close_24h FROM market_ticks WHERE ts IS NOT NULL),
quotes AS (
    SELECT symbol, ts, min(close_24h) AS lowest, max(close_24h) AS highest
    FROM ticks
    GROUP BY ALL
)
SELECT
    ticks.*,
    CASE WHEN past.ts >= ticks.ts - INTERVAL 10 MINUTE THEN past.highest END AS past_close,
    CASE WHEN future.ts <= ticks.ts + INTERVAL 10 MINUTE THEN future.lowest END AS future_close,
    CASE WHEN close_24h * past_close > 0 THEN ln(close_24h / past_close) END AS ret_5m_back,
    CASE WHEN close_24h * future_close > 0 THEN ln(future_close / close_24h) END AS ret_5m_future
FROM ticks
ASOF LEFT JOIN quotes past ON past.symbol = ticks.symbol AND ticks.ts - INTERVAL 5 MINUTE >= past.ts
ASOF LEFT JOIN quotes future
    ON future.symbol = ticks.symbol AND ticks.ts + INTERVAL 5 MINUTE <= future.ts
