-- Timed ticks with a positive close, and the returns between them.
WITH ticks AS (FROM market_ticks WHERE ts IS NOT NULL AND close_24h > 0)
FROM <<tick_features>>
