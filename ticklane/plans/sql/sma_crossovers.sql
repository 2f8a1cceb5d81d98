WITH ticks AS (FROM market_ticks WHERE ts IS NOT NULL)
SELECT symbol, seq, ts, close_24h, sma_3, sma_10, if(sma_3 > sma_10, 'up', 'down') AS direction
FROM <<tick_features>>
WHERE abs(sma_3 - sma_10) > 1e-9 * abs(sma_10)
QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY seq)
