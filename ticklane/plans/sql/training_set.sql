WITH ticks AS (FROM market_ticks)
FROM <<training_rows>>
