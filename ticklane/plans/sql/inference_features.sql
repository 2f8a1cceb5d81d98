WITH history AS (FROM market_ticks)
FROM <<inference_rows>>
