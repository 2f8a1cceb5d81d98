WITH history AS <<table_ticks>>, ticks AS (FROM history)
SELECT 'train' AS dataset, * FROM <<training_rows>>
UNION ALL
SELECT 'infer', *, NULL FROM <<inference_rows>>
