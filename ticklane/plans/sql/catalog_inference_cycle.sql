(
    WITH clock AS (SELECT TIMESTAMPTZ '2025-01-01 05:55:00+00' AS now),
    history AS (FROM <<table_ticks>> WHERE received_at < (SELECT now FROM clock))
    SELECT 1 AS cycle, * FROM <<inference_summary>>
)
UNION ALL
(
    WITH clock AS (SELECT TIMESTAMPTZ '2025-01-01 06:00:00+00' AS now),
    history AS <<table_ticks>>
    SELECT 2 AS cycle, * FROM <<inference_summary>>
)
