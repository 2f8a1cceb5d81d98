WITH elements AS (
    SELECT *, '' AS raw_volume, '' AS raw_quantity, '' AS raw_open, '' AS raw_high, '' AS raw_low
    FROM <<normalized_elements>>
),
seen AS (
    SELECT *, TIMESTAMPTZ '2025-01-01 06:00:00+00' AS window_ts
    FROM <<typed_elements>>
    WHERE received_at >= window_ts - INTERVAL 10 MINUTE
),
changes AS <<received_changes>>
FROM <<ranking>>
