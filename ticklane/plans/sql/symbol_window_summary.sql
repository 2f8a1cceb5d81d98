WITH seen AS (
    SELECT *, TIMESTAMPTZ '2025-01-01 06:00:00+00' AS window_ts
    FROM <<table_ticks>>
    WHERE received_at >= window_ts - INTERVAL 10 MINUTE
)
SELECT * EXCLUDE (window_ts) FROM <<received_changes>>
