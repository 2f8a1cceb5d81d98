WITH seen AS (
    FROM (
        SELECT
            *,
            time_bucket(INTERVAL 5 MINUTE, received_at) + to_minutes(unnest([0, 5, 10]))
                AS window_ts
        FROM <<table_ticks>>
    )
    WHERE received_at BETWEEN window_ts - INTERVAL 10 MINUTE AND window_ts
),
changes AS <<received_changes>>
FROM <<ranking>>
