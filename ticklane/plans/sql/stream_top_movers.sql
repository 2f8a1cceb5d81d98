WITH texts AS <<topic_texts>>,
seen AS (
    FROM (
        SELECT *, (SELECT make_timestamptz(max(t_ms) * 1000) FROM <<json_envelopes>>) AS window_ts
        FROM <<topic_ticks>>
    )
    WHERE received_at >= window_ts - INTERVAL 10 MINUTE
),
changes AS <<received_changes>>
FROM <<ranking>>
