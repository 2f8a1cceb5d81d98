SELECT
    time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    outcome,
    count(*) AS n_frames,
    CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS n_bytes
FROM <<classified_frames>>
GROUP BY ALL
