SELECT
    time_bucket(INTERVAL 250 MILLISECOND, received_at) AS window_start,
    count(*) AS n_frames,
    CAST(count(*) * 4 AS DOUBLE) AS frames_per_sec
FROM feed_frames
GROUP BY ALL
