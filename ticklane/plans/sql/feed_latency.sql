SELECT
    time_bucket(INTERVAL 1 MINUTE, received_at) AS time_bucket,
    count(*) AS n_ticks,
    count(*) - count(latency) AS n_untimed,
    count(*) FILTER (latency < 0) AS n_ahead,
    min(latency) AS min_latency_ms,
    max(latency) AS max_latency_ms,
    avg(latency) AS avg_latency_ms
FROM (SELECT *, t_ms - epoch_ms(ts) AS latency FROM <<table_ticks>>)
WHERE t_ms IS NOT NULL
GROUP BY ALL
