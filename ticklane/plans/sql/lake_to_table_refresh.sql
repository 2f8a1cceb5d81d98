WITH texts AS <<lake_texts>>
SELECT
    time_bucket(INTERVAL 5 MINUTE, make_timestamptz(t_ms * 1000)) AS window_start,
    count(*) FILTER (coalesce(pos, 0) = 0) AS n_envelopes,
    count(pos) AS n_ticks,
    count(raw_text) AS n_fallbacks,
    count(DISTINCT symbol) AS n_symbols,
    min(t_ms) AS first_t_ms,
    max(t_ms) AS last_t_ms
FROM <<json_elements>>
WHERE readable
GROUP BY ALL
