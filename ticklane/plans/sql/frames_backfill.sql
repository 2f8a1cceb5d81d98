SELECT
    strftime(
        timezone('America/Bogota', time_bucket(INTERVAL 5 MINUTE, received_at)),
        'year=%Y/month=%m/day=%d/hour=%H/minute=%M'
    ) AS folder,
    count(*) AS n_envelopes,
    CAST(sum(if(outcome = 'ok', len(ticks), 0)) AS BIGINT) AS n_ticks,
    count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS n_fallbacks,
    min(t_ms) AS first_t_ms,
    max(t_ms) AS last_t_ms
FROM <<classified_frames>>
GROUP BY ALL
