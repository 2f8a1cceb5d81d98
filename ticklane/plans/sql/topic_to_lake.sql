WITH texts AS <<topic_texts>>,
landed AS (
    SELECT *, coalesce(make_timestamptz(t_ms * 1000), msg_timestamp) AS filed_at
    FROM <<json_envelopes>>
    WHERE readable
)
SELECT
    strftime(
        timezone('America/Bogota', time_bucket(INTERVAL 5 MINUTE, filed_at)),
        'year=%Y/month=%m/day=%d/hour=%H/minute=%M'
    ) AS folder,
    t_ms,
    CAST(len(payload) AS INT) AS n_ticks,
    coalesce(array_to_string([tick ->> '$.symbol' FOR tick IN payload], ','), '') AS symbols
FROM landed
