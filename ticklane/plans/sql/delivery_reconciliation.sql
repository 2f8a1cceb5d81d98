WITH texts AS (SELECT TRY(decode(msg_value)) AS doc FROM run_topic_records),
sides AS (
    SELECT t_ms, leaves, n AS n_sent, 0 AS n_kept FROM <<envelope_copies>>
    UNION ALL
    SELECT
        t_ms,
        [
            [
                tick.symbol, tick.close, tick.raw.event_time, tick.raw.e, tick.raw.open,
                tick.raw.high, tick.raw.low, tick.raw.volume, tick.raw.quantity, tick.raw_text
            ]
            FOR tick IN payload
        ],
        0,
        1
    FROM run_envelopes
)
SELECT
    time_bucket(INTERVAL 5 MINUTE, make_timestamptz(t_ms * 1000)) AS window_start,
    CAST(sum(sent) AS BIGINT) AS n_published,
    CAST(sum(kept) AS BIGINT) AS n_stored,
    CAST(sum(greatest(sent - kept, 0)) AS BIGINT) AS n_missing,
    CAST(sum(greatest(kept - sent, 0)) AS BIGINT) AS n_surplus
FROM (SELECT t_ms, sum(n_sent) AS sent, sum(n_kept) AS kept FROM sides GROUP BY t_ms, leaves)
GROUP BY 1
