SELECT
    topic,
    msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER w - 1 AS last_missing,
    last_missing - msg_offset AS n_missing,
    msg_timestamp AS before_ts,
    lead(msg_timestamp) OVER w AS after_ts
FROM topic_records
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
