WITH sent AS (
    WITH texts AS (SELECT TRY(decode(msg_value)) AS doc FROM run_topic_records)
    FROM <<envelope_copies>>
),
landed AS (
    WITH texts AS (SELECT line_text AS doc FROM run_lake_lines WHERE ends_with(file_path, '.json'))
    FROM <<envelope_copies>>
),
repaired AS (
    SELECT t_ms, leaves, arg_max(n, is_sent) AS n
    FROM (SELECT *, 1 AS is_sent FROM sent UNION ALL SELECT *, 0 FROM landed)
    GROUP BY t_ms, leaves
)
SELECT
    t_ms,
    CAST(coalesce(len(leaves), 0) AS INT) AS n_ticks,
    coalesce(array_to_string([tick[1] FOR tick IN leaves], ','), '') AS symbols,
    coalesce(array_to_string([tick[2] FOR tick IN leaves], ','), '') AS closes
FROM (SELECT t_ms, leaves, unnest(range(n)) FROM repaired)
