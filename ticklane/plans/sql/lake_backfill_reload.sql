WITH backfilled AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS period, t_ms, len(ticks) AS n_elements
    FROM <<classified_frames>>
),
texts AS (
    FROM <<lake_texts>>
    WHERE file_path NOT IN (
        SELECT file_path FROM <<lake_folders>> WHERE folder_start IN (SELECT period FROM backfilled)
    )
),
loaded AS (
    SELECT
        strftime(timezone('America/Bogota', period), 'raw/%Y/%m/%d/%H/%M') AS folder,
        t_ms,
        n_elements
    FROM backfilled
    UNION ALL
    SELECT regexp_replace(file_path, '(^|/)[^/]*$', ''), t_ms, len(payload)
    FROM <<json_envelopes>>
    WHERE readable
)
SELECT
    folder,
    count(*) AS n_envelopes,
    CAST(sum(n_elements) AS BIGINT) AS n_elements,
    min(t_ms) AS first_t_ms,
    max(t_ms) AS last_t_ms
FROM loaded
GROUP BY folder
