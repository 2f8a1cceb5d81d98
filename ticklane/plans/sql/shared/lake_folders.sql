-- For each file in a time folder, the folder's name and the instant at which it starts.
SELECT
    file_path,
    strftime(local_start, 'year=%Y/month=%m/day=%d/hour=%H/minute=%M') AS folder,
    timezone('America/Bogota', local_start) AS folder_start
FROM (
    SELECT DISTINCT
        file_path,
        try_strptime(
            regexp_replace(file_path, '/[^/]*$', ''),
            ['raw/%Y/%m/%d/%H/%M', 'raw/year=%Y/month=%m/day=%d/hour=%H/minute=%M']
        ) AS local_start
    FROM lake_lines
)
WHERE local_start IS NOT NULL
