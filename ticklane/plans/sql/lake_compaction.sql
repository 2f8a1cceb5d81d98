-- Holds while no folder needs more than one file.
SELECT
    folder,
    count(DISTINCT file_path) AS n_files_in,
    CAST(1 AS BIGINT) AS n_files_out,
    count(*) AS n_lines,
    CAST(sum(strlen(doc)) AS BIGINT) AS n_bytes
FROM <<lake_texts>> JOIN <<lake_folders>> USING (file_path)
WHERE trim(doc, ' ') != ''
GROUP BY folder
