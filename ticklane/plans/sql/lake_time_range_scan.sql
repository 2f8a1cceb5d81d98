SELECT folder_start, symbol, count(*) AS n_ticks, avg(close_24h) AS avg_price
FROM <<lake_ticks>> JOIN <<lake_folders>> USING (file_path)
WHERE folder_start >= TIMESTAMPTZ '2025-01-01 04:45:00+00'
    AND folder_start < TIMESTAMPTZ '2025-01-01 05:45:00+00'
GROUP BY ALL
