-- The lines of the files that a load takes.
SELECT file_path, line_text AS doc
FROM lake_lines
WHERE ends_with(file_path, '.json')
