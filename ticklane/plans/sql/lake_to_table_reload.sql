WITH texts AS <<lake_texts>>
SELECT * EXCLUDE (file_path, readable) FROM <<json_elements>> WHERE readable
