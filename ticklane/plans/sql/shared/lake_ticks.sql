-- Every tick of the lake, typed.
WITH texts AS <<lake_texts>>, elements AS <<json_elements>>
FROM <<typed_elements>>
