-- Every tick of the envelope table, typed.
WITH elements AS <<table_elements>>
FROM <<typed_elements>>
