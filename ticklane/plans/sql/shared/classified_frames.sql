-- Each frame with its outcome and the elements of its payload; a fallback has one, which is null.
SELECT
    *,
    epoch_us(received_at) // 1000 AS t_ms,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN NOT json_valid(value) THEN 'invalid_json'
        WHEN CAST(json(value) AS VARCHAR) IN ('[]', '{}', '""') THEN 'empty'
        WHEN json_type(value) != 'ARRAY' THEN 'not_array'
        WHEN list_distinct(json_type(value, '$[*]')) != ['OBJECT'] THEN 'bad_element'
        ELSE 'ok'
    END AS outcome,
    CASE outcome WHEN 'ok' THEN json_extract(value, '$[*]') WHEN 'empty' THEN [] ELSE [NULL] END
        AS ticks
FROM feed_frames
