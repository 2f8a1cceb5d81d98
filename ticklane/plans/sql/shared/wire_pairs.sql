-- Every key and value of the objects in `wire`, in order, with the field that the key becomes.
SELECT
    wire.id,
    wire.received_at,
    pair.id AS place,
    pair.key AS wire_key,
    pair.value ->> '$' AS txt,
    CASE pair.key
        WHEN 's' THEN 'symbol'
        WHEN 'c' THEN 'close'
        WHEN 'q' THEN 'raw.quantity'
        WHEN 'v' THEN 'raw.volume'
        WHEN 'h' THEN 'raw.high'
        WHEN 'l' THEN 'raw.low'
        WHEN 'o' THEN 'raw.open'
        WHEN 'e' THEN 'raw.event_time'
        ELSE 'raw.' || lower(pair.key)
    END AS field_name
FROM wire, json_each(wire.tick) AS pair
