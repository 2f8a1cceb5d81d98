-- The payload elements that frames become.
WITH wire AS MATERIALIZED <<frame_elements>>,
fields AS (SELECT id, field_name, arg_max_null(txt, place) AS txt FROM <<wire_pairs>> GROUP BY ALL)
SELECT
    t_ms,
    pos,
    max(txt) FILTER (field_name = 'symbol') AS symbol,
    max(txt) FILTER (field_name = 'close') AS close,
    CASE WHEN tick IS NOT NULL THEN coalesce(
        string_agg(field_name[5:] || '=' || coalesce(txt, 'null'), '|' ORDER BY field_name)
            FILTER (starts_with(field_name, 'raw.')),
        ''
    ) END AS raw_pairs,
    raw_text,
    max(txt) FILTER (field_name = 'raw.e') AS raw_e
FROM wire LEFT JOIN fields USING (id)
GROUP BY id, t_ms, pos, tick, raw_text
