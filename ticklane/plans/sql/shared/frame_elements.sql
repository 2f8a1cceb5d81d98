-- The payload elements of all frames, numbered by `id`.
SELECT row_number() OVER () AS id, *
FROM (
    SELECT
        t_ms,
        received_at,
        CASE WHEN outcome != 'ok' THEN value END AS raw_text,
        unnest(ticks) AS tick,
        CAST(generate_subscripts(ticks, 1) - 1 AS INT) AS pos
    FROM <<classified_frames>>
)
