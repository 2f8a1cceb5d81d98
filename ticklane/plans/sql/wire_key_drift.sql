WITH wire AS MATERIALIZED <<frame_elements>>,
uses AS (
    SELECT id, received_at, wire_key, field_name, arg_max_null(txt, place) AS txt
    FROM <<wire_pairs>>
    GROUP BY ALL
)
SELECT
    wire_key,
    field_name,
    field_name IN (
        'symbol', 'close', 'raw.quantity', 'raw.volume', 'raw.high', 'raw.low', 'raw.open',
        'raw.event_time', 'raw.e'
    ) AS in_schema,
    count(*) AS n_ticks,
    count(*) - count(txt) AS n_null,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM uses
GROUP BY ALL
