-- The payload elements of `texts`. A text without any keeps one row.
SELECT
    * EXCLUDE (doc, envelope, payload, tick),
    tick ->> '$.symbol' AS symbol,
    tick ->> '$.close' AS close,
    tick ->> '$.raw.event_time' AS raw_event_time,
    tick ->> '$.raw.e' AS raw_e,
    tick ->> '$.raw.open' AS raw_open,
    tick ->> '$.raw.high' AS raw_high,
    tick ->> '$.raw.low' AS raw_low,
    tick ->> '$.raw.volume' AS raw_volume,
    tick ->> '$.raw.quantity' AS raw_quantity,
    CASE WHEN json_type(tick, '$.raw') = 'VARCHAR' THEN tick ->> '$.raw' END AS raw_text
FROM (
    SELECT
        *,
        CAST(unnest(CASE WHEN len(payload) > 0 THEN range(len(payload)) ELSE [NULL] END) AS INT)
            AS pos,
        unnest(payload) AS tick
    FROM <<json_envelopes>>
)
