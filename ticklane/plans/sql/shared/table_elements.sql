-- The payload elements of the envelope table.
SELECT
    t_ms,
    pos,
    tick.symbol,
    tick.close,
    tick.raw.e AS raw_e,
    tick.raw.open AS raw_open,
    tick.raw.high AS raw_high,
    tick.raw.low AS raw_low,
    tick.raw.volume AS raw_volume,
    tick.raw.quantity AS raw_quantity
FROM (
    SELECT t_ms, unnest(payload) AS tick, CAST(generate_subscripts(payload, 1) - 1 AS INT) AS pos
    FROM tick_envelopes
)
