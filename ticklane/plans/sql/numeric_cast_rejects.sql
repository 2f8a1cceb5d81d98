SELECT
    t_ms,
    pos,
    symbol,
    field_name,
    bad_text,
    CASE
        WHEN field_name != 'raw.e' THEN 'not_a_number'
        WHEN event_ms IS NULL THEN 'not_an_integer'
        ELSE 'out_of_range'
    END AS reason
FROM (
    SELECT
        *,
        unnest(['close', 'raw.open', 'raw.high', 'raw.low', 'raw.volume', 'raw.quantity', 'raw.e'])
            AS field_name,
        unnest([close, raw_open, raw_high, raw_low, raw_volume, raw_quantity, raw_e]) AS bad_text,
        unnest(
            [close_24h, open_24h, high_24h, low_24h, base_volume_24h, quote_volume_24h, epoch(ts)]
        ) AS usable
    FROM <<table_ticks>>
)
WHERE bad_text IS NOT NULL AND usable IS NULL
