-- Reads the numbers and the event time of the payload elements in `elements`.
SELECT
    * EXCLUDE (numbers),
    numbers[1] AS close_24h,
    numbers[2] AS base_volume_24h,
    numbers[3] AS quote_volume_24h,
    numbers[4] AS open_24h,
    numbers[5] AS high_24h,
    numbers[6] AS low_24h,
    CASE WHEN regexp_full_match(raw_e, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(raw_e AS BIGINT) END AS event_ms,
    CASE WHEN event_ms BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamptz(event_ms * 1000) END AS ts,
    make_timestamptz(t_ms * 1000) AS received_at
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(txt, '[0-9eE+. -]+') AND isfinite(TRY_CAST(txt AS DOUBLE))
                THEN TRY_CAST(txt AS DOUBLE) END
            FOR txt IN [close, raw_volume, raw_quantity, raw_open, raw_high, raw_low]
        ] AS numbers
    FROM elements
    WHERE pos IS NOT NULL
)
