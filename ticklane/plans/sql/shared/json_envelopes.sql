-- Adds the envelope's fields to each JSON text `doc` in `texts`.
SELECT
    *,
    CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS envelope,
    envelope IS NOT NULL AS readable,
    CASE WHEN json_type(envelope, '$.t_ms') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(envelope ->> '$.t_ms' AS BIGINT) END AS t_ms,
    coalesce(json_extract(envelope, '$.payload[*]'), []) AS payload
FROM texts
