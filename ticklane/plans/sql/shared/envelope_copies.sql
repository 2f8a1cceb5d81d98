-- The distinct envelopes among `texts` as the envelope table would keep them, and their copies.
SELECT
    t_ms,
    CASE WHEN json_type(envelope, '$.payload') = 'ARRAY' THEN [
        [
            tick ->> '$.symbol', tick ->> '$.close', tick ->> '$.raw.event_time',
            tick ->> '$.raw.e', tick ->> '$.raw.open', tick ->> '$.raw.high', tick ->> '$.raw.low',
            tick ->> '$.raw.volume', tick ->> '$.raw.quantity',
            if(json_type(tick, '$.raw') = 'VARCHAR', tick ->> '$.raw', NULL)
        ]
        FOR tick IN payload
    ] END AS leaves,
    count(*) AS n
FROM <<json_envelopes>>
WHERE readable
GROUP BY 1, 2
