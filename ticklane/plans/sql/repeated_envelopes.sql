SELECT
    t_ms,
    CAST(coalesce(len(payload), 0) AS INT) AS n_ticks,
    payload[1].symbol AS first_symbol,
    count(*) AS n_copies,
    (n_copies - 1) * n_ticks AS extra_ticks
FROM tick_envelopes
GROUP BY t_ms, payload
HAVING n_copies > 1
