SELECT
    make_timestamptz(lag(t_ms) OVER w * 1000) AS gap_start,
    make_timestamptz(t_ms * 1000) AS gap_end,
    t_ms - lag(t_ms) OVER w AS gap_ms
FROM tick_envelopes
WINDOW w AS (ORDER BY t_ms)
QUALIFY gap_ms > 30000
