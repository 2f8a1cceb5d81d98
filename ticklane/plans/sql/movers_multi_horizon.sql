WITH seen AS (
    FROM (SELECT *, unnest([10, 30, 2880]) AS window_ts FROM market_ticks)
    WHERE ts >= TIMESTAMPTZ '2025-01-01 06:00:00+00' - to_minutes(window_ts)
),
changes AS <<event_changes>>
SELECT window_ts AS horizon_minutes, direction, rank, symbol, pct_change, n_events FROM <<ranking>>
