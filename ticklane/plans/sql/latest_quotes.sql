SELECT
    symbol, ts, close_24h, base_volume_24h, quote_volume_24h, open_24h, high_24h, low_24h,
    (close_24h - open_24h) / nullif(open_24h, 0) * 100 AS change_24h_pct,
    ts < TIMESTAMPTZ '2025-01-01 05:50:00+00' AS is_stale
FROM market_ticks
WHERE ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol
    ORDER BY ts DESC, close_24h DESC, quote_volume_24h DESC NULLS LAST,
        base_volume_24h DESC NULLS LAST,
        open_24h DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST
)
