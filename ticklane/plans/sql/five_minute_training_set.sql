WITH bars AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
        symbol,
        close_24h,
        base_volume_24h,
        quote_volume_24h
    FROM market_ticks
    WHERE ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, bar_start
        ORDER BY ts DESC, close_24h DESC, quote_volume_24h DESC NULLS LAST,
            base_volume_24h DESC NULLS LAST
    )
),
averaged AS (
    SELECT
        *,
        avg(close_24h) OVER (w RANGE INTERVAL 10 MINUTE PRECEDING) AS sma_3,
        avg(close_24h) OVER (w RANGE INTERVAL 45 MINUTE PRECEDING) AS sma_10
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)
)
SELECT
    bar.* EXCLUDE (sma_3, sma_10),
    ln(bar.close_24h / prev.close_24h) AS ret_5m_back,
    sma_3,
    sma_10,
    (bar.quote_volume_24h - prev.quote_volume_24h) / nullif(prev.quote_volume_24h, 0) AS vol_chg,
    if(later.close_24h / bar.close_24h > 1, 'SUBE', 'BAJA') AS target
FROM averaged bar
JOIN bars prev ON prev.symbol = bar.symbol AND prev.bar_start = bar.bar_start - INTERVAL 5 MINUTE
JOIN bars later ON later.symbol = bar.symbol AND later.bar_start = bar.bar_start + INTERVAL 5 MINUTE
WHERE bar.close_24h * prev.close_24h > 0 AND vol_chg IS NOT NULL
    AND CASE WHEN later.close_24h * bar.close_24h > 0
        THEN abs(ln(later.close_24h / bar.close_24h)) > 0.0002 END
