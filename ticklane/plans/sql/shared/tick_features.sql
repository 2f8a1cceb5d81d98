-- Every row of `ticks` with its place, its neighbours, its features and its label.
SELECT
    *,
    CASE WHEN close_24h / nullif(prev_close, 0) > 0 THEN ln(close_24h / prev_close) END
        AS ret_5m_back,
    CASE WHEN next_close / nullif(close_24h, 0) > 0 THEN ln(next_close / close_24h) END
        AS ret_5m_future,
    (quote_volume_24h - prev_quote_volume) / nullif(prev_quote_volume, 0) AS vol_chg,
    ret_5m_back IS NOT NULL AND vol_chg IS NOT NULL AS complete,
    CASE WHEN abs(ret_5m_future) > 0.0002 THEN if(ret_5m_future > 0, 'SUBE', 'BAJA') END AS target
FROM (
    SELECT
        *,
        lag(close_24h) OVER w AS prev_close,
        lead(close_24h) OVER w AS next_close,
        lag(quote_volume_24h) OVER w AS prev_quote_volume,
        avg(close_24h) OVER (w ROWS 2 PRECEDING) AS sma_3,
        avg(close_24h) OVER (w ROWS 9 PRECEDING) AS sma_10
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY symbol
                ORDER BY ts NULLS FIRST, close_24h, quote_volume_24h NULLS FIRST,
                    base_volume_24h NULLS FIRST
            ) AS seq
        FROM ticks
        WHERE symbol IS NOT NULL AND close_24h IS NOT NULL
    )
    WINDOW w AS (PARTITION BY symbol ORDER BY seq)
)
