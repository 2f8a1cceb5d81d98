WITH growth AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
        symbol,
        first(quote_volume_24h ORDER BY ts, close_24h, quote_volume_24h) AS first_volume,
        last(quote_volume_24h ORDER BY ts, close_24h, quote_volume_24h) AS last_volume,
        (last_volume - first_volume) / first_volume AS vol_chg,
        count(*) AS n_events
    FROM market_ticks
    WHERE ts IS NOT NULL AND quote_volume_24h IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY vol_chg DESC, symbol) AS rank,
    * EXCLUDE (hour_start)
FROM growth
WHERE first_volume != 0
QUALIFY rank <= 5
