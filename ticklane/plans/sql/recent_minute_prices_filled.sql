WITH prices AS (
    SELECT
        symbol,
        time_bucket(INTERVAL 1 MINUTE, received_at) AS source_bucket,
        avg(close_24h) AS avg_price,
        count(*) AS n
    FROM <<table_ticks>>
    WHERE symbol IS NOT NULL AND close_24h IS NOT NULL
        AND received_at <= TIMESTAMPTZ '2025-01-01 06:00:00+00'
    GROUP BY ALL
),
chart AS (
    SELECT
        symbol,
        TIMESTAMPTZ '2025-01-01 05:30:00+00' + to_minutes(unnest(range(31))) AS time_bucket
    FROM (SELECT DISTINCT symbol FROM prices)
)
SELECT
    time_bucket,
    chart.symbol,
    avg_price,
    source_bucket,
    if(source_bucket = time_bucket, n, 0) AS n_ticks
FROM chart ASOF JOIN prices ON chart.symbol = prices.symbol AND time_bucket >= source_bucket
