SELECT
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    symbol,
    count(*) AS n_returns,
    sqrt(sum(ret_5m_back ^ 2)) AS realized_vol,
    max(abs(ret_5m_back)) AS max_abs_return
FROM <<price_steps>>
WHERE seq > 1
GROUP BY ALL
