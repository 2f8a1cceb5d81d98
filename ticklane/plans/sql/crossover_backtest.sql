WITH positions AS (SELECT *, sma_3 - sma_10 > 1e-9 * sma_10 AS held FROM <<price_steps>>),
trades AS (
    SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY seq) AS was_held
    FROM positions
),
curves AS (
    SELECT
        *,
        sum(if(was_held, ret_5m_back, 0) - if(held != was_held, 1e-3, 0))
            OVER (PARTITION BY symbol ORDER BY seq) AS equity
    FROM trades
)
SELECT
    symbol,
    count(*) AS n_ticks,
    count(*) FILTER (held != was_held) AS n_trades,
    arg_max(equity, seq) AS net_log_return,
    max(peak - equity) AS max_drawdown,
    ln(arg_max(close_24h, seq) / arg_min(close_24h, seq)) AS hold_log_return
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY seq) AS peak FROM curves)
GROUP BY symbol
