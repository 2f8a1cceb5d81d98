"""Statistics of tick-to-tick log returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.numbers import log_return
from ticklane.operators import ticks
from ticklane.operators.series import Series

SPIKE_THRESHOLD = 0.05
MOVE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_log_returns(flat_ticks: DataFrame) -> DataFrame:
    """Filter to positive closes, then add the previous and next close and both log returns."""
    prices = ticks.filter_priced(flat_ticks).select("symbol", "ts", "close_24h")
    series = Series(prices, ["symbol"], ["ts", "close_24h"], before=1, after=1)
    prev_close, next_close = (
        offset_fn("close_24h").over(series.window) for offset_fn in (F.lag, F.lead)
    )
    return series.annotate(
        {"prev_close": prev_close, "next_close": next_close}
    ).withColumns(
        {
            "back": log_return("prev_close", "close_24h"),
            "ahead": log_return("close_24h", "next_close"),
        }
    )


def compute_hourly_volatility(flat_ticks: DataFrame) -> DataFrame:
    """Compute realized volatility (root sum of squared returns) per symbol and hour, unannualized."""
    return (
        compute_log_returns(flat_ticks)
        .filter("back IS NOT NULL")
        .groupBy(times.bucket("ts", times.HOUR).alias("hour_start"), "symbol")
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("sqrt(sum(back * back)) AS realized_vol"),
            F.expr("max(abs(back)) AS max_abs_return"),
        )
    )


def find_spikes(flat_ticks: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Find bad ticks: non-positive closes and outliers far above or below both adjacent closes."""
    deviations = log_return("prev_close", "close_24h"), log_return(
        "next_close", "close_24h"
    )
    is_up_spike = (deviations[0] > threshold) & (deviations[1] > threshold)
    is_down_spike = (deviations[0] < -threshold) & (deviations[1] < -threshold)
    tick_cols = ("symbol", "ts", "close_24h")
    spikes = compute_log_returns(flat_ticks).filter(is_up_spike | is_down_spike)
    non_positive = ticks.filter_has_event_time(flat_ticks).filter("close_24h <= 0")
    return spikes.selectExpr(
        *tick_cols, "prev_close", "next_close", "'spike' AS reason"
    ).unionByName(
        non_positive.selectExpr(*tick_cols, "'non_positive' AS reason"),
        allowMissingColumns=True,
    )


def compute_move_quantiles(
    flat_ticks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate per-symbol quantiles of the absolute log return to the next tick."""
    forward_returns = compute_log_returns(flat_ticks).filter("ahead IS NOT NULL")
    quantiles = F.percentile_approx(
        F.abs("ahead"), list(MOVE_QUANTILES.values()), int(1 / rank_error)
    )
    return forward_returns.groupBy("symbol").agg(
        F.count("*").alias("n_moves"),
        *(quantiles[i].alias(name) for i, name in enumerate(MOVE_QUANTILES)),
    )


def fit_autoregression(flat_ticks: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares AR(1) model without an intercept to each symbol's log returns.

    A negative slope indicates mean reversion. ``baseline_rmse`` is the error of predicting zero.
    """
    sums = (
        compute_log_returns(flat_ticks)
        .filter("back IS NOT NULL AND ahead IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("sum(back * back) AS xx"),
            F.expr("sum(back * ahead) AS xy"),
            F.expr("sum(ahead * ahead) AS yy"),
        )
    )
    return sums.filter(F.col("n_pairs") >= min_pairs).selectExpr(
        "symbol",
        "n_pairs",
        "try_divide(xy, xx) AS slope",
        "if(xx > 0, sqrt(greatest(yy - xy / xx * xy, 0) / n_pairs), NULL) AS rmse",
        "sqrt(yy / n_pairs) AS baseline_rmse",
    )
