"""Backtest holding each symbol while its short moving average is above its long moving average."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.numbers import log_return
from ticklane.operators import features, ticks
from ticklane.operators.series import SLICE_COLUMN, Series
from ticklane.operators.trends import CROSSOVER_TOLERANCE

FEE = 0.001


def crossover_backtest(ticks_df: DataFrame, fee: float = FEE) -> DataFrame:
    """Compute trade count, net log return, maximum drawdown and buy-and-hold return per symbol.

    Only ticks with an event time and a positive close are used. A tick's return accrues if the
    position was already open, and each entry or exit costs ``fee``. The final position stays open.

    Each slice of a long series is aggregated to its total return, maximum and minimum equity, and
    local drawdown, which is enough to reconstruct the drawdown of the full series.
    """
    prices = ticks.filter_priced(ticks_df).select("symbol", "ts", "close_24h")
    series = Series(
        prices, ["symbol"], ["ts", "close_24h"], before=features.LOOK_BACK + 1
    )

    def has_position(lag: int) -> Column:
        short_sma, long_sma = (
            F.avg("close_24h").over(series.window.rowsBetween(1 - n - lag, -lag))
            for n in features.SMA_ROWS.values()
        )
        return F.coalesce(
            short_sma - long_sma > CROSSOVER_TOLERANCE * long_sma, F.lit(False)
        )

    columns = {
        "held": has_position(0),
        "was_held": has_position(1),
        "move": log_return(F.lag("close_24h").over(series.window), "close_24h"),
        "place": F.row_number().over(series.window),
    }
    slice_window = Window.partitionBy(*series.slice_keys).orderBy("place")
    net_return = F.expr("if(was_held, move, 0)") - fee * F.expr("int(held != was_held)")
    slice_stats = (
        series.annotate(columns)
        .withColumn("equity", F.sum(net_return).over(slice_window))
        .withColumn("fall", F.max("equity").over(slice_window) - F.col("equity"))
        .groupBy("symbol", SLICE_COLUMN)
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("count_if(held != was_held) AS n_trades"),
            F.expr("max_by(equity, place) AS total"),
            F.expr("max(equity) AS highest"),
            F.expr("min(equity) AS lowest"),
            F.expr("max(fall) AS fall"),
            F.expr("min_by(close_24h, place) AS first_close"),
            F.expr("max_by(close_24h, place) AS last_close"),
        )
    )
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hold_return = log_return(
        F.min_by("first_close", SLICE_COLUMN), F.max_by("last_close", SLICE_COLUMN)
    )
    return (
        slice_stats.withColumn(
            "start", F.coalesce(F.sum("total").over(preceding_window), F.lit(0.0))
        )
        .withColumn(
            "peak", F.max(F.col("start") + F.col("highest")).over(preceding_window)
        )
        .groupBy("symbol")
        .agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            F.expr("sum(n_trades) AS n_trades"),
            F.expr("sum(total) AS net_log_return"),
            F.expr("max(greatest(fall, peak - start - lowest)) AS max_drawdown"),
            hold_return.alias("hold_log_return"),
        )
    )
