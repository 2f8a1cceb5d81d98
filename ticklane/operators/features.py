"""Features and labels for predicting the next tick's direction.

Training, inference and live scoring share these definitions. Despite its name, ``ret_5m_back`` uses
a one-row lag; see ``bars`` and ``horizons`` for time-based five-minute equivalents.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.columns import ColumnOrName, to_column
from ticklane.functions.numbers import log_return, relative_change
from ticklane.operators import ticks
from ticklane.operators.series import Series

# Class labels, and the threshold that a tick's absolute forward return must exceed to be labelled.
UP, DOWN = "SUBE", "BAJA"
DEAD_ZONE = 0.0002

INFERENCE_SPAN = timedelta(days=2)
SWEEP_BASIS_POINTS = (0, 1, 2, 5, 10, 20)

SMA_ROWS = {"sma_3": 3, "sma_10": 10}
# Maximum number of preceding rows a feature can depend on.
LOOK_BACK = max(SMA_ROWS.values()) - 1

NUMERIC_COLUMNS = ("close_24h", "base_volume_24h", "quote_volume_24h")
TICK_COLUMNS = ("ts", "symbol", *NUMERIC_COLUMNS)
TICK_ORDER = ("ts", "close_24h", "quote_volume_24h", "base_volume_24h")
FEATURES = ("ret_5m_back", *SMA_ROWS, "vol_chg")


def moving_averages(window: WindowSpec) -> dict[str, Column]:
    """Return the short and long moving averages of the close. Early rows use a partial window."""
    return {
        name: F.avg("close_24h").over(window.rowsBetween(1 - n, 0))
        for name, n in SMA_ROWS.items()
    }


def backward_features(window: WindowSpec) -> dict[str, Column]:
    """Return the four feature expressions, which use only the current and preceding rows."""
    volume_col = "quote_volume_24h"
    return {
        "ret_5m_back": log_return(F.lag("close_24h").over(window), "close_24h"),
        **moving_averages(window),
        "vol_chg": relative_change(F.lag(volume_col).over(window), volume_col),
    }


def forward_return(window: WindowSpec) -> Column:
    """Compute the log return from the current row to the next."""
    return log_return("close_24h", F.lead("close_24h").over(window))


def label(future_return: ColumnOrName, dead_zone: Column | float = DEAD_ZONE) -> Column:
    """Label a return ``UP`` or ``DOWN``; null if undefined or within the dead zone (inclusive)."""
    change = F.nanvl(to_column(future_return), F.lit(0.0))
    return F.when(change > dead_zone, UP).when(change < -dead_zone, DOWN)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows where all four features are non-null."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def label_rows(df: DataFrame, dead_zone: float = DEAD_ZONE) -> DataFrame:
    """Derive ``target`` from ``ret_5m_future``, dropping rows with null features or no label."""
    target = label("ret_5m_future", dead_zone)
    return (
        filter_complete_rows(df)
        .withColumn("target", target)
        .filter("target IS NOT NULL")
    )


def with_features(ticks_df: DataFrame, position: str | None = None) -> DataFrame:
    """Add the features, ``ret_5m_future``, ``prev_close`` and ``next_ts`` to every tick."""
    series = Series(
        ticks_df.select(*TICK_COLUMNS), ["symbol"], TICK_ORDER, LOOK_BACK, after=1
    )
    window = series.window
    extra_cols = {
        "ret_5m_future": forward_return(window),
        "prev_close": F.lag("close_24h").over(window),
        "next_ts": F.lead("ts").over(window),
    }
    return series.annotate(backward_features(window) | extra_cols, position)


def build_training_set(ticks_df: DataFrame, dead_zone: float = DEAD_ZONE) -> DataFrame:
    """Build labelled feature rows from the full history.

    Features are computed before filtering, so dropped rows still contribute to the windows.
    """
    return label_rows(with_features(ticks_df), dead_zone).select(
        *TICK_COLUMNS, *FEATURES, "target"
    )


def build_inference_set(
    ticks_df: DataFrame, now: datetime, span: timedelta = INFERENCE_SPAN
) -> DataFrame:
    """Build unlabelled feature rows using only ticks since ``now - span``."""
    recent_df = ticks.filter_event_time_since(ticks_df, now - span)
    return filter_complete_rows(with_features(recent_df)).select(
        *TICK_COLUMNS, *FEATURES
    )


def summarize_inference(ticks_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Return the tick count and inference set summary statistics for each symbol."""
    combined_df = ticks_df.select("symbol").unionByName(
        inference_df, allowMissingColumns=True
    )
    return combined_df.groupBy("symbol").agg(
        F.expr("count_if(sma_10 IS NULL) AS n_ticks"),
        F.expr("count(sma_10) AS n_features"),
        F.expr("max(ts) AS last_feature_ts"),
        F.expr("max(abs(ret_5m_back)) AS max_abs_return"),
        F.expr("avg(sma_10) AS avg_sma_10"),
    )


def tick_returns(ticks_df: DataFrame) -> DataFrame:
    """Return all ticks with sequence numbers, lag/lead values and backward/forward log returns."""
    series = Series(
        ticks_df.select(*TICK_COLUMNS), ["symbol"], TICK_ORDER, before=1, after=1
    )
    lag_lead_cols = {
        "prev_close": F.lag("close_24h").over(series.window),
        "next_close": F.lead("close_24h").over(series.window),
        "prev_quote_volume": F.lag("quote_volume_24h").over(series.window),
    }
    return series.annotate(lag_lead_cols, position="seq").select(
        "symbol",
        "seq",
        "ts",
        "close_24h",
        *lag_lead_cols,
        log_return("prev_close", "close_24h").alias("ret_5m_back"),
        log_return("close_24h", "next_close").alias("ret_5m_future"),
    )


def get_first_ticks(ticks_df: DataFrame, n: int) -> DataFrame:
    """Return each symbol's first ``n`` ticks. Each task shuffles at most ``n`` rows per symbol."""
    return _top_n_per_symbol(
        ticks_df, n, [F.asc_nulls_first(name) for name in TICK_ORDER]
    )


def get_last_ticks(ticks_df: DataFrame, n: int) -> DataFrame:
    """Return each symbol's last ``n`` ticks. Each task shuffles at most ``n`` rows per symbol."""
    return _top_n_per_symbol(
        ticks_df, n, [F.desc_nulls_last(name) for name in TICK_ORDER]
    )


def _top_n_per_symbol(ticks_df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy(*order_by))
    return (
        ticks_df.withColumn("place", row_number).filter(f"place <= {n}").drop("place")
    )


def compute_label_funnel(
    ticks_df: DataFrame, dead_zone: float = DEAD_ZONE
) -> DataFrame:
    """Count each symbol's ticks by label or by first reason for exclusion from the training set."""
    outcome = (
        F.when(F.isnull("ret_5m_back"), "no_back_return")
        .when(F.isnull("vol_chg"), "no_vol_chg")
        .when(F.isnull("ret_5m_future"), "no_future_return")
        .otherwise(label("ret_5m_future", dead_zone).otherwise("dead_zone"))
    )
    outcomes = (
        "no_back_return",
        "no_vol_chg",
        "no_future_return",
        UP,
        DOWN,
        "dead_zone",
    )
    counts = [
        F.expr(f"count_if(fate = '{name}') AS n_{name.lower()}") for name in outcomes
    ]
    classified_df = with_features(ticks_df).withColumn("fate", outcome)
    return classified_df.groupBy("symbol").agg(F.count("*").alias("n_ticks"), *counts)


def sweep_dead_zones(
    ticks_df: DataFrame, basis_points: Sequence[int] = SWEEP_BASIS_POINTS
) -> DataFrame:
    """Count training rows by label for each symbol and dead zone threshold in a single pass."""
    threshold_counts = [
        F.expr(
            f"struct({bp} AS threshold_bp, count_if(ret_5m_future > {bp} / 1e4) AS n_sube,"
            f" count_if(ret_5m_future < -{bp} / 1e4) AS n_baja)"
        )
        for bp in basis_points
    ]
    return (
        with_features(ticks_df)
        .filter(
            "ret_5m_back IS NOT NULL AND vol_chg IS NOT NULL AND ret_5m_future IS NOT NULL"
        )
        .groupBy("symbol")
        .agg(F.count("*").alias("n"), F.array(*threshold_counts).alias("zones"))
        .selectExpr("symbol", "n", "inline(zones)")
        .selectExpr(
            "threshold_bp",
            "symbol",
            "n_sube",
            "n_baja",
            "n - n_sube - n_baja AS n_dead_zone",
            "(n_sube + n_baja) / n AS kept_share",
        )
    )


def train_infer_skew(
    ticks_df: DataFrame, now: datetime, span: timedelta = INFERENCE_SPAN
) -> DataFrame:
    """Compare training and inference features for the rows where they can differ.

    Skew affects only each symbol's first rows after the cutoff, so only rows near it are shuffled.
    """
    cutoff = now - span
    ticks_df = ticks_df.select(*TICK_COLUMNS)
    history_df = ticks_df.filter(
        F.isnull("ts") | (F.col("ts") < times.timestamp_literal(cutoff))
    )
    pre_cutoff_df = get_last_ticks(history_df, LOOK_BACK).withColumn(
        "recent", F.lit(False)
    )
    post_cutoff_df = get_first_ticks(
        ticks.filter_event_time_since(ticks_df, cutoff), LOOK_BACK
    )
    train_window = Window.partitionBy("symbol").orderBy("place")
    infer_window = Window.partitionBy("symbol", "recent").orderBy("place")
    feature_sets = {
        "train": backward_features(train_window),
        "infer": backward_features(infer_window),
    }
    comparison_cols = {
        f"{prefix}_{mode}": features[name]
        for prefix, name in (("ret", "ret_5m_back"), *zip(SMA_ROWS, SMA_ROWS))
        for mode, features in feature_sets.items()
    }
    return (
        pre_cutoff_df.unionByName(post_cutoff_df.withColumn("recent", F.lit(True)))
        .repartition("symbol")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("symbol").orderBy(*TICK_ORDER)),
        )
        .withColumns(
            {"seq": F.row_number().over(infer_window).cast("bigint"), **comparison_cols}
        )
        .filter("recent AND place > seq")
        .select("symbol", "seq", "ts", "close_24h", *comparison_cols)
    )
