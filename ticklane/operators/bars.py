"""Aggregate ticks to one row per symbol and event-time bucket."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.numbers import log_return, percent_change, relative_change
from ticklane.functions.times import DAY, FIVE_MINUTES, HOUR, MINUTE, TEN_MINUTES
from ticklane.operators import features, movers, ticks

GRAINS = {"minute": MINUTE, "five_minutes": FIVE_MINUTES, "hour": HOUR, "day": DAY}


def build_candles(ticks_df: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Build OHLC candles from last prices, ignoring the feed's 24-hour statistics."""
    keys = [times.bucket("ts", interval).alias("time_bucket"), "symbol"]
    high_low = F.max("close_24h").alias("high_price"), F.min("close_24h").alias(
        "low_price"
    )
    return movers.aggregate_spans(
        ticks.filter_has_event_time(ticks_df), keys, movers.EVENT_ORDER, *high_low
    ).selectExpr(
        "time_bucket",
        "symbol",
        "first.close_24h AS open_price",
        "high_price",
        "low_price",
        "last.close_24h AS close_price",
        "n_events AS n_ticks",
    )


def compute_rollups(ticks_df: DataFrame) -> DataFrame:
    """Compute mean price and mean 24-hour volume at every grain, weighting ticks equally.

    Ticks are pre-aggregated once by minute, and the coarser grains are rolled up from those sums.
    """
    minute_totals = (
        ticks.filter_has_event_time(ticks_df)
        .groupBy(times.bucket("ts", MINUTE).alias("minute"), "symbol")
        .agg(
            F.count("*").alias("n_ticks"),
            F.sum("close_24h").alias("price_sum"),
            F.count("base_volume_24h").alias("n_volumes"),
            F.sum("base_volume_24h").alias("volume_sum"),
        )
    )
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            times.bucket("minute", interval).alias("time_bucket"),
        )
        for grain, interval in GRAINS.items()
    ]
    return (
        minute_totals.select("*", F.inline(F.array(*buckets)))
        .groupBy("grain", "time_bucket", "symbol")
        .agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            F.expr("sum(price_sum) / sum(n_ticks) AS avg_close_price"),
            F.expr("try_divide(sum(volume_sum), sum(n_volumes)) AS avg_volume"),
        )
    )


def get_latest_quotes(
    ticks_df: DataFrame, now: datetime, max_age: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return each symbol's latest quote and 24-hour change, flagged as stale after ``max_age``."""
    order_cols = (*features.TICK_ORDER, "open_24h", "high_24h", "low_24h")
    latest = (
        ticks.filter_has_event_time(ticks_df)
        .groupBy("symbol")
        .agg(F.max(F.struct(*order_cols)).alias("tick"))
    )
    return latest.select("symbol", "tick.*").select(
        "symbol",
        "ts",
        *ticks.NUMBERS,
        percent_change("open_24h", "close_24h").alias("change_24h_pct"),
        (F.col("ts") < times.timestamp_literal(now - max_age)).alias("is_stale"),
    )


def build_training_set(
    ticks_df: DataFrame,
    interval: timedelta = FIVE_MINUTES,
    dead_zone: float = features.DEAD_ZONE,
) -> DataFrame:
    """Build a training set from bars, using the last tick of each period. Gaps are not filled.

    Each window partition has one row per period, so its size does not grow with tick volume.
    """
    bars = (
        ticks.filter_has_event_time(ticks_df)
        .groupBy(times.bucket("ts", interval).alias("bar_start"), "symbol")
        .agg(F.max(F.struct(*features.TICK_ORDER)).alias("tick"))
        .selectExpr(
            "*",
            "tick.*",
            f"unix_millis(bar_start) div {times.to_millis(interval)} AS period",
        )
    )
    frame = Window.partitionBy("symbol").orderBy("period").rangeBetween
    close, volume = "close_24h", "quote_volume_24h"
    features_df = bars.withColumns(
        {
            "ret_5m_back": log_return(F.max(close).over(frame(-1, -1)), close),
            **{
                name: F.avg(close).over(frame(1 - n, 0))
                for name, n in features.SMA_ROWS.items()
            },
            "vol_chg": relative_change(F.max(volume).over(frame(-1, -1)), volume),
            "ret_5m_future": log_return(close, F.max(close).over(frame(1, 1))),
        }
    )
    return features.label_rows(features_df, dead_zone).select(
        "bar_start", "symbol", *features.NUMERIC_COLUMNS, *features.FEATURES, "target"
    )
