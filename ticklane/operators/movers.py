"""Rankings of top gainers and losers.

All rankings are built on *spans*: the first tick, last tick and tick count of each group. Spans are
partially aggregated before the shuffle, and partial spans can be merged into larger ones.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.columns import ColumnOrName
from ticklane.functions.numbers import percent_change, relative_change
from ticklane.functions.times import (
    DAY,
    FIVE_MINUTES,
    HALF_HOUR,
    HOUR,
    MINUTE,
    TEN_MINUTES,
)
from ticklane.operators import ticks

DEFAULT_TOP_K = 5
HORIZONS = (TEN_MINUTES, HALF_HOUR, 2 * DAY)

RECEIVE_ORDER = ("t_ms", "event_ms", "close_24h")
EVENT_ORDER = ("ts", "close_24h")
RANKING_COLUMNS = ("symbol", "pct_change", "direction", "rank", "window_ts", "n_events")


def aggregate_spans(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate to ``first`` and ``last`` (``order_by`` structs), ``n_events`` and ``extra_aggs``."""
    tick = F.struct(*order_by)
    return df.groupBy(*keys).agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.expr("count(*) n_events"),
        *extra_aggs,
    )


def merge_spans(
    partial_spans: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Merge partial spans into one span per group, also computing ``extra_aggs``."""
    return partial_spans.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_events").alias("n_events"),
        *extra_aggs,
    )


def with_change(spans: DataFrame) -> DataFrame:
    """Add ``first_price``, ``last_price`` and ``pct_change`` to spans."""
    first = F.col("first.close_24h")
    last = F.col("last.close_24h")
    return spans.withColumns(
        {
            "first_price": first,
            "last_price": last,
            "pct_change": percent_change(first, last),
        }
    )


def rank(
    changes: DataFrame, partition_by: Sequence[str] = (), k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank the ``k`` highest changes as direction ``up`` and the ``k`` lowest as ``down``.

    Changes are not filtered by sign, so the rankings overlap when there are few symbols. Null
    changes sort last in both, and ties are broken by symbol.
    """
    sort_key = F.expr("if(direction = 'up', -pct_change, pct_change)").asc_nulls_last()
    rank_col = F.row_number().over(
        Window.partitionBy(*partition_by, "direction").orderBy(sort_key, "symbol")
    )
    exploded = changes.selectExpr("*", "explode(array('up', 'down')) AS direction")
    return _filter_top_k(exploded, rank_col, k)


def _filter_top_k(df: DataFrame, rank_col: Column, k: int) -> DataFrame:
    # Filter before the cast so that each task shuffles only its local top k rows.
    top_k = df.withColumn("rank", rank_col).filter(F.col("rank") <= k)
    return top_k.withColumn("rank", F.col("rank").cast("bigint"))


def summarize_window(
    envelopes: DataFrame, now: datetime, span: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute per-symbol ranking metrics from ticks received since ``now - span``."""
    recent = ticks.unnest(
        ticks.filter_received_since(envelopes, now - span), "event_ms", "close_24h"
    )
    summary = aggregate_spans(
        recent, ["symbol"], RECEIVE_ORDER, F.avg("close_24h").alias("avg_price")
    )
    return with_change(summary).select(
        "symbol", "avg_price", "first_price", "last_price", "n_events", "pct_change"
    )


def get_top_movers(
    envelopes: DataFrame,
    now: datetime,
    span: timedelta = TEN_MINUTES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` gainers and losers among ticks received since ``now - span``."""
    ranked = rank(summarize_window(envelopes, now, span), k=k)
    return ranked.withColumn("window_ts", times.timestamp_literal(now)).select(
        *RANKING_COLUMNS
    )


def compute_ranking_history(
    envelopes: DataFrame,
    span: timedelta = TEN_MINUTES,
    interval: timedelta = FIVE_MINUTES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute the ranking at each refresh over the preceding ``span``, with inclusive bounds.

    Ticks are pre-aggregated into panes of one refresh interval, so only the panes are replicated
    across the sliding windows.
    """
    if span % interval:
        raise ValueError(
            f"the span {span} must be a multiple of the refresh interval {interval}"
        )
    step_ms = times.to_millis(interval)
    ticks_df = ticks.unnest(
        ticks.filter_valid_receive_time(envelopes), "event_ms", "close_24h"
    )
    # Round up to the next refresh. A tick exactly on a boundary is included in that refresh.
    first_refresh = (-times.floor_millis(-F.col("t_ms"), interval)).alias("first_seen")
    last_refresh = (times.floor_millis("t_ms", interval) + times.to_millis(span)).alias(
        "last_seen"
    )
    panes = aggregate_spans(
        ticks_df, [first_refresh, last_refresh, "symbol"], RECEIVE_ORDER
    )
    exploded = panes.selectExpr(
        "*", f"explode(sequence(first_seen, last_seen, {step_ms})) AS refresh"
    )
    windows = merge_spans(
        exploded, [F.timestamp_millis("refresh").alias("window_ts"), "symbol"]
    )
    return rank(with_change(windows), ["window_ts"], k).select(*RANKING_COLUMNS)


def rank_by_horizon(
    flat_ticks: DataFrame,
    now: datetime,
    horizons: Sequence[timedelta] = HORIZONS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute event-time rankings for several lookback horizons in one pass over the longest."""
    horizons = sorted(horizons)
    shortest_horizon = F.coalesce(
        *(
            F.when(F.col("ts") >= times.timestamp_literal(now - h), h // MINUTE)
            for h in horizons
        )
    )
    recent = ticks.filter_event_time_since(flat_ticks, now - horizons[-1])
    partial_spans = (
        aggregate_spans(
            recent, [shortest_horizon.alias("shortest"), "symbol"], EVENT_ORDER
        )
        .withColumn(
            "horizon_minutes", F.explode(F.lit([h // MINUTE for h in horizons]))
        )
        .filter("horizon_minutes >= shortest")
    )
    changes = with_change(merge_spans(partial_spans, ["horizon_minutes", "symbol"]))
    return rank(changes, ["horizon_minutes"], k).select(
        "horizon_minutes", "direction", "rank", "symbol", "pct_change", "n_events"
    )


def compute_window_changes(
    flat_ticks: DataFrame, window_size: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute each symbol's percent change per tumbling event-time window."""
    keys = [times.bucket("ts", window_size).alias("window_start"), "symbol"]
    changes = with_change(
        aggregate_spans(ticks.filter_has_event_time(flat_ticks), keys, EVENT_ORDER)
    )
    return changes.select("window_start", "symbol", "pct_change")


def compute_follow_through(
    flat_ticks: DataFrame, window_size: timedelta = TEN_MINUTES, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each window's top movers with their next-window change and consecutive ranking streak.

    Window functions run on one row per symbol and period, so their partitions do not grow with
    tick volume.
    """
    period = F.expr(f"unix_millis(window_start) div {times.to_millis(window_size)}")
    next_period_window = (
        Window.partitionBy("symbol").orderBy("period").rangeBetween(1, 1)
    )
    changes = (
        compute_window_changes(flat_ticks, window_size)
        .withColumn("period", period)
        .withColumn("next_pct_change", F.max("pct_change").over(next_period_window))
    )
    mover_window = Window.partitionBy("symbol", "direction").orderBy("period")
    streak_window = Window.partitionBy("symbol", "direction", "run").orderBy("period")
    return (
        rank(changes, ["window_start"], k)
        .withColumn("run", F.col("period") - F.row_number().over(mover_window))
        .select(
            "window_start",
            "direction",
            "rank",
            "symbol",
            "pct_change",
            "next_pct_change",
            F.row_number().over(streak_window).cast("bigint").alias("streak"),
        )
    )


def compute_market_breadth(
    flat_ticks: DataFrame, window_size: timedelta = TEN_MINUTES
) -> DataFrame:
    """Count advancing, declining and unchanged symbols per window, with the lower median change."""
    return (
        compute_window_changes(flat_ticks, window_size)
        .groupBy("window_start")
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr("count_if(pct_change > 0) AS n_up"),
            F.expr("count_if(pct_change < 0) AS n_down"),
            F.expr("count_if(pct_change = 0) AS n_flat"),
            F.expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY pct_change) AS median_pct_change"
            ),
        )
    )


def volume_movers(flat_ticks: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` symbols per hour by fractional growth in 24-hour quote volume."""
    volume_ticks = ticks.filter_has_event_time(flat_ticks).filter(
        "quote_volume_24h IS NOT NULL"
    )
    keys = [times.bucket("ts", HOUR).alias("hour_start"), "symbol"]
    first = F.col("first.quote_volume_24h")
    last = F.col("last.quote_volume_24h")
    growth = aggregate_spans(
        volume_ticks, keys, [*EVENT_ORDER, "quote_volume_24h"]
    ).withColumns(
        {
            "first_volume": first,
            "last_volume": last,
            "vol_chg": relative_change(first, last),
        }
    )
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("vol_chg"), "symbol")
    top_k = _filter_top_k(
        growth.filter("vol_chg IS NOT NULL"), F.row_number().over(rank_window), k
    )
    return top_k.select(
        "hour_start",
        "rank",
        "symbol",
        "first_volume",
        "last_volume",
        "vol_chg",
        "n_events",
    )
