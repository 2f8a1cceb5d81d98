"""Streaming rankings, alerts, sessions and features. Final results are independent of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions import times
from ticklane.functions.times import FIVE_MINUTES, TEN_MINUTES
from ticklane.operators import features, movers, ticks
from ticklane.sources import tables
from ticklane.streaming.merging import MergeResult, MergedTable
from ticklane.streaming.progress import Progress
from ticklane.streaming.ranking import LiveRanking

ALERT_THRESHOLD_PERCENT = 1.0


def _write_batch_log(df: DataFrame, table: str, result: MergeResult) -> None:
    tables.replace(df, f"{table}/batch={result.batch_id}")


def top_movers(
    records: DataFrame,
    table: str,
    progress: Progress,
    span: timedelta = TEN_MINUTES,
    k: int = movers.DEFAULT_TOP_K,
) -> StreamingQuery:
    """Maintain the ranking in ``table`` over a window of length ``span`` ending at the latest envelope."""
    ranking = LiveRanking(table, f"{progress.checkpoint}/window", span, k)
    return progress.each_batch(records, ranking.update)


def move_alerts(
    flat: DataFrame,
    table: str,
    progress: Progress,
    changes: str | None = None,
    percent: float = ALERT_THRESHOLD_PERCENT,
    span: timedelta = TEN_MINUTES,
    every: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Maintain a table of symbols whose price moved by more than ``percent`` in a sliding window.

    The state includes windows below the threshold, since a late tick can raise, revise or withdraw
    any alert. These events are appended to the changelog table ``changes``, if provided.
    """
    if span % every:
        raise ValueError(f"the span {span} must be a multiple of the slide {every}")

    def aggregate_windows(batch_df: DataFrame) -> DataFrame:
        group_keys = [times.bucket("ts", every).alias("pane"), "symbol"]
        window_starts = F.array(
            *(times.add_duration("pane", -i * every) for i in range(span // every))
        )
        return (
            movers.aggregate_spans(
                ticks.filter_priced(batch_df), group_keys, movers.EVENT_ORDER
            )
            .withColumn("window_start", F.explode(window_starts))
            .withColumn("day", times.utc_date("window_start"))
            .withColumn("pct_change", F.lit(None).cast("double"))
        )

    def merge_windows(df: DataFrame) -> DataFrame:
        # Only a window's stored row has a non-null pct_change here, so max returns the previous value.
        previous_change = F.max("pct_change").alias("previous_pct_change")
        windows_df = movers.merge_spans(
            df, ["day", "window_start", "symbol"], previous_change
        )
        return movers.with_change(windows_df)

    def publish_alerts(result: MergeResult) -> None:
        windows_df = result.rows.drop("first", "last")
        is_alert, was_alert = (
            F.abs(x) > percent for x in ("pct_change", "previous_pct_change")
        )
        alerts_df = windows_df.filter(is_alert).drop("previous_pct_change")
        tables.replace_partitions(alerts_df, table, "day", result.partitions)
        if changes:
            event = F.when(is_alert & was_alert, "revised").when(is_alert, "raised")
            changed_df = windows_df.filter("NOT pct_change <=> previous_pct_change")
            events_df = changed_df.withColumn(
                "event", event.when(was_alert, "withdrawn")
            )
            _write_batch_log(events_df.filter("event IS NOT NULL"), changes, result)

    state_path = f"{progress.checkpoint}/windows"
    merged_table = MergedTable(
        state_path,
        progress,
        aggregate_windows,
        merge_windows,
        "day",
        on_change=publish_alerts,
    )
    return merged_table.follow(flat.select("symbol", *movers.EVENT_ORDER))


def symbol_sessions(
    flat: DataFrame, table: str, progress: Progress, silence: timedelta = TEN_MINUTES
) -> StreamingQuery:
    """Maintain a table of sessions per symbol, split on inactivity gaps longer than ``silence``.

    Ticks within one pane of that width always share a session, so each batch is pre-aggregated by
    pane. Sessions are partitioned by the last day on which a tick could still extend them.
    """

    def aggregate_panes(batch_df: DataFrame) -> DataFrame:
        return (
            ticks.filter_has_event_time(batch_df)
            .groupBy("symbol", times.bucket("ts", silence).alias("pane"))
            .agg(
                F.min("ts").alias("session_start"),
                F.max("ts").alias("session_end"),
                F.count("*").alias("n_ticks"),
                F.min("close_24h").alias("low_price"),
                F.max("close_24h").alias("high_price"),
            )
            .withColumn("day", times.utc_date("session_start"))
        )

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        by_start = Window.partitionBy("symbol").orderBy("session_start")
        previous_end = F.max("session_end").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "is_new",
                F.col("session_start") > times.add_duration(previous_end, silence),
            )
            .withColumn("session", F.count_if("is_new").over(by_start))
            .groupBy("symbol", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_ticks").alias("n_ticks"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
            .withColumn(
                "day", times.utc_date(times.add_duration("session_end", silence))
            )
            .drop("session")
        )

    merged_table = MergedTable(
        table, progress, aggregate_panes, merge_sessions, "day", open_ended=True
    )
    return merged_table.follow(flat.select("symbol", "ts", "close_24h"))


def current_features(
    flat: DataFrame, table: str, progress: Progress, changes: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest feature row into ``table``, and append changed rows to ``changes``.

    Each stored row also has ``recent``, the symbol's last ten ticks, into which late ticks are
    merged in order, and ``changed``, which indicates whether the latest batch modified the row.
    """
    buffer_size = features.LOOK_BACK + 1

    def collect_recent_ticks(batch_df: DataFrame) -> DataFrame:
        tick_list = F.collect_list(F.struct(*features.TICK_ORDER)).alias("arrived")
        recent_df = (
            features.get_last_ticks(ticks.filter_has_event_time(batch_df), buffer_size)
            .groupBy("symbol")
            .agg(tick_list)
        )
        return recent_df.withColumn("recent", F.slice("arrived", 1, 0))

    def compute_features(df: DataFrame) -> DataFrame:
        per_symbol_df = df.groupBy("symbol").agg(
            F.flatten(F.collect_list("recent")).alias("before"),
            F.flatten(F.collect_list("arrived")).alias("arrived"),
        )
        recent_ticks = F.slice(
            F.sort_array(F.concat("before", "arrived"), asc=False), 1, buffer_size
        )
        oldest_first = Window.partitionBy("symbol").orderBy(F.desc("age"))
        return (
            per_symbol_df.withColumn("recent", recent_ticks)
            .select("*", F.posexplode("recent").alias("age", "tick"))
            .select("*", "tick.*", F.expr("recent != before AS changed"))
            .withColumns(features.backward_features(oldest_first))
            .filter("age = 0")
            .select(
                "symbol",
                "ts",
                *features.NUMERIC_COLUMNS,
                *features.FEATURES,
                "changed",
                "recent",
            )
        )

    def publish_changes(result: MergeResult) -> None:
        if changes:
            _write_batch_log(
                result.rows.filter("changed").drop("changed", "recent"), changes, result
            )

    merged_table = MergedTable(
        table,
        progress,
        collect_recent_ticks,
        compute_features,
        on_change=publish_changes,
    )
    return merged_table.follow(flat.select(*features.TICK_COLUMNS))
