"""Deduplicate ticks from an at-least-once topic into a tick table."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticklane import schemas
from ticklane.functions import times
from ticklane.operators import envelopes, features, ticks
from ticklane.session import cached
from ticklane.sources import tables
from ticklane.sources.files import FileSystem
from ticklane.streaming.progress import Progress

# A past hour is compacted into one folder once it exceeds this many batch folders.
FOLDERS_PER_HOUR = 8
_MAX_TIME_RANGES = 32
_STORED_TICK_SCHEMA = f"{schemas.CORE_TICK_SCHEMA}, hour BIGINT, batch BIGINT"


def parse_valid_ticks(records: DataFrame) -> DataFrame:
    """Parse topic records into valid ticks with an event time, keeping close and both volumes."""
    decoded_df = envelopes.from_records(records, "event_ms", *features.NUMERIC_COLUMNS)
    return ticks.filter_has_event_time(
        ticks.flatten(decoded_df, features.NUMERIC_COLUMNS)
    )


def append_new_ticks(batch_df: DataFrame, batch_id: int, table: str) -> list[int]:
    """Append ticks not seen in earlier batches, however late, and return the batch's hours.

    Each batch writes its own partition within an hour, so a retry overwrites only its own output.
    """
    fs = FileSystem(batch_df.sparkSession, table)
    with cached(
        batch_df.distinct().withColumn("hour", times.hour_label("ts"))
    ) as incoming_df:
        hours = [int(hour) for hour in tables.get_partition_values(incoming_df, "hour")]
        new_df = incoming_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        if fs.exists(table):
            existing_df = read_candidate_duplicates(incoming_df, hours, table).filter(
                F.col("batch") != batch_id
            )
            join_conditions = [
                new_df[name].eqNullSafe(existing_df[name]) for name in batch_df.columns
            ]
            new_df = new_df.join(existing_df, join_conditions, "left_anti")
        fs.make_folder(table)
        writer = _cluster_and_sort_by_time(new_df).write.partitionBy("hour", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            table
        )
    return hours


def read_candidate_duplicates(
    incoming_df: DataFrame, hours: list[int], table: str
) -> DataFrame:
    """Read the stored ticks within a few time ranges that cover the incoming ticks.

    Duplicates have the same timestamp, so none can fall outside these ranges. The range filter
    prunes files and row groups.
    """
    ts_micros = F.unix_micros("ts")
    by_minute = incoming_df.groupBy(times.bucket("ts", times.MINUTE).alias("minute"))
    time_ranges = sorted(
        by_minute.agg(F.min(ts_micros), F.max(ts_micros)).drop("minute").collect()
    )
    return _read_hours(incoming_df.sparkSession, table, hours).filter(
        _build_time_range_filter(time_ranges)
    )


def compact_past_hours(
    spark: SparkSession,
    table: str,
    touched: list[int],
    progress: Progress,
    batch_id: int,
) -> None:
    """Compact a batch's older hours and the stored hour before its latest, if fragmented."""
    staging_path = f"{progress.checkpoint}/compacted"

    def stage_fragmented_hours() -> list[int]:
        stored_hours = map(int, tables.list_stored_partitions(spark, table, "hour"))
        past_hours = sorted(
            hour for hour in stored_hours if hour < max(touched, default=0)
        )
        fragmented_hours = [
            hour
            for hour in {*past_hours[-1:], *set(touched).intersection(past_hours)}
            if len(FileSystem(spark, table).names(f"{table}/hour={hour}"))
            > FOLDERS_PER_HOUR
        ]
        if fragmented_hours:
            tables.replace(
                _read_hours(spark, table, fragmented_hours), staging_path, "hour"
            )
        return fragmented_hours

    def publish_compacted_hours() -> None:
        for hour in progress.once(
            spark, "compacting", stage_fragmented_hours, batch_id
        ):
            hour_df = _read_hours(spark, staging_path, [hour]).withColumn(
                "batch", F.lit(batch_id)
            )
            tables.replace(
                _cluster_and_sort_by_time(hour_df).drop("hour"),
                f"{table}/hour={hour}",
                "batch",
            )

    progress.once(spark, "compacted", publish_compacted_hours, batch_id)


def keep_distinct(records: DataFrame, table: str, progress: Progress) -> StreamingQuery:
    """Start a query that keeps ``table`` in sync with the topic's deduplicated ticks."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        hours = progress.once(
            spark,
            "appended",
            lambda: append_new_ticks(batch_df, batch_id, table),
            batch_id,
        )
        compact_past_hours(spark, table, hours, progress, batch_id)

    progress.claim(records.sparkSession, table)
    return progress.each_batch(parse_valid_ticks(records), process_batch)


def _read_hours(spark: SparkSession, table: str, hours: list[int]) -> DataFrame:
    return tables.read_partitions(
        spark, table, StructType.fromDDL(_STORED_TICK_SCHEMA), "hour", hours
    )


def _cluster_and_sort_by_time(df: DataFrame) -> DataFrame:
    return tables.cluster_by(df, "hour").sortWithinPartitions("hour", "batch", "ts")


def _build_time_range_filter(time_ranges: list[tuple[int, int]]) -> Column:
    """Build a ``ts`` filter from sorted ranges, merging the closest ones to cap their number."""
    if not time_ranges:
        return F.lit(False)
    gaps = [
        (prev_range[1], next_range[0])
        for prev_range, next_range in pairwise(time_ranges)
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    bounds = [
        f"timestamp_micros({micros})"
        for micros in (time_ranges[0][0], *sum(largest_gaps, ()), time_ranges[-1][1])
    ]
    return F.expr(
        " OR ".join(map("ts >= {} AND ts <= {}".format, bounds[::2], bounds[1::2]))
    )
