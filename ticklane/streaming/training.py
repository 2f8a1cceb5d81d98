"""Incremental maintenance of the training table.

A tick changes the label of the preceding row and the features of the next nine rows, which may be
days away for a rarely quoted symbol. The table is partitioned by period and symbol hash bucket. A
small index of tick counts per symbol and partition identifies the partitions with affected rows
and those that supply their window context. Only these are read, and the affected ones overwritten.

Ticks and the index are stored in *segments* with tiered compaction: a full tier is merged into one
segment of the next. The segment count therefore grows logarithmically with the number of batches.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane import schemas
from ticklane.functions import times
from ticklane.operators import features, ticks
from ticklane.operators.features import LOOK_BACK
from ticklane.session import cached
from ticklane.sources import tables
from ticklane.streaming.progress import Progress

# Period for ticks with a null event time. It sorts first, as nulls do.
UNTIMED = 0
MAX_BUCKETS = 1000


@dataclass(frozen=True)
class IncrementalTrainingTable:
    """The training table at ``path``, partitioned by ``part`` in the format ``yyyyMMddHHbbb``.

    The key combines the start of an event-time ``period`` with one of ``n_buckets`` symbol hash
    buckets; use more buckets for higher volumes. ``store`` holds all merged ticks and the index.
    Training rows are always recomputed from it, so retrying an interrupted merge is safe.
    """

    path: str
    store: str
    period: timedelta = times.HOUR
    n_buckets: int = 4
    segments_per_merge: int = 16

    def __post_init__(self):
        if not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"there must be from 1 to {MAX_BUCKETS} buckets of symbols"
            )

    def follow(self, envelopes_df: DataFrame, progress: Progress) -> StreamingQuery:
        progress.claim(envelopes_df.sparkSession, self.path)
        return progress.each_batch(envelopes_df, self.merge)

    def read(self, spark: SparkSession) -> DataFrame:
        return tables.read_or_empty(spark, self.path, schemas.TRAINING_ROW_SCHEMA)

    def merge(self, envelopes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of envelopes: insert new rows, and update or delete affected rows.

        Batch IDs start at 0. Replaying a batch is a no-op.
        """
        spark = envelopes_df.sparkSession
        progress = Progress(self.store)
        progress.once(
            spark, "merged", lambda: self._merge(envelopes_df, batch_id), batch_id
        )

    def _merge(self, envelopes_df: DataFrame, batch_id: int) -> None:
        ticks_df = self._with_part(
            ticks.flatten(envelopes_df, features.NUMERIC_COLUMNS)
        )
        new_df = ticks_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        stored_df, index_df = self._store(new_df, batch_id)
        with cached(
            _find_required_symbol_partitions(index_df, batch_id)
        ) as symbol_partitions_df:
            by_segment_df = symbol_partitions_df.withColumn(
                "segment", F.explode("segments")
            )
            stale_partitions, required_partitions, segments = by_segment_df.selectExpr(
                "collect_set(part) FILTER (WHERE is_stale)",
                "collect_set(part)",
                "collect_set(segment)",
            ).first()
            pruned_df = stored_df.filter(
                _is_in("segment", segments) & _is_in("part", required_partitions)
            )
            required_df = pruned_df.join(
                symbol_partitions_df, ["symbol", "part"], "left_semi"
            )
            recomputed_df = self._with_part(
                features.build_training_set(required_df)
            ).filter(_is_in("part", stale_partitions))
            tables.replace_partitions(
                recomputed_df, self.path, "part", map(str, stale_partitions)
            )

    def _with_part(self, df: DataFrame) -> DataFrame:
        period_start = F.coalesce(
            times.hour_label(times.bucket("ts", self.period)), F.lit(UNTIMED)
        )
        bucket = F.pmod(F.hash("symbol"), self.n_buckets)
        return df.withColumn("part", period_start * MAX_BUCKETS + bucket)

    def _segments(self, n_batches: int) -> set[int]:
        """Return the active segment IDs after ``n_batches`` batches.

        Each digit of ``n_batches`` in base ``segments_per_merge`` is the segment count of one tier.
        """
        segments, tier_offset = set(), 0
        while n_batches:
            n_batches, digit = divmod(n_batches, self.segments_per_merge)
            segments.update(range(tier_offset, tier_offset + digit))
            tier_offset += self.segments_per_merge
        return segments

    def _store(self, new_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Compact the batch and any full tiers into a free segment; return all ticks and the index."""
        spark = new_df.sparkSession
        previous_segments = self._segments(batch_id)
        active_segments = self._segments(batch_id + 1)
        (target_segment,) = active_segments - previous_segments

        def read_segments(
            name: str, template_df: DataFrame, segments: set[int]
        ) -> DataFrame:
            path = f"{self.store}/{name}"
            schema = template_df.withColumn("segment", F.lit(target_segment)).schema
            return tables.read_partitions(spark, path, schema, "segment", segments)

        merged_df = new_df.union(
            read_segments("ticks", new_df, previous_segments - active_segments).drop(
                "segment"
            )
        )
        sorted_df = merged_df.sortWithinPartitions("part")
        segment_df = tables.replace(
            sorted_df, f"{self.store}/ticks/segment={target_segment}"
        )
        counts_df = segment_df.groupBy("symbol", "part").agg(
            F.count("*").alias("n"), F.max("batch").alias("batch")
        )
        tables.replace(counts_df, f"{self.store}/index/segment={target_segment}")
        return read_segments("ticks", new_df, active_segments), read_segments(
            "index", counts_df, active_segments
        )


def _is_in(column_name: str, values: list[int]) -> Column:
    return F.expr(
        f"{column_name} IN ({', '.join(map(str, values))})" if values else "false"
    )


def _find_required_symbol_partitions(index_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the (symbol, part) pairs in all stale partitions, plus the pairs they depend on."""
    symbol_partitions_df = (
        index_df.repartition("symbol")
        .groupBy("symbol", "part")
        .agg(
            F.sum("n").alias("n"),
            F.max("batch").alias("batch"),
            F.collect_list("segment").alias("segments"),
        )
        .withColumn(
            "last_row", F.sum("n").over(Window.partitionBy("symbol").orderBy("part"))
        )
        .selectExpr("*", "last_row - n + 1 AS first_row")
    )
    return (
        symbol_partitions_df.withColumn(
            "affected",
            _is_near_marked(F.col("batch") == batch_id, before=1, after=LOOK_BACK),
        )
        .withColumn("is_stale", F.bool_or("affected").over(Window.partitionBy("part")))
        .withColumn(
            "needed", _is_near_marked(F.col("is_stale"), before=LOOK_BACK, after=1)
        )
        .filter("needed")
        .select("symbol", "part", "segments", "is_stale")
    )


def _is_near_marked(is_marked: Column, before: int, after: int) -> Column:
    """Return whether a (symbol, part) pair is marked or near a marked pair.

    It is near if it overlaps the ``before`` rows preceding that pair or the ``after`` rows following it.
    """
    asc_window = Window.partitionBy("symbol").orderBy("part")
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("part"))
    last_marked_row = F.max(F.when(is_marked, F.col("last_row"))).over(asc_window)
    next_marked_row = F.min(F.when(is_marked, F.col("first_row"))).over(desc_window)
    return (F.col("first_row") <= last_marked_row + after) | (
        F.col("last_row") >= next_marked_row - before
    )
