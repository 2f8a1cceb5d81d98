"""Merge micro-batches into a plain Parquet table with exactly-once semantics.

A watermark would drop late ticks, and streaming state without one would grow unbounded, so the
table itself holds the state. Each batch is reduced and combined with only the affected partitions,
which are then overwritten. The combined rows are staged first, so a batch retried after a restart
publishes the staged rows instead of being applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticklane.session import cached
from ticklane.sources import tables
from ticklane.streaming.progress import Progress

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeResult:
    """The partitions overwritten and the rows written by one batch."""

    batch_id: int
    partitions: list[str]
    rows: DataFrame


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path``, incrementally maintained as ``combine(reduce(all input so far))``.

    ``reduce`` turns a batch into partial aggregates. ``combine`` merges any mix of partial
    aggregates and stored rows into the rows to store. With ``open_ended``, a row can also affect
    all later partitions. ``on_change`` is called after every merge and may receive the same result
    again after a restart. ``screen`` receives each batch's partial aggregates once they are
    computed and returns the rows to merge.
    """

    path: str
    progress: Progress
    reduce: Transform
    combine: Transform
    partition_by: str | None = None
    open_ended: bool = False
    on_change: Callable[[MergeResult], None] | None = None
    screen: Transform | None = None

    def __post_init__(self):
        if not tables.is_path(self.path):
            raise ValueError(f"a merged table needs a path, such as ./{self.path}")

    def follow(self, stream_df: DataFrame) -> StreamingQuery:
        return self.progress.each_batch(stream_df, self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch idempotently."""
        spark = batch_df.sparkSession
        self.progress.claim(spark, self.path)
        first_batch_id = self.progress.once(spark, "first-batch", lambda: batch_id)
        write_fn = self._create if batch_id == first_batch_id else self._update

        def apply_batch() -> None:
            with cached(self.reduce(batch_df)) as partial_df:
                result = write_fn(
                    self.screen(partial_df) if self.screen else partial_df, batch_id
                )
            if self.on_change:
                self.on_change(result)

        self.progress.once(spark, "merged", apply_batch, batch_id)

    def _create(self, partial_df: DataFrame, batch_id: int) -> MergeResult:
        """Write the first batch without staging, as there is no existing data to corrupt."""
        combined_df = self.combine(partial_df)
        if self.partition_by:
            combined_df = tables.cluster_by(combined_df, self.partition_by)
        return MergeResult(
            batch_id, [], tables.replace(combined_df, self.path, self.partition_by)
        )

    def _update(self, partial_df: DataFrame, batch_id: int) -> MergeResult:
        spark = partial_df.sparkSession
        schema = self.combine(partial_df).schema
        path, partition_by = self.path, self.partition_by
        staging_path = f"{self.progress.checkpoint}/staged"

        def stage_merged_rows() -> list[str]:
            if partition_by:
                affected_partitions = self._touched(partial_df)
                existing_df = tables.read_partitions(
                    spark, path, schema, partition_by, affected_partitions
                )
            else:
                affected_partitions = []
                existing_df = tables.read(spark, path, schema)
            union_df = existing_df.unionByName(partial_df, allowMissingColumns=True)
            tables.replace(self.combine(union_df), staging_path)
            return affected_partitions

        affected_partitions = self.progress.once(
            spark, "staged", stage_merged_rows, batch_id
        )
        staged_df = tables.read(spark, staging_path, schema)
        if partition_by:
            tables.replace_partitions(
                staged_df, path, partition_by, affected_partitions
            )
        else:
            tables.replace(staged_df, path)
        return MergeResult(batch_id, affected_partitions, staged_df)

    def _touched(self, partial_df: DataFrame) -> list[str]:
        batch_partitions = tables.get_partition_values(partial_df, self.partition_by)
        if not (self.open_ended and batch_partitions):
            return batch_partitions
        stored_partitions = tables.list_stored_partitions(
            partial_df.sparkSession, self.path, self.partition_by
        )
        return [value for value in stored_partitions if value >= batch_partitions[0]]
