"""Streaming ranking over a sliding window that ends at the latest envelope.

Each full minute in the window is stored as one aggregated span per symbol. Only the boundary
minute, which contains the window start, needs individual ticks. Ticks are therefore written once,
by the batch they arrive in, and read back only for that minute. Expired data can never re-enter
the window, so it is evicted from the state.
"""

import json
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.functions import times
from ticklane.operators import envelopes, movers, ticks
from ticklane.session import create_small_dataframe
from ticklane.sources import tables
from ticklane.sources.files import FileSystem

_COLUMNS = ("event_ms", "close_24h")
_MINUTE_MS = times.to_millis(times.MINUTE)


@dataclass(frozen=True)
class LiveRanking:
    """Maintains the ranking in ``table`` and stores its state in ``folder``.

    A batch reads only state from earlier batches and overwrites only state that the previous batch
    no longer needed, so it is safe to replay after a restart.
    """

    table: str
    folder: str
    span: timedelta
    k: int

    def update(self, records_df: DataFrame, batch_id: int) -> None:
        """Update the ranking with a batch of topic records. Batch IDs start at 0."""
        spark = records_df.sparkSession
        end_ms, minutes_by_slot = self._window(spark, batch_id - 1)
        batch_max_ms = ticks.get_latest_receive_time(envelopes.from_records(records_df))
        end_ms = max({end_ms, batch_max_ms} - {None}, default=None)
        if end_ms is None:
            tables.replace(
                create_small_dataframe(spark, [], schemas.RANKING_SCHEMA), self.table
            )
            self._save_window(spark, batch_id, None, {})
            return

        start_ms = end_ms - times.to_millis(self.span)
        boundary_minute = start_ms - start_ms % _MINUTE_MS
        free_slot = next(str(n) for n in count() if str(n) not in minutes_by_slot)
        envelopes_df = envelopes.from_records(records_df, *_COLUMNS)
        new_df = ticks.unnest(
            envelopes_df.filter(F.col("t_ms").between(start_ms, end_ms)), *_COLUMNS
        )
        new_df = new_df.withColumn("minute", times.floor_millis("t_ms", times.MINUTE))
        new_df = tables.replace(
            new_df.sortWithinPartitions("t_ms"), f"{self._ticks}/slot={free_slot}"
        )

        spans_df = movers.aggregate_spans(
            new_df, ["minute", "symbol"], movers.RECEIVE_ORDER
        )
        if minutes_by_slot:
            spans_df = spans_df.union(
                tables.read(spark, self._spans(batch_id - 1), spans_df.schema)
            )
        full_minutes_df = movers.merge_spans(
            spans_df.filter(f"minute > {boundary_minute}"), ["minute", "symbol"]
        )
        full_minutes_df = tables.replace(full_minutes_df, self._spans(batch_id))

        minutes_by_slot[free_slot] = [
            int(minute) for minute in tables.get_partition_values(new_df, "minute")
        ]
        boundary_slots = [
            slot
            for slot, minutes in minutes_by_slot.items()
            if boundary_minute in minutes
        ]
        stored_df = tables.read_partitions(
            spark, self._ticks, new_df.schema, "slot", boundary_slots
        )
        boundary_df = stored_df.filter(
            f"minute = {boundary_minute} AND t_ms >= {start_ms}"
        )
        window_df = full_minutes_df.union(
            movers.aggregate_spans(
                boundary_df, ["minute", "symbol"], movers.RECEIVE_ORDER
            )
        )
        ranked_df = movers.rank(
            movers.with_change(movers.merge_spans(window_df, ["symbol"])), k=self.k
        )
        ranked_df = ranked_df.withColumn("window_ts", F.timestamp_millis(F.lit(end_ms)))
        tables.replace(ranked_df.select(*movers.RANKING_COLUMNS), self.table)

        active_slots = {
            s: minutes
            for s, minutes in minutes_by_slot.items()
            if any(m >= boundary_minute for m in minutes)
        }
        self._save_window(spark, batch_id, end_ms, active_slots)

    @property
    def _ticks(self) -> str:
        return f"{self.folder}/ticks"

    def _spans(self, batch_id: int) -> str:
        return f"{self.folder}/spans/{batch_id % 2}"

    def _window(self, spark: SparkSession, batch_id: int) -> tuple[int | None, dict]:
        """Load the latest receive time and the minutes stored in each tick slot, as of a batch."""
        state_path = f"{self.folder}/window-{batch_id % 2}.json"
        return (
            json.loads(FileSystem(spark, state_path).read_text(state_path))
            if batch_id >= 0
            else (None, {})
        )

    def _save_window(self, spark: SparkSession, batch_id: int, *state) -> None:
        state_path = f"{self.folder}/window-{batch_id % 2}.json"
        FileSystem(spark, state_path).write_text(state_path, json.dumps(state))
