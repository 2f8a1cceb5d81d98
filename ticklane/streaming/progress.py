"""Start streaming queries and checkpoint the completed steps of each batch."""

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklane.functions import times
from ticklane.sources.files import FileSystem

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Progress:
    """A stream's checkpoint location, which must be on durable storage, and its trigger interval.

    If ``every`` is set, the stream runs until stopped. Otherwise it processes all available data
    and terminates.
    """

    checkpoint: str
    every: timedelta | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/stream")
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{times.to_millis(self.every)} milliseconds"
        ).start()

    def each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on every batch. The last batch may be replayed after a restart."""
        return self.start(df.writeStream.foreachBatch(process_batch))

    def claim(self, spark: SparkSession, path: str) -> None:
        """Raise ``FileExistsError`` if the target is not empty when this checkpoint first uses it.

        A new checkpoint restarts batch IDs at zero, which would skip or duplicate rows.
        """

        def require_empty() -> None:
            if FileSystem(spark, path).names(path):
                raise FileExistsError(f"{path} was not written from {self.checkpoint}")

        self.once(spark, "claimed", require_empty)

    def once(
        self,
        spark: SparkSession,
        step: str,
        action: Callable[[], Outcome],
        batch_id: int = 0,
    ) -> Outcome:
        """Run ``action`` unless ``step`` has completed for this or a later batch; return its result.

        Each step has one small marker file. If a crash leaves it partially written, the step has
        only just finished and nothing depends on it yet, so it is safe to rerun.
        """
        if marker := self._note(spark, step, batch_id):
            return marker["outcome"]
        result = action()
        path = f"{self.checkpoint}/{step}.json"
        FileSystem(spark, path).write_text(
            path, json.dumps({"batch_id": batch_id, "outcome": result})
        )
        return result

    def is_done(self, spark: SparkSession, step: str, batch_id: int) -> bool:
        """Return whether ``once`` has completed ``step`` for this or a later batch."""
        return self._note(spark, step, batch_id) is not None

    def _note(self, spark: SparkSession, step: str, batch_id: int) -> dict | None:
        path = f"{self.checkpoint}/{step}.json"
        fs = FileSystem(spark, path)
        with suppress(json.JSONDecodeError):
            marker = json.loads(fs.read_text(path)) if fs.exists(path) else None
            if marker and marker["batch_id"] >= batch_id:
                return marker
        return None
