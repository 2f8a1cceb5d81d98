"""Readers for captures: folders with one Parquet table for each pipeline stage.

Named queries run over a capture, which makes any job reproducible on recorded traffic.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticklane import schemas, session
from ticklane.sources import feed, tables
from ticklane.sources.files import FileSystem
from ticklane.sources.topic import FolderTopic

# Recorded data has no current time, so lookback windows end at this timestamp by default.
DEFAULT_NOW = datetime(2025, 1, 1, 6, tzinfo=UTC)

_SINGLE_RUN_TABLES = {
    "topic_records": "run_topic_records",
    "lake_lines": "run_lake_lines",
    "tick_envelopes": "run_envelopes",
}


class Capture:
    """Reader for the tables in ``folder``. ``aliases`` maps logical table names to stored names."""

    def __init__(
        self, spark: SparkSession, folder: str, aliases: dict[str, str] | None = None
    ):
        self._spark = session.configure(spark)
        self._folder, self._names = folder, aliases or {}

    def of_one_run(self) -> "Capture":
        """Return a capture of the topic, lake and envelope table from a single pipeline run."""
        return Capture(self._spark, self._folder, _SINGLE_RUN_TABLES)

    def frames(self) -> DataFrame:
        """Read raw feed messages with their receive time."""
        return self._spread(
            feed.read(self._spark, self._path("feed_frames")), "feed_frames"
        )

    def damaged_frames(self) -> DataFrame:
        """Read frames recorded by a collector with an unreliable connection."""
        return self._spread(
            feed.read(self._spark, self._path("damaged_frames")), "damaged_frames"
        )

    def frame_stream(self) -> DataFrame:
        return self._spread(
            feed.stream(self._spark, self._path("feed_frames")), "feed_frames"
        )

    def topic(self) -> FolderTopic:
        """Return the topic of published envelopes, stored as consumer records."""
        return FolderTopic(self._path("topic_records"))

    def records(self) -> DataFrame:
        return self._spread(self.topic().read(self._spark), "topic_records")

    def record_stream(self) -> DataFrame:
        return self._spread(self.topic().stream(self._spark), "topic_records")

    def lake_lines(self) -> DataFrame:
        """Read the lake archive, which has one row per line of each file."""
        return tables.read(
            self._spark, self._path("lake_lines"), schemas.LAKE_LINE_SCHEMA
        )

    def lake_lines_to_parse(self) -> DataFrame:
        return self._spread(self.lake_lines(), "lake_lines")

    def envelopes(self) -> DataFrame:
        """Read the nested envelope table."""
        return tables.read(
            self._spark, self._path("tick_envelopes"), schemas.ENVELOPE_SCHEMA
        )

    def ticks(self) -> DataFrame:
        """Read the typed tick history."""
        return tables.read(
            self._spark, self._path("market_ticks"), schemas.FLAT_TICK_SCHEMA
        )

    def tick_stream(self) -> DataFrame:
        return tables.stream(
            self._spark, self._path("market_ticks"), schemas.FLAT_TICK_SCHEMA
        )

    def _path(self, table: str) -> str:
        return f"{self._folder}/{self._names.get(table, table)}.parquet"

    def _spread(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition a single-file table across all cores if it has too few row groups to use them.

        Captures are often shared as single files, and parsing each row is expensive.
        """
        path = self._path(table)
        parallelism = self._spark.sparkContext.defaultParallelism
        fs = FileSystem(self._spark, path)
        if fs.is_file(path) and 2 * fs.row_groups(path) <= parallelism:
            return df.repartition(parallelism)
        return df
