"""Multi-stage pipelines.

Streaming stages resume from their checkpoints and batch stages overwrite their tables, so a
pipeline interrupted at any point is safe to rerun, and later runs ingest only new data.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticklane.jobs import derived_tables, lake_upkeep, repair
from ticklane.jobs.loading import reload_table
from ticklane.operators import dashboard, ticks
from ticklane.sources.lake import Lake
from ticklane.sources.topic import FolderTopic, Topic
from ticklane.streaming import transport
from ticklane.streaming.progress import Progress


@dataclass(frozen=True)
class Workspace:
    """The root directory for a pipeline's topic, lake, tables and checkpoints."""

    root: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/topic")

    @property
    def lake(self) -> Lake:
        return Lake(f"{self.root}/lake")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def progress(self, stage: str) -> Progress:
        return Progress(f"{self.root}/checkpoints/{stage}")


def topic_to_table(records_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Land a stream of topic records in the lake, then load the envelope table from it."""
    transport.land_records(
        records_df, workspace.lake, workspace.progress("land")
    ).awaitTermination()
    return reload_table(
        records_df.sparkSession, workspace.lake, workspace.table("envelopes")
    )


def feed_to_rankings(
    feed_df: DataFrame, workspace: Workspace, now: datetime, topic: Topic | None = None
) -> DataFrame:
    """Build the rankings table from a frame stream via the topic, lake and envelope table."""
    topic = topic or workspace.topic
    transport.publish_frames(
        feed_df, topic, workspace.progress("publish")
    ).awaitTermination()
    envelopes_df = topic_to_table(topic.stream(feed_df.sparkSession), workspace)
    return derived_tables.replace_rankings(
        envelopes_df, workspace.table("rankings"), now
    )


def topic_to_training_set(records_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Build the training table from a record stream via the lake, envelope table and flat view."""
    ticks_df = derived_tables.materialize_feature_input(
        topic_to_table(records_df, workspace)
    )
    return derived_tables.replace_training_table(
        ticks_df, workspace.table("training_set")
    )


def lake_to_dashboard(
    spark: SparkSession, lake: Lake, table: str, now: datetime
) -> DataFrame:
    """Run one dashboard refresh: reload the envelope table and build the live panels from it."""
    envelopes_df = reload_table(spark, lake, table)
    invalid_ts_df = envelopes_df.filter(
        f"{ticks.RECEIVE_DATE} IS NULL AND t_ms IS NOT NULL"
    )
    ticks.report_invalid_timestamps(invalid_ts_df.count())
    return dashboard.build_live_panels(envelopes_df, now)


def backfill_and_reload(archived_df: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Backfill the lake, then reload the envelope table with a source ``folder`` column."""
    lake_upkeep.backfill(archived_df, lake)
    return reload_table(archived_df.sparkSession, lake, table, with_folder=True)


def repair_and_reload(
    records_df: DataFrame, lake: Lake, table: str, changes: str
) -> DataFrame:
    """Repair the lake from the topic's records, then reload the envelope table."""
    repair.repair_lake(records_df, lake, changes)
    return reload_table(records_df.sparkSession, lake, table)
