"""Named queries for ingestion from the feed through the topic to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.functions import lake_paths
from ticklane.functions.columns import length_or_zero, with_column_no_pushdown
from ticklane.operators import envelopes
from ticklane.plans.staging import create_workspace
from ticklane.sources import tables
from ticklane.sources.capture import Capture
from ticklane.streaming import prices, transport


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each frame as an envelope and return the published payload elements."""
    workspace = create_workspace(spark)
    feed = Capture(spark, data_dir).frame_stream()
    transport.publish_frames(
        feed, workspace.topic, workspace.progress("publish")
    ).awaitTermination()
    envelope = F.from_json(envelopes.record_text(), schemas.OPEN_ENVELOPE_SCHEMA)
    published = with_column_no_pushdown(
        workspace.topic.read(spark), "envelope", envelope
    )
    format_entry_sql = "entry -> entry.key || '=' || coalesce(entry.value, 'null')"
    pairs_sql = f"transform(sort_array(map_entries(raw)), {format_entry_sql})"
    return envelopes.elements(published.select("envelope.*")).selectExpr(
        "t_ms",
        "pos",
        "symbol",
        "close",
        f"array_join({pairs_sql}, '|') AS raw_pairs",
        "raw_text",
    )


def topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's envelopes to five-minute lake partitions and summarize each line."""
    workspace = create_workspace(spark)
    records = Capture(spark, data_dir).record_stream()
    transport.land_records(
        records, workspace.lake, workspace.progress("land")
    ).awaitTermination()
    return envelopes.decode(
        workspace.lake.lines(spark), "line_text", ["symbol"]
    ).select(
        lake_paths.extract_time_folder("file_path").alias("folder"),
        "t_ms",
        length_or_zero("payload").alias("n_ticks"),
        F.concat_ws(",", "payload.symbol").alias("symbols"),
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the beginning and return each tick with its partition and offset."""
    workspace = create_workspace(spark)
    topic = Capture(spark, data_dir).topic()
    table = workspace.table("replayed")
    transport.replay_topic(
        spark, topic, table, workspace.progress("replay")
    ).awaitTermination()
    return tables.read_or_empty(spark, table, transport.REPLAYED_TICK_SCHEMA)


def envelope_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the envelope table and return the published records."""
    topic = create_workspace(spark).topic
    transport.republish_envelopes(Capture(spark, data_dir).envelopes(), topic)
    published = topic.read(spark).select(envelopes.record_text().alias("value_json"))
    envelope = F.from_json(
        "value_json", f"t_ms BIGINT, payload {schemas.payload_type(['symbol'])}"
    )
    return with_column_no_pushdown(published, "envelope", envelope).select(
        "envelope.t_ms",
        length_or_zero("envelope.payload").alias("n_ticks"),
        "value_json",
    )


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed throughput in frames per second over 250 ms windows."""
    workspace = create_workspace(spark)
    feed = Capture(spark, data_dir).frame_stream()
    table = workspace.table("ingest_rate")
    prices.meter_frames(feed, table, workspace.progress("meter")).awaitTermination()
    return tables.read_or_empty(
        spark, table, "window_start TIMESTAMP, n_frames BIGINT, frames_per_sec DOUBLE"
    )


def payload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable ingest log with each envelope's receive time and first three prices."""
    return envelopes.preview(Capture(spark, data_dir).envelopes())
