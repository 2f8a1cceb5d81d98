"""Streaming envelope ingestion: feed to topic, topic to lake, and lake to table."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane import session
from ticklane.functions import json_text, times
from ticklane.functions.columns import with_column_no_pushdown
from ticklane.functions.lake_paths import DATA_FOLDER, Layout
from ticklane.jobs import loading
from ticklane.operators import envelopes, frames, ticks
from ticklane.sources import tables
from ticklane.sources.lake import QUARANTINE_FOLDER, STAGING_FOLDER, Lake
from ticklane.sources.topic import EARLIEST, FolderTopic, StartingOffsets, Topic
from ticklane.streaming.arrivals import FILES_PER_BATCH, Arrivals
from ticklane.streaming.progress import Progress

log = logging.getLogger(__name__)

REPLAYED_TICK_SCHEMA = (
    "topic STRING, msg_partition BIGINT, msg_offset BIGINT, pos INT, readable BOOLEAN, "
    "t_ms BIGINT, symbol STRING, close STRING"
)


def publish_frames(
    feed_df: DataFrame, topic: Topic, progress: Progress
) -> StreamingQuery:
    """Publish each frame as one envelope, including unparseable frames, without a shuffle."""
    if isinstance(topic, FolderTopic):
        progress.claim(feed_df.sparkSession, topic.path)
    return progress.start(topic.publisher(envelopes.encode(frames.normalize(feed_df))))


def republish_envelopes(envelopes_df: DataFrame, topic: Topic) -> None:
    """Republish all envelopes from a table in a single batch."""
    topic.publish(envelopes.encode(envelopes_df))


def lake_lines(
    records_df: DataFrame, layout: Layout, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each topic record to a row of ``passthrough_columns``, ``folder`` and ``line_text``.

    Envelopes retain their raw text, so no field is lost. They are partitioned by ``t_ms``, falling
    back to the send time. Other records are quarantined in full, with their bytes Base64-encoded.
    """
    session.configure(records_df.sparkSession)
    text = F.col("text")
    text_df = records_df.withColumn("text", envelopes.record_text())
    parsed_df = with_column_no_pushdown(
        text_df, "envelope", json_text.parse_object(text)
    )
    t_ms = json_text.scalar(
        json_text.get_path(F.col("envelope"), "t_ms"), "BIGINT", "bigint"
    )
    partition_time_ms = F.coalesce(
        times.calendar_millis("t_ms"), F.unix_millis("msg_timestamp")
    )
    send_date = times.utc_date("msg_timestamp").cast("string")
    # Line breaks in valid JSON are only whitespace between tokens, so replacing them is safe.
    single_line = F.replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    is_envelope = F.isnotnull("envelope")
    return parsed_df.withColumn("t_ms", t_ms).select(
        *passthrough_columns,
        F.when(
            is_envelope,
            F.concat(F.lit(f"{DATA_FOLDER}/"), layout.folder_for(partition_time_ms)),
        )
        .otherwise(F.concat(F.lit(f"{QUARANTINE_FOLDER}/sent_on="), send_date))
        .alias("folder"),
        F.when(is_envelope, single_line)
        .otherwise(json_text.to_json_line(F.struct(*records_df.columns)))
        .alias("line_text"),
    )


def land_batch(
    records_df: DataFrame, batch_id: int, lake: Lake, progress: Progress
) -> None:
    """Append a batch to the lake exactly once, regardless of where a previous attempt failed.

    Files are staged in a hidden directory and then moved into place, so the lake needs no commit
    log and can be shared with other readers and writers.
    """
    spark = records_df.sparkSession
    writer_id = progress.once(spark, "writer", lambda: uuid.uuid4().hex)
    staging_path = f"{lake.root}/{STAGING_FOLDER}/{writer_id}"
    lines_df = lake_lines(records_df, lake.layout)
    progress.once(spark, "staged", lambda: lake.stage(lines_df, staging_path), batch_id)
    lake.publish_staged(spark, staging_path)


def land_records(
    records_df: DataFrame, lake: Lake, progress: Progress
) -> StreamingQuery:
    """Append the topic's envelopes to the lake and quarantine all other records."""
    lake.create(records_df.sparkSession)
    return progress.each_batch(
        records_df,
        lambda batch_df, batch_id: land_batch(batch_df, batch_id, lake, progress),
    )


def refresh_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    progress: Progress,
    files_per_batch: int = FILES_PER_BATCH,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Append the envelopes from each new lake file to the table at ``table``, exactly once.

    As long as the lake is append-only, the result matches a full reload. The number of corrupt
    lines is logged, and the lines are written with their source file to ``quarantine``, if provided.
    Fields outside the declared schema are dropped; ``evolving.EvolvingTable`` preserves them.
    """
    progress.claim(spark, table)
    staging_path = f"{table}/{STAGING_FOLDER}/rows"

    def stage_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = loading.table_rows(lines_df.drop("line_start"), with_corrupt=True)
        corrupt_df = loading.corrupt_lines(
            tables.replace(parsed_df, staging_path, ticks.RECEIVE_DATE)
        )
        if n_corrupt := corrupt_df.count():
            log.warning(
                "refresh %d of %s set %d corrupt lines aside",
                batch_id,
                table,
                n_corrupt,
            )
            if quarantine:
                tables.replace(corrupt_df, f"{quarantine}/batch={batch_id}")

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        progress.once(
            spark, "staged", lambda: stage_batch(lines_df, batch_id), batch_id
        )
        dates = set(
            tables.list_stored_partitions(spark, staging_path, ticks.RECEIVE_DATE)
        )
        partition_dirs = [
            f"{ticks.RECEIVE_DATE}={date}" for date in dates - {loading.CORRUPT_DATE}
        ]
        tables.append_staged(spark, staging_path, table, partition_dirs)

    return Arrivals(spark, lake, files_per_batch, by_time=True).each_batch(
        progress, append_batch
    )


def replay_topic(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: Progress,
    starting_offsets: StartingOffsets = EARLIEST,
) -> StreamingQuery:
    """Decode the topic into ``REPLAYED_TICK_SCHEMA`` rows that trace each tick to its source record."""
    progress.claim(spark, table)
    records_df = topic.stream(spark, starting_offsets)
    decoded_df = envelopes.decode(
        records_df, envelopes.record_text(), ["symbol", "close"]
    )
    ticks_df = envelopes.elements(decoded_df).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "pos",
        "readable",
        "t_ms",
        "symbol",
        "close",
    )
    return progress.start(ticks_df.writeStream.format("parquet").option("path", table))
