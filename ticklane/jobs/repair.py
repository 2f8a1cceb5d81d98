"""Repair a lake by reconciling it with its source topic.

Envelopes are matched on the content that the envelope table would store. After a repair, each
envelope in the topic has the same number of copies in the lake. Envelopes found only in the lake
are all retained, since they may have expired from the topic.

Each run recomputes the differences and writes whole files atomically, so an interrupted run is
completed by the next, and a run with nothing to repair writes nothing. Ingestion into the lake
must be paused during a repair.
"""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.lake_paths import DATA_SUFFIX
from ticklane.operators import envelopes, reconciliation
from ticklane.operators.series import Series
from ticklane.sources import scratch, tables
from ticklane.sources.lake import TARGET_FILE_BYTES, Lake
from ticklane.streaming import transport

# For added envelopes, ``origin`` and ``position`` are the topic partition and offset. For removed
# envelopes, they are the file path and the line's byte offset.
CHANGE_SCHEMA = "change STRING, origin STRING, position BIGINT, line_text STRING"
_LOCATION_COLUMNS = ["origin", "position"]


def repair_lake(records_df: DataFrame, lake: Lake, changes: str) -> None:
    """Add missing envelopes, remove excess duplicates, and log both to the ``changes`` table."""
    spark = records_df.sparkSession
    origin = F.format_string("%s/%d", "topic", "msg_partition")
    topic_df = records_df.withColumns(
        {"origin": origin, "position": F.col("msg_offset")}
    )

    def read_lines(files_df: DataFrame) -> DataFrame:
        return lake.read(files_df).toDF(*_LOCATION_COLUMNS, "line_text")

    with scratch.workspace(spark) as materialize:
        files_df = materialize(lake.files(spark))
        copies_df = _decode_copies(
            topic_df.withColumn("line_text", envelopes.record_text()), landed=False
        ).union(_decode_copies(read_lines(files_df), landed=True))
        unmatched_df = materialize(
            _find_unmatched_copies(materialize(copies_df), materialize)
        )
        missing_df, duplicates_df = (
            unmatched_df.filter(condition).select(*_LOCATION_COLUMNS)
            for condition in ("NOT landed", "landed")
        )

        to_add_df = materialize(
            transport.lake_lines(
                topic_df.join(missing_df, _LOCATION_COLUMNS, "semi"),
                lake.layout,
                _LOCATION_COLUMNS,
            )
        )
        affected_files_df = files_df.join(
            duplicates_df.selectExpr("origin AS file_path"), "file_path", "semi"
        )
        delete_markers_df = duplicates_df.withColumn("removed", F.lit(True))
        to_rewrite_df = materialize(
            read_lines(affected_files_df).join(
                delete_markers_df, _LOCATION_COLUMNS, "left"
            )
        )

        _log_changes(to_add_df, to_rewrite_df.filter("removed"), changes, materialize)
        lake.write(_assign_new_files(to_add_df), "position")
        lake.write(
            to_rewrite_df.selectExpr(
                "origin AS file_path",
                "position",
                "if(removed, NULL, line_text) AS line_text",
            ),
            "position",
        )


def _decode_copies(lines_df: DataFrame, landed: bool) -> DataFrame:
    decoded_df = envelopes.decode(lines_df, "line_text").filter("readable")
    content_hash = reconciliation.content_hash().alias("content")
    return decoded_df.select(
        content_hash, F.lit(landed).alias("landed"), *_LOCATION_COLUMNS
    )


def _find_unmatched_copies(
    copies_df: DataFrame, materialize: scratch.MaterializeFn
) -> DataFrame:
    """For each topic envelope, return the trailing excess copies in either the topic or the lake."""
    counts_df = copies_df.groupBy("content").agg(
        F.expr("count_if(NOT landed) AS n_sent"), F.expr("count_if(landed) AS n_landed")
    )
    mismatched_df = materialize(counts_df.filter("n_sent > 0 AND n_sent != n_landed"))
    series = Series(
        materialize(copies_df.join(mismatched_df, "content")),
        ["content", "landed"],
        _LOCATION_COLUMNS,
    )
    numbered_df = series.annotate({}, position="copy")
    return numbered_df.filter("copy > least(n_sent, n_landed)").select(
        "landed", *_LOCATION_COLUMNS
    )


def _assign_new_files(lines_df: DataFrame) -> DataFrame:
    """Hash lines into new files, using the largest folder's required file count for all folders."""
    folder_sizes_df = lines_df.groupBy("folder").agg(
        F.sum(F.octet_length("line_text")).alias("n_bytes")
    )
    n_files = math.ceil(
        (folder_sizes_df.agg(F.max("n_bytes")).first()[0] or 1) / TARGET_FILE_BYTES
    )
    path_template = f"%s/repair-{uuid.uuid4().hex}-%05d{DATA_SUFFIX}"
    file_index = F.pmod(F.hash(*_LOCATION_COLUMNS), n_files)
    return lines_df.withColumn(
        "file_path", F.format_string(path_template, "folder", file_index)
    )


def _log_changes(
    added_df: DataFrame,
    removed_df: DataFrame,
    table: str,
    materialize: scratch.MaterializeFn,
) -> None:
    """Log changes before they are applied, skipping any already logged by an interrupted run."""
    planned_df = added_df.selectExpr(
        "'added' AS change", *_LOCATION_COLUMNS, "line_text"
    ).union(removed_df.selectExpr("'removed'", *_LOCATION_COLUMNS, "line_text"))
    logged_df = tables.read_or_empty(added_df.sparkSession, table, CHANGE_SCHEMA)
    new_changes_df = materialize(planned_df.subtract(logged_df))
    if not new_changes_df.isEmpty():
        new_changes_df.write.mode("append").parquet(table)
