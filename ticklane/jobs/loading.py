"""Load JSON lines from the lake into the envelope table."""

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions import lake_paths, times
from ticklane.operators import envelopes, lake_schema, ticks
from ticklane.operators.ticks import RECEIVE_DATE
from ticklane.sources import scratch, tables
from ticklane.sources.lake import IN_TIME_ORDER, Lake

log = logging.getLogger(__name__)

# Sentinel date: no envelope is dated before year 1. Corrupt lines are staged in this partition
# before moving to the quarantine table, so one scan of the lake populates both tables.
CORRUPT_DATE = "0000-01-01"


def reload_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    quarantine_table: str | None = None,
    detect_schema: bool = False,
    with_folder: bool = False,
    max_fields: int = lake_schema.MAX_FIELDS,
) -> DataFrame:
    """Overwrite ``table`` with all envelopes in the lake, and return the table.

    Corrupt lines never fail the load; if ``quarantine_table`` is set, they are written there with
    their file path. ``detect_schema`` infers the schema from the data instead of using the declared
    one, and fails if it has more than ``max_fields`` fields. ``with_folder`` adds a ``folder``
    column with each envelope's source folder.
    """
    log.info("load started: %s into %s", lake.root, table)
    start_time = time.monotonic()
    with scratch.workspace(spark) as materialize:
        # Schema inference materializes the lines and reads them back, which would lose their order.
        lines_df = lake.lines(spark, pin=None if detect_schema else materialize).drop(
            "line_start"
        )
        if with_folder:
            lines_df = lines_df.withColumn(
                "folder", lake_paths.parent_path("file_path")
            )
        if detect_schema:
            loaded_df = _load_with_inferred_schema(
                lines_df, table, quarantine_table, max_fields
            )
        else:
            loaded_df = _load_with_declared_schema(lines_df, table, quarantine_table)
    log.info("load finished: %s in %.1f s", table, time.monotonic() - start_time)
    return loaded_df


def table_rows(lines_df: DataFrame, with_corrupt: bool) -> DataFrame:
    """Parse (file_path, line_text) rows into envelope table rows, clustered by time for writing.

    If ``with_corrupt``, each corrupt line becomes a ``CORRUPT_DATE`` row with two fallback payload
    entries: its file path and its text. Lines flagged ``IN_TIME_ORDER`` are not shuffled.
    """
    decoded_df = envelopes.decode(
        lines_df.filter(~lake_paths.is_blank("line_text")), "line_text"
    )
    corrupt_payload_sql = (
        "transform(array(file_path, line_text), "
        "text -> struct(NULL AS symbol, NULL AS close, NULL AS raw, text AS raw_text))"
    )
    envelopes_df = ticks.with_receive_date(
        decoded_df if with_corrupt else decoded_df.filter("readable")
    )
    corrupt_overrides = {
        "payload": F.expr(f"if(readable, payload, {corrupt_payload_sql})"),
        RECEIVE_DATE: F.expr(f"if(readable, {RECEIVE_DATE}, DATE '{CORRUPT_DATE}')"),
    }
    in_order = (
        F.col(IN_TIME_ORDER) if IN_TIME_ORDER in lines_df.columns else F.lit(False)
    )
    return _cluster_by_time(envelopes_df.withColumns(corrupt_overrides), in_order).drop(
        IN_TIME_ORDER
    )


def corrupt_lines(loaded_df: DataFrame) -> DataFrame:
    """Extract ``file_path`` and ``line_text`` of corrupt lines from stored ``table_rows`` output."""
    return loaded_df.filter(f"{RECEIVE_DATE} = DATE '{CORRUPT_DATE}'").selectExpr(
        "payload[0].raw_text AS file_path", "payload[1].raw_text AS line_text"
    )


def _load_with_declared_schema(
    lines_df: DataFrame, table: str, quarantine_table: str | None
) -> DataFrame:
    loaded_df = tables.replace(
        table_rows(lines_df, bool(quarantine_table)), table, RECEIVE_DATE
    )
    if not quarantine_table:
        return loaded_df
    tables.replace(corrupt_lines(loaded_df), quarantine_table)
    return tables.empty_partition(loaded_df, table, RECEIVE_DATE, CORRUPT_DATE)


def _load_with_inferred_schema(
    lines_df: DataFrame, table: str, quarantine_table: str | None, max_fields: int
) -> DataFrame:
    """Infer the schema and load. Small files are compacted first, as inference adds a scan."""
    with scratch.workspace(lines_df.sparkSession) as materialize:
        non_blank_df = materialize(lines_df.filter(~lake_paths.is_blank("line_text")))
        decoded_df = lake_schema.decode_detected(non_blank_df, max_fields)
        if quarantine_table:
            corrupt_df = decoded_df.filter("NOT readable").select(
                "file_path", "line_text"
            )
            tables.replace(tables.cluster_by(corrupt_df), quarantine_table)
        envelopes_df = ticks.with_receive_date(decoded_df.filter("readable"))
        return tables.replace(
            _cluster_by_time(envelopes_df, in_order=F.lit(False)), table, RECEIVE_DATE
        )


def _cluster_by_time(decoded_df: DataFrame, in_order: Column) -> DataFrame:
    """Cluster rows by time so that lookback queries can skip most files.

    Rows matching ``in_order`` are already clustered, so only the rest are shuffled.
    """
    time_bucket = times.bucket_of_millis("t_ms", times.FIVE_MINUTES)
    envelopes_df = decoded_df.drop("file_path", "line_text", "readable").withColumn(
        "_period", time_bucket
    )
    clustered_df = envelopes_df.filter(in_order).union(
        tables.cluster_by(envelopes_df.filter(~in_order), "_period")
    )
    return clustered_df.drop("_period").sortWithinPartitions(RECEIVE_DATE, "t_ms")
