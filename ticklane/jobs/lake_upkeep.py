"""Jobs that rewrite lake folders: backfill from archived frames, and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions import json_text, lake_paths
from ticklane.functions.columns import with_column_no_pushdown
from ticklane.operators import frames
from ticklane.sources import scratch
from ticklane.sources.files import FileSystem
from ticklane.sources.lake import TARGET_FILE_BYTES, Lake


def backfill(
    archived: DataFrame, lake: Lake, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Normalize archived frames as live ingestion does, and overwrite their time partitions.

    Envelopes are written using the lake's folder layout and replace existing data files in both
    layouts, so later loads do not double-count any period.
    """
    folder = lake.layout.folder_for(F.unix_millis("received_at")).alias("folder")
    frames_df = archived.select(folder, "value", "received_at")
    # An envelope is about twice the size of its frame, so build envelopes only after the shuffle.
    estimated_bytes = 2 * F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 20)
    file_counts = dict(
        frames_df.groupBy("folder").agg(F.ceil(estimated_bytes / file_bytes)).collect()
    )
    lake.replace_folders(frames_df, file_counts, to_lines=_envelope_lines)


def _envelope_lines(archived: DataFrame) -> DataFrame:
    line_text = json_text.to_json_line(F.struct("t_ms", "payload")).alias("line_text")
    return frames.normalize(archived, keep=["file_path"]).select("file_path", line_text)


def compact_lake(spark: SparkSession, source: Lake, target: Lake) -> DataFrame:
    """Compact the files of ``source`` into ``target``. Their root paths must not overlap."""
    first_root, second_root = sorted(
        f"{FileSystem(spark, x.root).qualified(x.root)}/" for x in (source, target)
    )
    if second_root.startswith(first_root):
        raise ValueError(f"{target.root} overlaps the lake that is to be compacted")
    return compact(source.read(scratch.pin(source.files(spark))), target)


def compact(
    lines: DataFrame, target: Lake, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the lines of another lake into ``target``, in files of up to about ``file_bytes``.

    Both folder layouts are merged into the target layout. Blank lines are dropped; all others are
    written unchanged to the same time partition. Return a per-folder report with the input file
    count and the file, line and byte counts read back from ``target``.
    """
    spark, layout = lines.sparkSession, target.layout
    non_blank_df = lines.filter(
        lake_paths.is_data_file("file_path") & ~lake_paths.is_blank("line_text")
    )
    folder = layout.folder_at(layout.folder_start("file_path"))
    valid_df = with_column_no_pushdown(non_blank_df, "folder", folder).filter(
        "folder IS NOT NULL"
    )
    input_stats_df = scratch.pin(_folder_stats(valid_df))
    file_counts = dict(
        input_stats_df.select("folder", F.ceil(F.col("n_bytes") / file_bytes)).collect()
    )
    target.replace_folders(valid_df, file_counts)
    output_df = target.lines(spark).withColumn(
        "folder", lake_paths.extract_time_folder("file_path")
    )
    return input_stats_df.selectExpr("folder", "n_files AS n_files_in").join(
        _folder_stats(output_df).withColumnRenamed("n_files", "n_files_out"), "folder"
    )


def _folder_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("folder").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line_text")).alias("n_bytes"),
    )
