"""Data lake that stores envelopes as JSON Lines in time-partitioned folders.

Files are read as plain text, so a corrupt line does not affect other records. Lines have the
columns ``file_path`` (relative to the root), ``line_start`` (byte offset) and ``line_text``. Every
file ending in ``.json`` is a data file, regardless of the rest of its name. Executors list, read
and write the files; only the list of time partitions is ever held on a single node.
"""

import math
import re
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import accumulate
from urllib.parse import unquote
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions import lake_paths, times
from ticklane.functions.columns import with_column_no_pushdown
from ticklane.functions.lake_paths import DATA_FOLDER, DATA_SUFFIX, Layout
from ticklane.session import get_bytes_per_task, create_small_dataframe
from ticklane.sources import scratch, tables, task_files
from ticklane.sources.files import FileSystem

QUARANTINE_FOLDER = "quarantine"
SUPERSEDED_FOLDER = "superseded"
STAGING_FOLDER = "_staging"
# Quarantined and superseded files are also JSON Lines, but use a suffix that loads ignore.
QUARANTINE_SUFFIX = ".jsonl"
TARGET_FILE_BYTES = 128 * 2**20
# Large files are split into blocks of this size and read by multiple tasks.
BLOCK_BYTES = 32 * 2**20
# Column added by ``by_time`` reads: whether the line's task holds only adjacent periods.
IN_TIME_ORDER = "in_time_order"

_PARENT_PARTITION_PATTERN = re.compile(rf"{DATA_FOLDER}(/([a-z]+=)?\d+){{0,4}}")
_FOLDERS_PER_CORE = 8
# A period's blocks are hash-partitioned, so each task needs many blocks to avoid skew.
_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class Lake:
    """Reader and writer for the data lake at ``root``."""

    root: str
    layout: Layout = Layout()

    def files(self, spark: SparkSession, stray_files: bool = False) -> DataFrame:
        """List ``file_path`` and ``size`` of data files, or of all files if ``stray_files``."""
        files_df = self._files_in(spark, self._subtrees(spark))
        if stray_files:
            return files_df.filter(~F.col("file_path").rlike(r"(\A|/)\.[^/]*\.crc\z"))
        return files_df.filter(lake_paths.is_data_file("file_path"))

    def files_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """List data files in partitions that start in [start, end), without scanning the rest."""
        return self._data_files_in(spark, self._folders_between(spark, start, end))

    def lines(
        self,
        spark: SparkSession,
        stray_files: bool = False,
        pin: scratch.MaterializeFn | None = None,
    ) -> DataFrame:
        """Read the lines of ``files``. With ``pin``, materialize the listing and read by time."""
        files_df = self.files(spark, stray_files)
        return self.read(pin(files_df), by_time=True) if pin else self.read(files_df)

    def lines_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        return self.read(self.files_between(spark, start, end))

    def read(self, files_df: DataFrame, by_time: bool = False) -> DataFrame:
        """Read the lines of the listed files, preserving their exact bytes.

        ``by_time`` assigns adjacent time partitions to the same task and adds ``IN_TIME_ORDER``,
        which is false for files outside a time partition. It scans ``files_df`` several times, so
        the listing must be materialized.
        """
        if not by_time:
            ranges_df = _split_into_byte_ranges(files_df, BLOCK_BYTES)
            return self._read_dealt(
                ranges_df.repartition(_get_num_tasks(files_df), "file_path", "start")
            )
        period = F.unix_seconds(self.layout.folder_start("file_path"))
        files_df = with_column_no_pushdown(files_df, "period", period)
        n_bytes, n_undated = files_df.selectExpr(
            "sum(size) FILTER (WHERE period IS NOT NULL)", "count_if(period IS NULL)"
        ).first()
        dated_df = self._read_dealt(_partition_ranges_by_period(files_df, n_bytes or 0))
        lines_df = dated_df.withColumn(IN_TIME_ORDER, F.lit(True))
        if n_undated:
            undated_df = self.read(files_df.filter("period IS NULL"))
            lines_df = lines_df.union(
                undated_df.withColumn(IN_TIME_ORDER, F.lit(False))
            )
        return lines_df

    def create(self, spark: SparkSession) -> None:
        """Create the root and data folder so that a lake without envelopes reads as empty."""
        FileSystem(spark, self.root).make_folder(f"{self.root}/{DATA_FOLDER}")

    def write(self, lines_df: DataFrame, order_by: str, in_use: bool = True) -> int:
        """Create or overwrite files from (file_path, line_text) rows and return the file count.

        Each file is streamed by a single task, sorted by ``order_by``. A null ``line_text`` adds no
        line. Writes go through a temporary file only if the lake is ``in_use``.
        """
        return self._write_dealt(
            lines_df.repartition(_get_num_tasks(lines_df), "file_path"),
            [order_by],
            in_use,
        )

    def replace_folders(
        self,
        df: DataFrame,
        n_files: dict[str, int],
        to_lines: Callable[[DataFrame], DataFrame] = lambda lines_df: lines_df,
    ) -> None:
        """Overwrite time partitions with (folder, line_text) rows, using ``n_files`` per folder.

        Other data files for the same periods, in either layout, are then moved to ``superseded``.
        An interrupted run can always be completed by rerunning it.

        Rows may be shuffled in a more compact form than ``line_text``. After they are repartitioned
        and assigned a ``file_path``, ``to_lines`` maps each to (file_path, line_text) without
        another shuffle.
        """
        spark = df.sparkSession
        self.create(spark)
        candidate_folders = (
            f"{DATA_FOLDER}/{x}"
            for name in n_files
            for x in lake_paths.folder_name_variants(name)
        )
        exists = FileSystem(spark, self.root).exists
        existing_folders = [
            folder for folder in candidate_folders if exists(f"{self.root}/{folder}")
        ]

        partition_offsets = list(accumulate(n_files.values(), initial=0))
        plan_df = create_small_dataframe(
            spark,
            list(zip(n_files, n_files.values(), partition_offsets)),
            "folder STRING, n INT, first INT",
        )
        path = F.format_string(
            f"{DATA_FOLDER}/%s/part-%05d{DATA_SUFFIX}", "folder", "part"
        )
        bucketed_df = df.join(plan_df, "folder").withColumn(
            "part", F.pmod(F.hash(*df.columns), "n")
        )
        partitioned_df = bucketed_df.repartitionById(
            partition_offsets[-1] or 1, F.col("first") + F.col("part")
        )
        self._write_dealt(
            to_lines(partitioned_df.withColumn("file_path", path)), [], in_use=True
        )

        if existing_folders:
            written_df = plan_df.selectExpr(
                "folder", "explode(sequence(0, n - 1)) AS part"
            )
            written_df = written_df.select(path.alias("file_path"))
            self._set_aside(
                self._data_files_in(spark, existing_folders).join(
                    written_df, "file_path", "anti"
                )
            )

    def stage(self, lines_df: DataFrame, staging: str) -> None:
        """Write (folder, line_text) rows to ``staging``; ``folder`` is relative to the root."""
        writer = tables.cluster_by(lines_df, "folder").write.partitionBy("folder")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
            staging
        )

    def publish_staged(self, spark: SparkSession, staging: str) -> None:
        """Move each remaining file in ``staging`` to its folder, atomically and exactly once."""
        fs = FileSystem(spark, self.root)
        moves = []
        for partition in tables.list_stored_partitions(spark, staging, "folder"):
            source, folder = f"{staging}/folder={partition}", unquote(partition)
            suffix = (
                DATA_SUFFIX
                if folder.startswith(f"{DATA_FOLDER}/")
                else QUARANTINE_SUFFIX
            )
            moves += [
                (
                    f"{source}/{name}",
                    f"{self.root}/{folder}/{name.removesuffix('.txt')}{suffix}",
                )
                for name in fs.names(source)
            ]
        fs.move_all(moves)

    def _qualified_root(self, spark: SparkSession) -> str:
        return FileSystem(spark, self.root).qualified(self.root)

    def _in_tasks(self, df: DataFrame, func, schema: str, *args) -> DataFrame:
        root = self._qualified_root(df.sparkSession)
        return df.mapInArrow(partial(func, root, *args), schema)

    def _read_dealt(self, ranges_df: DataFrame) -> DataFrame:
        ranges_df = ranges_df.select("file_path", "start", "end")
        lines_df = self._in_tasks(
            ranges_df, task_files.read_lines, task_files.LINE_SCHEMA
        )
        return lines_df.withColumn("line_text", F.col("line_text").cast("string"))

    def _write_dealt(
        self, lines_df: DataFrame, order_by: list[str], in_use: bool
    ) -> int:
        content = F.coalesce(F.concat("line_text", F.lit("\n")), F.lit("")).cast(
            "binary"
        )
        sorted_df = lines_df.sortWithinPartitions("file_path", *order_by)
        content_df = sorted_df.select("file_path", content.alias("content"))
        counts_df = self._in_tasks(
            content_df, task_files.write_lines, "n_files BIGINT", in_use
        )
        return sum(row.n_files for row in counts_df.collect())

    def _set_aside(self, files_df: DataFrame) -> None:
        target = F.format_string(
            f"{SUPERSEDED_FOLDER}/%s{QUARANTINE_SUFFIX}", "file_path"
        )
        with scratch.workspace(files_df.sparkSession) as materialize:
            moves_df = materialize(files_df.select("file_path", target.alias("target")))
            partitioned_df = moves_df.repartition(_get_num_tasks(moves_df), "file_path")
            self._in_tasks(
                partitioned_df, task_files.move_files, "n_files BIGINT"
            ).collect()

    def _subtrees(self, spark: SparkSession) -> list[tuple[str, bool]]:
        """Split the lake into enough (folder, recursive) pairs to list it on all cores."""
        fs, base_path = task_files.resolve_file_system(self._qualified_root(spark))
        if not FileSystem(spark, self.root).exists(self.root):
            raise FileNotFoundError(f"there is no lake at {self.root}")
        target_count = _FOLDERS_PER_CORE * spark.sparkContext.defaultParallelism
        subtrees, queue = [], deque([""])
        while 0 < len(queue) < target_count:
            entries = task_files.list_entries(fs, base_path, folder := queue.popleft())
            if any(entry.is_file for entry in entries):
                subtrees.append((folder, False))
            for subfolder in (
                entry.path[len(base_path) + 1 :]
                for entry in entries
                if not entry.is_file
            ):
                if _PARENT_PARTITION_PATTERN.fullmatch(subfolder):
                    queue.append(subfolder)
                elif subfolder != STAGING_FOLDER:
                    subtrees.append((subfolder, True))
        return subtrees + [(folder, True) for folder in queue]

    def _files_in(
        self, spark: SparkSession, subtrees: list[tuple[str, bool]]
    ) -> DataFrame:
        folders_df = create_small_dataframe(
            spark, subtrees, "folder STRING, recursive BOOLEAN"
        )
        return self._in_tasks(folders_df, task_files.list_files, task_files.FILE_SCHEMA)

    def _data_files_in(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        files_df = self._files_in(spark, [(folder, False) for folder in folders])
        return files_df.filter(lake_paths.is_data_file("file_path"))

    def _folders_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> list[str]:
        start = times.as_utc(start)
        end = times.as_utc(end)
        zone = ZoneInfo(self.layout.zone)
        minute = start.replace(second=0, microsecond=0)
        if minute < start:
            minute += times.MINUTE
        minutes_by_hour: dict[str, set[str]] = {}
        while minute < end:
            for folder in lake_paths.folder_name_variants(
                minute.astimezone(zone).strftime("%Y/%m/%d/%H/%M")
            ):
                hour, _, name = folder.rpartition("/")
                minutes_by_hour.setdefault(f"{DATA_FOLDER}/{hour}", set()).add(name)
            minute += times.MINUTE
        fs = FileSystem(spark, self.root)
        return [
            f"{hour}/{name}"
            for hour, names in minutes_by_hour.items()
            for name in fs.names(f"{self.root}/{hour}")
            if name in names
        ]


def _split_into_byte_ranges(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per file block, with its ``start`` and ``end`` byte offsets."""
    start_offsets = F.expr(f"explode(sequence(0L, size - 1, {block_bytes}))")
    blocks_df = files_df.filter("size > 0").withColumn("start", start_offsets)
    return blocks_df.withColumn("end", F.expr(f"least(start + {block_bytes}, size)"))


def _partition_ranges_by_period(files_df: DataFrame, n_bytes: int) -> DataFrame:
    """Partition the byte ranges of files with a non-null ``period``, which total ``n_bytes``.

    The cumulative size of the periods, in time order, is divided evenly among tasks. Small periods
    therefore share a task, while a large period spans as many tasks as its size requires.
    """
    bytes_per_task = get_bytes_per_task(files_df.sparkSession, n_bytes)
    dated_df = files_df.filter("period IS NOT NULL")
    periods_df = dated_df.groupBy("period").agg(F.sum("size").alias("length"))
    # This unpartitioned window has only one row per period, regardless of the number of files.
    periods_df = periods_df.withColumn(
        "first", F.expr("sum(length) OVER (ORDER BY period) - length")
    )
    ranges_df = _split_into_byte_ranges(
        dated_df, min(BLOCK_BYTES, math.ceil(bytes_per_task / _BLOCKS_PER_TASK))
    )
    # Without the hint, Spark underestimates the number of ranges and broadcasts them.
    joined_df = ranges_df.join(periods_df.hint("shuffle_hash"), "period")
    partition_id = F.expr(
        f"int((first + pmod(xxhash64(file_path, start), length)) DIV {bytes_per_task})"
    )
    return joined_df.repartitionById(
        math.ceil(n_bytes / bytes_per_task) or 1, partition_id
    )


def _get_num_tasks(df: DataFrame) -> int:
    """Return an explicit task count, as Spark would otherwise size tasks by file name bytes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
