"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticklane.session import setting
from ticklane.sources.files import FileSystem

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticklane-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = _generate_temp_path(spark, purpose)
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to shared storage and reading it back.

    This truncates its lineage and keeps its contents stable, even if executors are lost. It also
    gives the planner accurate size statistics, so the result is broadcast only if it is small.
    """
    return _stored(rows, f"{create_temp_folder(rows.sparkSession, 'pinned')}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a materialize function scoped to one job or batch. Its tables are deleted on exit.

    Each step's shuffle files are cleaned up once it is materialized, so the job only needs enough
    disk space for its largest shuffle.
    """
    folder = _generate_temp_path(spark, "work")

    def materialize(rows: DataFrame) -> DataFrame:
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _stored(rows, f"{folder}/{uuid.uuid4().hex}")

    with FileSystem(spark, folder).passing_folder(folder):
        yield materialize


def _generate_temp_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_root(spark)}/ticklane-{purpose}-{uuid.uuid4().hex}"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
