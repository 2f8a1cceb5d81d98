"""Temporary workspaces and staging helpers for named queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ticklane.functions import lake_paths
from ticklane.jobs.chains import Workspace
from ticklane.sources import lake_archive, scratch
from ticklane.sources.capture import Capture
from ticklane.sources.files import FileSystem
from ticklane.streaming.arrivals import FILES_PER_BATCH

# Incremental jobs read a restored lake in at least this many micro-batches.
_NUM_MICRO_BATCHES = 3


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in the shared scratch folder."""
    return Workspace(scratch.create_temp_folder(spark, "run"))


@contextmanager
def new_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty database in the scratch folder, yield its name and drop it on exit."""
    name = f"ticklane_{uuid.uuid4().hex}"
    folder = scratch.create_temp_folder(spark, "database")
    spark.sql(
        f"CREATE DATABASE {name} LOCATION '{FileSystem(spark, folder).qualified(folder)}/tables'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def restore_lake(spark: SparkSession, data_dir: str, workspace: Workspace) -> None:
    """Restore a capture's lake into a workspace."""
    lake_archive.restore(Capture(spark, data_dir).lake_lines(), workspace.lake)


def get_files_per_trigger(spark: SparkSession, data_dir: str) -> int:
    """Return the number of a capture's lake files to read per micro-batch."""
    paths = Capture(spark, data_dir).lake_lines().select("file_path")
    n_files = paths.filter(lake_paths.is_data_file("file_path")).distinct().count()
    batch_size = min(
        -(-n_files // _NUM_MICRO_BATCHES), (n_files - 1) // (_NUM_MICRO_BATCHES - 1)
    )
    return max(1, min(batch_size, FILES_PER_BATCH))
