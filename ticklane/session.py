"""Spark session helpers and the settings that the library relies on."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_RUNTIME_SETTINGS = {
    # JSON objects may contain duplicate keys. Keep the last value.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce cached plans; otherwise small batches keep the full shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parallel listing needs 33 subfolders by default, which no lake folder reaches; a day has 24.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "23",
    # Recording the Python call site of every column expression dominates short query runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings to an existing session."""
    for name, value in _RUNTIME_SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        # By default Spark launches one listing task per path, and a lake has many small files.
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING,
            str(max(8, spark.sparkContext.defaultParallelism)),
        )
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName("ticklane")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and settings, but no temp views or cached listings."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for name, value in spark.conf.getAll.items() - defaults.items():
        new_session.conf.set(name, value)
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return configure(new_session)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_bytes_per_task(spark: SparkSession, total_bytes: int) -> int:
    """Divide ``total_bytes`` across cores, clamped to AQE's minimum and advisory partition sizes."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    min_bytes, max_bytes = (
        parse_bytes(spark.conf.get(name))
        for name in (_MIN_PARTITION_SIZE_SETTING, _ADVISORY_PARTITION_SIZE_SETTING)
    )
    return min(
        max_bytes,
        max(min_bytes, math.ceil(total_bytes / spark.sparkContext.defaultParallelism)),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
