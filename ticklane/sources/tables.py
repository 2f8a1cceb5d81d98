"""Parquet table I/O. A table identifier is a path if it contains a slash, otherwise a catalog name.

Overwriting a Parquet table is not atomic: readers may see incomplete data during the write. To
recover from a failed run, rerun it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklane.session import create_small_dataframe
from ticklane.sources.files import FileSystem

# Approximate micro-batch size limit for a stream that is processing a backlog.
BATCH_BYTES = 256 * 2**30


def is_path(table: str) -> bool:
    """Return whether ``table`` is a path rather than a catalog name."""
    return "/" in table


def read(
    spark: SparkSession, table: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing ``schema`` skips schema inference from the file footers."""
    if not is_path(table):
        return spark.table(table)
    return (spark.read.schema(schema) if schema else spark.read).parquet(table)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the given columns, returning no rows if a stream has not created the table yet."""
    struct_type = StructType.fromDDL(schema)
    if not FileSystem(spark, path).exists(path):
        return create_small_dataframe(spark, [], struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def stream(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    if not is_path(table):
        return reader.table(table)
    if FileSystem(spark, table).is_file(table):
        # The file stream source requires a folder or a glob, so express a single file as a glob.
        folder, _, name = table.rpartition("/")
        table = f"{folder}/{{{name}}}"
    return reader.schema(schema).parquet(table)


def replace(rows: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Create or overwrite a table and read it back. Empty input produces an empty table."""
    writer = rows.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    if is_path(table):
        writer.save(table)
    else:
        writer.saveAsTable(table)
    return read(rows.sparkSession, table, rows.schema)


def empty_partition(
    table_df: DataFrame, table: str, partition_by: str, value: str
) -> DataFrame:
    """Truncate one partition of a table just written by ``replace`` and return the table."""
    spark = table_df.sparkSession
    folder = f"{table}/{partition_by}={value}"
    if not is_path(table):
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_by} = '{value}')"
        )
    elif FileSystem(spark, folder).exists(folder):
        replace(
            create_small_dataframe(spark, [], table_df.drop(partition_by).schema),
            folder,
        )
    return read(spark, table, table_df.schema)


def append_staged(
    spark: SparkSession, staging: str, path: str, folders: Iterable[str]
) -> None:
    """Move the remaining files in the given ``staging`` folders into a table, exactly once."""
    fs = FileSystem(spark, path)
    fs.make_folder(path)
    relative_paths = (
        f"{folder}/{name}"
        for folder in folders
        for name in fs.names(f"{staging}/{folder}")
    )
    fs.move_all(
        [
            (f"{staging}/{file_path}", f"{path}/{file_path}")
            for file_path in relative_paths
        ]
    )


def replace_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def cluster_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` for writing, splitting large partitions and merging small ones."""
    return rows.hint("rebalance", *columns)


def get_partition_values(rows: DataFrame, partition_by: str) -> list[str]:
    """Return the distinct partition values (one per period), formatted as in folder names."""
    values_df = rows.select(F.col(partition_by).cast("string")).distinct()
    return sorted(value for (value,) in values_df.collect())


def list_stored_partitions(
    spark: SparkSession, path: str, partition_by: str
) -> list[str]:
    """List the existing partition values of the table at ``path``."""
    prefix = f"{partition_by}="
    names = FileSystem(spark, path).names(path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: str,
    values: Iterable[str],
) -> DataFrame:
    """Read the given partitions, skipping missing ones, without listing the rest of the table."""
    requested_folders = (f"{path}/{partition_by}={value}" for value in values)
    folders = list(filter(FileSystem(spark, path).exists, requested_folders))
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str, stale_values: Iterable[str] = ()
) -> None:
    """Overwrite only the partitions in ``rows`` and truncate any others in ``stale_values``."""
    fs = FileSystem(rows.sparkSession, path)
    fs.make_folder(path)
    stale_folders = [f"{path}/{partition_by}={value}" for value in stale_values]
    files_before_write = {folder: fs.names(folder) for folder in stale_folders}
    writer = cluster_by(rows, partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    for folder, names in files_before_write.items():
        # Each write generates new file names, so an unchanged listing means no rows were written.
        if names and names == fs.names(folder):
            replace(rows.drop(partition_by).limit(0), folder)
