"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from ticklane import session

# Documents are large, and each Arrow batch is held in memory by both the JVM and a Python worker.
_BATCH_BYTES = 8 * 2**20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and cap the Arrow batch size for Python workers."""
    session.configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )
    return spark


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")
