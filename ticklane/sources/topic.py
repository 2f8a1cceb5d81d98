"""Topics of published envelopes, backed by Kafka or by a folder that emulates it.

Both return ``schemas.TOPIC_RECORD_SCHEMA`` rows and publish rows with a binary ``msg_value``.
"""

import json
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticklane import schemas
from ticklane.sources import tables
from ticklane.sources.files import FileSystem

EARLIEST = "earliest"
# Micro-batch size limit for a consumer that is processing a backlog.
RECORDS_PER_BATCH = 100_000_000

# Where a new consumer starts: "earliest", "latest", or a starting offset per partition.
StartingOffsets = str | dict[int, int]


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once streaming writes.

    Records copied from a broker keep their partition and offset. Records published directly have
    neither, so a stream with explicit starting offsets fails on them.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return tables.read(spark, self.path, schemas.TOPIC_RECORD_SCHEMA)

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> DataFrame:
        records_df = tables.stream(spark, self.path, schemas.TOPIC_RECORD_SCHEMA)
        if starting_offsets == EARLIEST:
            return records_df
        if isinstance(starting_offsets, str):
            raise ValueError(
                f"a folder starts at {EARLIEST!r} or at offsets, not at {starting_offsets!r}"
            )
        offset_filter = F.when(
            F.isnull("msg_partition") | F.isnull("msg_offset"),
            F.raise_error(
                F.lit(f"{self.path} has records without offsets; start at {EARLIEST!r}")
            ),
        )
        for partition, offset in starting_offsets.items():
            offset_filter = offset_filter.when(
                F.col("msg_partition") == partition, F.col("msg_offset") >= offset
            )
        return records_df.filter(offset_filter.otherwise(True))

    def publish(self, values_df: DataFrame) -> None:
        if FileSystem(values_df.sparkSession, self.path).exists(
            f"{self.path}/_spark_metadata"
        ):
            raise FileExistsError(
                f"readers of {self.path} see only what its stream has published"
            )
        self._records(values_df).write.mode("append").parquet(self.path)

    def publisher(self, values_df: DataFrame) -> DataStreamWriter:
        return (
            self._records(values_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _records(self, values_df: DataFrame) -> DataFrame:
        return values_df.select(
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(0).alias("timestamp_type"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes."""

    servers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets)
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", RECORDS_PER_BATCH).load()
        )

    def publish(self, values_df: DataFrame) -> None:
        to_kafka(values_df).write.format("kafka").options(**self.write_options()).save()

    def publisher(self, values_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(values_df)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read_options(
        self, starting_offsets: StartingOffsets = EARLIEST
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                starting_offsets
                if isinstance(starting_offsets, str)
                else json.dumps({self.name: starting_offsets})
            ),
            # Split large Kafka partitions across multiple tasks.
            "maxRecordsPerPartition": "100000",
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "5",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://HOST:PORT[,HOST:PORT]/NAME`` as a Kafka topic, anything else as a folder."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"))
    return FolderTopic(address)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return kafka_df.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "CAST(partition AS BIGINT) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_timestamp",
        "timestampType AS timestamp_type",
    )


def to_kafka(values_df: DataFrame) -> DataFrame:
    """Convert values to Kafka sink rows. No key is set, so they spread across all partitions."""
    return values_df.selectExpr("msg_value AS value")
