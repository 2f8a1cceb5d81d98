"""Readers for raw frames that a collector writes to a table or a dedicated Kafka topic."""

from pyspark.sql import DataFrame, SparkSession

from ticklane import schemas
from ticklane.sources import tables
from ticklane.sources.topic import KafkaTopic, open_topic


def read(spark: SparkSession, address: str) -> DataFrame:
    """Read all frames at ``address`` as rows matching ``schemas.FRAME_SCHEMA``."""
    if isinstance(topic := open_topic(address), KafkaTopic):
        return from_records(topic.read(spark))
    return tables.read(spark, address, schemas.FRAME_SCHEMA)


def stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream existing and new frames at ``address``, starting from the earliest."""
    if isinstance(topic := open_topic(address), KafkaTopic):
        return from_records(topic.stream(spark))
    return tables.stream(spark, address, schemas.FRAME_SCHEMA)


def from_records(records: DataFrame) -> DataFrame:
    """Convert topic records to frames.

    The collector publishes each frame on receipt, so the record timestamp is the receive time.
    """
    return records.selectExpr(
        "make_valid_utf8(string(msg_value)) AS value", "msg_timestamp AS received_at"
    )
