"""Join helpers for tables whose size is only known after materialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

BROADCAST_BYTES_SETTING = "spark.ticklane.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's estimated size is within the limit.

    Larger tables use a shuffle join, whose skewed partitions adaptive query execution can split.
    """
    return F.broadcast(df) if _is_small(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted with a hash of its columns, and
    each lookup row is replicated only for the salts that occur with its join key.
    """
    if _is_small(lookup):
        return df.join(F.broadcast(lookup), key, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def _is_small(df: DataFrame) -> bool:
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = df.select(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()
    return (size_bytes or 0) <= int(max_bytes)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the per-row size in bytes of a numeric, string, binary or numeric array field."""
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return F.lit(8)
