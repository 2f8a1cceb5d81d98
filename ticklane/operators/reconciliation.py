"""Reconcile published records with the envelope table to detect missing and surplus envelopes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane import schemas
from ticklane.functions import times
from ticklane.operators import envelopes


def content_hash() -> Column:
    """Hash an envelope's content. A null tick or ``raw`` hashes like one with all-null fields."""
    leaf_fields = ", ".join(f"tick.{field}" for field in schemas.TICK_FIELDS)
    payload = F.expr(f"transform(payload, tick -> array({leaf_fields})) AS payload")
    return F.sha2(F.to_json(F.struct("t_ms", payload)), 256)


def reconcile_topic_with_table(
    records: DataFrame, table: DataFrame, window_size: timedelta = times.FIVE_MINUTES
) -> DataFrame:
    """Count published, stored, missing and surplus envelopes per receive-time window.

    Counts are compared per content hash, so a duplicate cannot mask a missing envelope. Hashes are
    shuffled instead of payloads, and using a union avoids join fan-out on duplicates.
    """
    published = envelopes.decode(records, envelopes.record_text()).filter("readable")
    topic_hashes, table_hashes = (
        df.select(
            "t_ms", content_hash().alias("content"), F.lit(is_stored).alias("stored")
        )
        for df, is_stored in ((published, False), (table, True))
    )
    return (
        topic_hashes.unionByName(table_hashes)
        .groupBy("t_ms", "content")
        .agg(F.expr("count_if(NOT stored) AS sent"), F.expr("count_if(stored) AS kept"))
        .groupBy(times.bucket_of_millis("t_ms", window_size).alias("window_start"))
        .agg(
            F.expr("sum(sent) AS n_published"),
            F.expr("sum(kept) AS n_stored"),
            F.expr("sum(greatest(sent - kept, 0)) AS n_missing"),
            F.expr("sum(greatest(kept - sent, 0)) AS n_surplus"),
        )
    )
