"""Data quality validation for the raw feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.operators import frames
from ticklane.session import cached
from ticklane.sources import tables


def report_frames(
    feed_df: DataFrame,
    report_table: str,
    quarantine_table: str,
    width: timedelta = times.FIVE_MINUTES,
) -> DataFrame:
    """Report frame and byte counts per window and outcome, and quarantine failed frames."""
    classified_df = frames.with_outcome(feed_df).selectExpr(
        "received_at",
        "outcome",
        "coalesce(octet_length(value), 0) AS n_bytes",
        "outcome NOT IN ('ok', 'empty') AS failed",
        "if(failed, value, NULL) AS value",
    )
    with cached(classified_df):
        failed_df = classified_df.filter("failed").select(
            "received_at", "outcome", "value"
        )
        tables.replace(tables.cluster_by(failed_df), quarantine_table)
        window_start = times.bucket("received_at", width).alias("window_start")
        counts_df = classified_df.groupBy(window_start, "outcome").agg(
            F.count("*").alias("n_frames"), F.sum("n_bytes").alias("n_bytes")
        )
        return tables.replace(counts_df, report_table)
