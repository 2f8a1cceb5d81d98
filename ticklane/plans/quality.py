"""Named queries for data quality checks on the feed, the topic and the envelope table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions.columns import length_or_zero
from ticklane.jobs import chains, validation
from ticklane.operators import feed_health, frames, reconciliation
from ticklane.plans.staging import create_workspace
from ticklane.sources import lake_archive
from ticklane.sources.capture import Capture


def frame_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by normalization outcome and quarantine the failed ones."""
    workspace = create_workspace(spark)
    targets = workspace.table("frame_outcomes"), workspace.table("failed_frames")
    return validation.report_frames(Capture(spark, data_dir).frames(), *targets)


def frame_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete ticks from truncated and malformed frames."""
    capture = Capture(spark, data_dir)
    recovered = frames.salvage(capture.frames().union(capture.damaged_frames()))
    return recovered.selectExpr("t_ms", "inline(payload)").selectExpr(
        "t_ms", "symbol", "close", "raw['e'] AS raw_e"
    )


def wire_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the feed's keys, first-seen times, and keys the envelope table drops."""
    return frames.profile_wire_keys(Capture(spark, data_dir).frames())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding offset gaps in each topic partition."""
    return feed_health.find_offset_gaps(Capture(spark, data_dir).topic().read(spark))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a run's envelope table against its topic at the envelope level."""
    capture = Capture(spark, data_dir).of_one_run()
    return reconciliation.reconcile_topic_with_table(
        capture.records(), capture.envelopes()
    )


def delivery_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a run's lake from its topic, reload the envelope table and summarize each envelope."""
    capture = Capture(spark, data_dir).of_one_run()
    workspace = create_workspace(spark)
    lake_archive.restore(capture.lake_lines(), workspace.lake)
    targets = workspace.table("envelopes"), workspace.table("repairs")
    return chains.repair_and_reload(capture.records(), workspace.lake, *targets).select(
        "t_ms",
        length_or_zero("payload.symbol").alias("n_ticks"),
        F.concat_ws(",", "payload.symbol").alias("symbols"),
        F.concat_ws(",", "payload.close").alias("closes"),
    )


def numeric_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices, volumes and event times that are present but invalid."""
    return feed_health.find_invalid_numbers(Capture(spark, data_dir).envelopes())


def repeated_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate envelope deliveries and the extra ticks they add."""
    return feed_health.find_duplicate_envelopes(Capture(spark, data_dir).envelopes())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages: gaps of more than 30 seconds between envelopes."""
    return feed_health.find_outages(Capture(spark, data_dir).envelopes())


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute latency from event time to receive time."""
    return feed_health.compute_latency(Capture(spark, data_dir).envelopes())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's approximate median and tail latency, per hour and overall."""
    return feed_health.compute_latency_percentiles(Capture(spark, data_dir).envelopes())


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order ticks, which arrived after a newer tick for the same symbol."""
    return feed_health.late_ticks(Capture(spark, data_dir).envelopes())


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find less common spelling variants of each symbol, which fragment its history."""
    return feed_health.symbol_spellings(Capture(spark, data_dir).ticks())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of symbols and quotes per hour, per day and overall."""
    return feed_health.compute_coverage(Capture(spark, data_dir).ticks())
