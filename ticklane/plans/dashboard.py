"""Named queries for the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticklane.jobs import chains
from ticklane.operators import dashboard, envelopes
from ticklane.operators.dashboard import DEFAULT_SYMBOL
from ticklane.plans.staging import create_workspace, restore_lake
from ticklane.sources.capture import DEFAULT_NOW, Capture


def sample_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any five complete envelopes as a post-load smoke test."""
    return envelopes.sample(Capture(spark, data_dir).envelopes())


def recent_prices(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the latest 50 ticks from the last ten minutes."""
    return dashboard.recent_prices(Capture(spark, data_dir).envelopes(), now)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 ticks, even if the feed is stale."""
    return dashboard.latest_prices(Capture(spark, data_dir).envelopes())


def recent_minute_prices(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the mean price per minute and symbol over the last 30 minutes."""
    return dashboard.recent_minute_prices(Capture(spark, data_dir).envelopes(), now)


def minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per minute and symbol over the full history."""
    return dashboard.minute_prices(Capture(spark, data_dir).envelopes())


def symbol_ohlcv(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's latest 100 snapshots, with 24-hour open, high, low and volume."""
    return dashboard.symbol_snapshots(Capture(spark, data_dir).envelopes(), symbol)


def symbol_minute_stats(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's mean price and mean 24-hour volume per minute."""
    return dashboard.symbol_minute_stats(Capture(spark, data_dir).envelopes(), symbol)


def recent_minute_prices_filled(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each symbol's per-minute prices over the last 30 minutes, forward-filling gaps."""
    return dashboard.filled_minute_prices(Capture(spark, data_dir).envelopes(), now)


def lake_to_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run one serving cycle: reload the envelope table from the lake and query the live panels."""
    workspace = create_workspace(spark)
    restore_lake(spark, data_dir, workspace)
    return chains.lake_to_dashboard(
        spark, workspace.lake, workspace.table("envelopes"), now
    )
