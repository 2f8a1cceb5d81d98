"""Named queries that rank gainers and losers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticklane.jobs import chains, derived_tables
from ticklane.operators import movers
from ticklane.plans.staging import create_workspace
from ticklane.sources.capture import DEFAULT_NOW, Capture


def top_movers(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Overwrite the rankings table with the top five gainers and losers of the last ten minutes."""
    table = create_workspace(spark).table("rankings")
    return derived_tables.replace_rankings(
        Capture(spark, data_dir).envelopes(), table, now
    )


def feed_to_rankings(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run raw frames through the topic, lake and envelope table into the rankings table."""
    feed = Capture(spark, data_dir).frame_stream()
    return chains.feed_to_rankings(feed, create_workspace(spark), now)


def symbol_window_summary(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the window metrics used for ranking, for every symbol."""
    return movers.summarize_window(Capture(spark, data_dir).envelopes(), now)


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking as of each five-minute refresh."""
    return movers.compute_ranking_history(Capture(spark, data_dir).envelopes())


def movers_multi_horizon(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Rank gainers and losers over ten-minute, thirty-minute and two-day horizons."""
    return movers.rank_by_horizon(Capture(spark, data_dir).ticks(), now)


def mover_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each past mover's performance in the next ten minutes and its time in the ranking."""
    return movers.compute_follow_through(Capture(spark, data_dir).ticks())


def volume_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by quote volume growth for each hour."""
    return movers.volume_movers(Capture(spark, data_dir).ticks())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancing and declining symbol counts and the median change per ten-minute window."""
    return movers.compute_market_breadth(Capture(spark, data_dir).ticks())
