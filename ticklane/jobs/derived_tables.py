"""Jobs that build and return the view and tables derived from the envelope table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticklane import session
from ticklane.functions.times import TEN_MINUTES
from ticklane.operators import features, movers, ticks
from ticklane.sources import scratch, tables

FLAT_VIEW = "flat_ticks"


def replace_flat_view(
    envelopes_df: DataFrame, view: str = FLAT_VIEW, strict: bool = False
) -> DataFrame:
    """Create or replace the view of typed ticks. If ``strict``, reads fail on malformed numbers."""
    return tables.replace_view(ticks.flatten(envelopes_df, strict=strict), view)


def publish_flat_view(spark: SparkSession, envelope_table: str, view: str) -> None:
    """Create or replace the flat view in the catalog, so it persists across sessions and reloads."""
    if tables.is_path(envelope_table):
        raise ValueError(
            f"a catalog view needs a catalog table, not the path {envelope_table}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {ticks.build_flatten_sql(envelope_table)}"
    )


def read_flat_view(spark: SparkSession, view: str) -> DataFrame:
    """Read a published view's current data, even if another session has reloaded its table."""
    return session.create_isolated_session(spark).table(view)


def replace_training_table(
    ticks_df: DataFrame, table: str, dead_zone: float = features.DEAD_ZONE
) -> DataFrame:
    """Create or replace the labelled feature table."""
    return tables.replace(features.build_training_set(ticks_df, dead_zone), table)


def replace_inference_table(
    ticks_df: DataFrame, table: str, now: datetime
) -> DataFrame:
    """Create or replace the unlabelled feature table for the two days before ``now``."""
    return tables.replace(features.build_inference_set(ticks_df, now), table)


def materialize_feature_input(
    envelopes_df: DataFrame, view: str = FLAT_VIEW, strict: bool = False
) -> DataFrame:
    """Replace the flat view and materialize the feature input columns to avoid reparsing them."""
    return scratch.pin(
        replace_flat_view(envelopes_df, view, strict).select(*features.TICK_COLUMNS)
    )


def rebuild_feature_tables(
    envelopes_df: DataFrame,
    training_table: str,
    inference_table: str,
    now: datetime,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Replace the flat view, the training table and the inference table."""
    ticks_df = materialize_feature_input(envelopes_df, strict=strict)
    return replace_training_table(ticks_df, training_table), replace_inference_table(
        ticks_df, inference_table, now
    )


def replace_rankings(
    envelopes_df: DataFrame,
    table: str,
    now: datetime,
    lookback: timedelta = TEN_MINUTES,
    k: int = movers.DEFAULT_TOP_K,
) -> DataFrame:
    """Replace the rankings table. The table is empty if the lookback window has no ticks."""
    return tables.replace(movers.get_top_movers(envelopes_df, now, lookback, k), table)
