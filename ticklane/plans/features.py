"""Named queries that build the feature tables and report diagnostics on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.jobs import chains, derived_tables
from ticklane.operators import bars, features, horizons, ticks
from ticklane.plans.staging import new_database, create_workspace
from ticklane.sources import replay, tables
from ticklane.sources.capture import DEFAULT_NOW, Capture
from ticklane.streaming.training import IncrementalTrainingTable


def flat_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the flat view over the envelope table and return its typed, valid ticks."""
    return derived_tables.replace_flat_view(Capture(spark, data_dir).envelopes())


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the training table with features and next-tick direction labels for all history."""
    table = create_workspace(spark).table("training_set")
    return derived_tables.replace_training_table(
        Capture(spark, data_dir).ticks(), table
    )


def inference_features(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Overwrite the inference table with features for the last two days."""
    table = create_workspace(spark).table("inference_features")
    return derived_tables.replace_inference_table(
        Capture(spark, data_dir).ticks(), table, now
    )


def feature_tables_rebuild(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Rebuild the flat view and both feature tables from envelopes, then union the two tables."""
    workspace = create_workspace(spark)
    targets = workspace.table("training_set"), workspace.table("inference_features")
    envelopes = Capture(spark, data_dir).envelopes()
    training, inference = derived_tables.rebuild_feature_tables(
        envelopes, *targets, now
    )
    return training.selectExpr("'train' AS dataset", "*").unionByName(
        inference.selectExpr("'infer' AS dataset", "*"), allowMissingColumns=True
    )


def catalog_inference_cycle(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load a view's base table twice, rebuilding inference from a separate session each time."""
    envelopes = Capture(spark, data_dir).envelopes()
    cutoff = now - times.FIVE_MINUTES
    snapshots = {
        cutoff: envelopes.filter(F.col("t_ms") < times.epoch_millis(cutoff)),
        now: envelopes,
    }
    summary_path = create_workspace(spark).table("cycles")
    with new_database(spark) as database:
        table = f"{database}.envelopes"
        view = f"{database}.{derived_tables.FLAT_VIEW}"
        for cycle, (as_of, snapshot) in enumerate(snapshots.items(), start=1):
            tables.replace(ticks.with_receive_date(snapshot), table, ticks.RECEIVE_DATE)
            if cycle == 1:
                derived_tables.publish_flat_view(spark, table, view)
            ticks_df = derived_tables.read_flat_view(spark, view)
            inference = derived_tables.replace_inference_table(
                ticks_df, f"{database}.inference", as_of
            )
            summary = features.summarize_inference(ticks_df, inference)
            summary.select(F.lit(cycle).alias("cycle"), "*").write.mode(
                "append"
            ).parquet(summary_path)
    return tables.read(spark, summary_path)


def topic_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic records through the lake, envelope table and flat view into the training table."""
    records = Capture(spark, data_dir).record_stream()
    return chains.topic_to_training_set(records, create_workspace(spark))


def training_set_incremental(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Merge envelopes into the training table in three batches.

    The batches are split at two hours and at 30 minutes before ``now``.
    """
    workspace = create_workspace(spark)
    table = IncrementalTrainingTable(
        workspace.table("training_set"), workspace.table("merged_ticks")
    )
    cutoffs = [
        times.epoch_millis(now - age) for age in (2 * times.HOUR, times.HALF_HOUR)
    ]
    batches = replay.split_at(
        Capture(spark, data_dir).envelopes(), F.col("t_ms"), cutoffs
    )
    for batch_id, batch in enumerate(batches):
        table.merge(batch, batch_id)
    return table.read(spark)


def five_minute_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the training table built from five-minute bars."""
    training = bars.build_training_set(Capture(spark, data_dir).ticks())
    return tables.replace(training, create_workspace(spark).table("bar_training_set"))


def five_minute_tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prices five minutes before and after each tick, and the corresponding returns."""
    return horizons.compute_horizon_returns(Capture(spark, data_dir).ticks())


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's lag and lead values and both log returns, before the training projection."""
    return features.tick_returns(Capture(spark, data_dir).ticks())


def label_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and why ticks are excluded from the training table, per symbol."""
    return features.compute_label_funnel(Capture(spark, data_dir).ticks())


def dead_zone_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per symbol and label at six dead-zone thresholds."""
    return features.sweep_dead_zones(Capture(spark, data_dir).ticks())


def train_infer_skew(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report training/inference skew caused by truncating history before computing features."""
    return features.train_infer_skew(Capture(spark, data_dir).ticks(), now)
