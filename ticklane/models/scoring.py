"""Batch scoring: train on older ticks, then score every inference row."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.models import direction
from ticklane.models.direction import DirectionModel
from ticklane.operators import features, ticks
from ticklane.sources import tables


def train(ticks_df: DataFrame) -> DirectionModel:
    """Fit the direction classifier on a training set built from the given ticks."""
    return DirectionModel.fit(
        direction.with_damped_inputs(features.build_training_set(ticks_df))
    )


def score(ticks_df: DataFrame, model: DirectionModel) -> DataFrame:
    """Return the prediction and per-symbol sequence number of each tick with complete features."""
    features_df = features.filter_complete_rows(
        features.with_features(ticks_df, position="seq")
    )
    return (
        direction.with_damped_inputs(features_df)
        .select(
            "symbol",
            "seq",
            "ts",
            "close_24h",
            "ret_5m_back",
            model.p_up().alias("p_up"),
        )
        .withColumn("predicted", direction.predicted_label())
    )


def train_and_score(
    ticks_df: DataFrame,
    now: datetime,
    model_path: str,
    scores_table: str,
    lookback: timedelta = features.INFERENCE_SPAN,
) -> DataFrame:
    """Train on ticks before ``now - lookback``, save the model, and write scores for the rest."""
    spark = ticks_df.sparkSession
    cutoff = now - lookback
    train(ticks_df.filter(F.col("ts") < times.timestamp_literal(cutoff))).save(
        spark, model_path
    )
    model = DirectionModel.load(spark, model_path)
    return tables.replace(
        score(ticks.filter_event_time_since(ticks_df, cutoff), model), scores_table
    )
