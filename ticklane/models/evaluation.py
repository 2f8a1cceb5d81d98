"""Out-of-sample evaluation of the direction classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.models import direction
from ticklane.models.direction import DirectionModel
from ticklane.operators import features, ticks
from ticklane.operators.series import Series
from ticklane.session import create_small_dataframe
from ticklane.sources import scratch, tables

_DAILY_MODEL_SCHEMA = (
    "test_day DATE, n_train BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>"
)


def roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n`` and the exact ``auc`` of ``score`` against the boolean ``positive`` per group.

    Tied scores count as 0.5. The AUC is null for groups with only one class.
    """
    score_counts = scores.groupBy(*keys, "score").agg(
        F.expr("count_if(positive) AS hits"), F.expr("count_if(NOT positive) AS misses")
    )
    series = Series(scratch.pin(score_counts), keys, ["score"])
    ranked = series.annotate({"misses_so_far": series.so_far(F.col("misses"), F.sum)})
    negatives_below = "coalesce(misses_earlier, 0) + misses_so_far - misses / 2"
    return (
        series.with_earlier(ranked, "misses_earlier", F.col("misses"), F.sum)
        .groupBy(*keys)
        .agg(
            F.expr("sum(hits + misses) AS n"),
            F.expr(
                f"try_divide(sum(hits * ({negatives_below})), double(sum(hits)) * sum(misses)) AS auc"
            ),
        )
    )


def evaluate_walk_forward(ticks_df: DataFrame, scores_table: str) -> DataFrame:
    """For each UTC day, train on all data available before it and test on that day.

    Write each test example's score and label to ``scores_table`` and return the daily AUC of the
    model and of a mean-reversion baseline. Ticks are read once, regardless of the number of days.
    """
    features_df = features.with_features(ticks.filter_priced(ticks_df))
    examples = scratch.pin(
        direction.with_damped_inputs(features_df)
        .select(
            "symbol",
            "ts",
            *direction.DAMPED_INPUTS,
            features.label("ret_5m_future").alias("target"),
            F.expr("prev_close / close_24h AS reversal"),
            times.utc_date("ts").alias("test_day"),
            # A label only becomes available at the next tick.
            times.utc_date("next_ts").alias("known_on"),
        )
        .filter("target IS NOT NULL AND reversal IS NOT NULL")
    )
    models = _fit_daily_models(examples)
    p_up = direction.chance_of_rise(F.col("intercept"), F.col("weights")).alias("p_up")
    scores = tables.replace(
        examples.join(models, "test_day").select(
            "test_day", "symbol", "ts", "target", "reversal", p_up
        ),
        scores_table,
    )
    by_scorer = scores.selectExpr(
        "test_day",
        f"target = '{features.UP}' AS positive",
        "stack(2, 'baseline', reversal, 'model', p_up) AS (scorer, score)",
    )
    daily_auc = (
        roc_auc(by_scorer, ["test_day", "scorer"])
        .groupBy("test_day", F.col("n").alias("n_test"))
        .pivot("scorer", ["baseline", "model"])
        .max("auc")
    )
    return daily_auc.join(models, "test_day").selectExpr(
        "test_day",
        "n_train",
        "n_test",
        "baseline AS baseline_auc",
        "model AS model_auc",
    )


def _fit_daily_models(examples: DataFrame) -> DataFrame:
    """Fit a model for each test day with earlier examples, using one row of moments per day."""
    daily_stats = examples.groupBy("known_on").agg(
        direction.moments(), F.collect_set("test_day")
    )
    moments_by_day, test_days = {}, set()
    for day, moments, example_days in daily_stats.collect():
        moments_by_day[day] = moments
        test_days.update(example_days)
    model, model_rows = DirectionModel.untrained(), []
    for day in sorted(test_days | moments_by_day.keys()):
        if day in test_days and model.n_examples:
            model_rows.append((day, model.n_examples, model.intercept, model.weights))
        if day in moments_by_day:
            model = model.with_moments(moments_by_day[day])
    return create_small_dataframe(
        examples.sparkSession, model_rows, _DAILY_MODEL_SCHEMA
    )
