"""Detect feature drift between a model's training data and the rows being scored."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.models.direction import DAMPED_INPUTS, INPUTS, with_damped_inputs
from ticklane.operators import features, ticks

# Conventional population stability index (PSI) threshold for significant drift.
PSI_THRESHOLD = 0.25

_N_BINS = 5
# The 99th percentile of the chi-square distribution with _N_BINS - 1 degrees of freedom.
_CHI_SQUARE_CRITICAL_VALUE = 13.28
# Rows per effectively independent sample, since consecutive moving-average windows overlap.
_ROWS_PER_SAMPLE = {"ret_5m_back": 1, "sma_3_gap": 2, "sma_10_gap": 5, "vol_chg": 1}
# Resolution of the initial histogram, in steps per unit of the damped scale.
_STEPS = 64
# Additive smoothing keeps the PSI finite when a bin is empty in either period.
_SMOOTHING = 0.5


def compute_psi(
    ticks_df: DataFrame, now: datetime, lookback: timedelta = features.INFERENCE_SPAN
) -> DataFrame:
    """Compute the population stability index of recent versus older rows per symbol and feature.

    Bins are the quintiles of the symbol's older rows. Sampling noise alone can raise the PSI of a
    small sample up to ``noise_level``. A feature is flagged as ``drifted``, calling for retraining,
    if its PSI exceeds both that and ``PSI_THRESHOLD``. Every symbol is included; both metrics are
    null if either period has no rows.
    """
    features_df = with_damped_inputs(
        features.filter_complete_rows(
            features.with_features(ticks.filter_has_event_time(ticks_df))
        )
    )
    quantized = [
        F.floor(F.col(x) * _STEPS + 0.5).alias(name)
        for x, name in zip(DAMPED_INPUTS, INPUTS)
    ]
    is_recent = (F.col("ts") >= times.timestamp_literal(now - lookback)).alias(
        "is_recent"
    )
    histogram = (
        features_df.select("symbol", is_recent, *quantized)
        .unpivot(["symbol", "is_recent"], list(INPUTS), "feature", "step")
        .groupBy("symbol", "feature", "step")
        .agg(
            F.expr("count_if(NOT is_recent) AS older"),
            F.expr("count_if(is_recent) AS recent"),
        )
    )

    feature_window = Window.partitionBy("symbol", "feature")
    midrank = F.sum("older").over(feature_window.orderBy("step")) - F.col("older") / 2
    quintile = F.floor(
        F.try_divide(_N_BINS * midrank, F.sum("older").over(feature_window))
    )
    older_share, recent_share = (
        count / F.sum(count).over(feature_window)
        for count in (F.col("older") + _SMOOTHING, F.col("recent") + _SMOOTHING)
    )
    psi_terms = (
        histogram.withColumn("bin", F.least(quintile, F.lit(_N_BINS - 1)))
        .groupBy("symbol", "feature", "bin")
        .agg(F.sum("older").alias("older"), F.sum("recent").alias("recent"))
        .withColumn(
            "shift", (recent_share - older_share) * F.ln(recent_share / older_share)
        )
    )

    symbols = ticks_df.select("symbol").distinct()
    symbol_features = symbols.withColumn("feature", F.explode(F.lit(list(INPUTS))))
    rows_per_sample = F.coalesce(
        *(F.when(F.col("feature") == x, n) for x, n in _ROWS_PER_SAMPLE.items())
    )
    inverse_size_sum = F.expr("try_divide(1, n_older) + try_divide(1, n_recent)")
    has_drifted = F.col("stability_index") > F.greatest(
        "noise_level", F.lit(PSI_THRESHOLD)
    )
    return (
        psi_terms.unionByName(symbol_features, allowMissingColumns=True)
        .groupBy("symbol", "feature")
        .agg(
            F.expr("coalesce(sum(older), 0) AS n_older"),
            F.expr("coalesce(sum(recent), 0) AS n_recent"),
            F.expr(
                "if(sum(older) > 0 AND sum(recent) > 0, sum(shift), NULL) AS stability_index"
            ),
        )
        .withColumn(
            "noise_level",
            _CHI_SQUARE_CRITICAL_VALUE * rows_per_sample * inverse_size_sum,
        )
        .withColumn("drifted", F.coalesce(has_drifted, F.lit(False)))
    )
