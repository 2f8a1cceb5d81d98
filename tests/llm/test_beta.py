import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from ticklane.llm.beta import beta_quantile

SHAPES = [1e-9, 0.1, 0.6, 1.0, 3.0, 12.0, 500.0, 1e9]


def compute_quantiles(spark, shapes: list[tuple], probability: float) -> list:
    quantile = beta_quantile(F.col("a"), F.col("b"), probability)
    return (
        make_df(spark, shapes, "a DOUBLE, b DOUBLE")
        .select("a", "b", quantile)
        .collect()
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.9])
def test_quantile_matches_closed_form_when_a_shape_is_one(spark, probability):
    shapes = [pair for shape in SHAPES for pair in ((shape, 1.0), (1.0, shape))]
    for a, b, actual in compute_quantiles(spark, shapes, probability):
        expected = (
            probability ** (1 / a) if b == 1 else 1 - (1 - probability) ** (1 / b)
        )
        assert actual == pytest.approx(expected, abs=0.005)


def test_fifth_percentile_matches_random_samples(spark):
    shapes = [(a, b) for a in SHAPES[1:] for b in SHAPES[1:]]
    for a, b, quantile in compute_quantiles(spark, shapes, 0.05):
        is_below = np.random.default_rng(1).beta(a, b, 200_000) < quantile
        assert is_below.mean() == pytest.approx(0.05, abs=0.003)
