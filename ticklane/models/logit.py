"""Interpretable baseline: regularized logistic regression on all symbols, reported as odds ratios.

With only five terms, one aggregation gives the exact gradient and Hessian of the loss. Newton's
method then converges in about six passes, half as many as a general-purpose solver needs.
"""

import json
import math
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.models import gram
from ticklane.models.direction import INPUTS, with_inputs
from ticklane.operators import features
from ticklane.session import cached, create_small_dataframe
from ticklane.sources.files import FileSystem

TERMS = ("intercept", *INPUTS)
# L2 penalty: this times the sum of squared feature weights is added to the mean log loss.
PENALTY = 0.005

_TERM_SCHEMA = "term STRING, odds_ratio DOUBLE, n_rows BIGINT"
# Newton's method converges quadratically, so the remaining error is about the last step squared.
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class LogitModel:
    """Feature means and sample standard deviations, and weights for the standardized ``TERMS``."""

    means: list[float]
    deviations: list[float]
    weights: list[float]

    def scaled_terms(self) -> list[Column]:
        """Standardize ``TERMS`` for ``direction.with_inputs`` rows. Constant features become 0."""
        scaled = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(INPUTS, self.means, self.deviations)
        ]
        return [term.alias(name) for term, name in zip([F.lit(1.0), *scaled], TERMS)]

    def p_up(self) -> Column:
        """Return the probability that the next move is up, for ``direction.with_inputs`` rows."""
        log_odds = sum(
            weight * term for weight, term in zip(self.weights, self.scaled_terms())
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))


def fit(ticks_df: DataFrame, model_path: str, penalty: float = PENALTY) -> DataFrame:
    """Fit on the training set, save the model with its scaling, and return each term's odds ratio.

    A feature's odds ratio multiplies the odds of an up move per standard deviation of increase.
    Unless both classes are present there is no optimum, so nothing is saved and the result is empty.
    """
    spark = ticks_df.sparkSession
    examples = with_inputs(features.build_training_set(ticks_df)).selectExpr(
        *INPUTS, f"double(target = '{features.UP}') AS rose"
    )
    with cached(examples):
        statistics = (
            F.array(*map(statistic, INPUTS)) for statistic in (F.avg, F.stddev_samp)
        )
        n_rows, positive_rate, means, stddevs = examples.agg(
            F.count("*"), F.avg("rose"), *statistics
        ).first()
        if positive_rate in (None, 0, 1):
            return create_small_dataframe(spark, [], _TERM_SCHEMA)
        if not np.isfinite([*means, *stddevs]).all():
            raise OverflowError("the inputs are too large to be standardized")
        unfitted = LogitModel(means, stddevs, weights=[])
        weights = _minimize(examples.select("rose", *unfitted.scaled_terms()), penalty)
    replace(unfitted, weights=weights).save(spark, model_path)
    terms = [(term, math.exp(weight), n_rows) for term, weight in zip(TERMS, weights)]
    return create_small_dataframe(spark, terms, _TERM_SCHEMA)


def _minimize(scaled_df: DataFrame, penalty: float) -> list[float]:
    ridge = np.diag([0.0] + [2 * penalty] * len(INPUTS))
    weights = np.zeros(len(TERMS))
    step = np.zeros(len(TERMS))
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            scaled_df, candidate.tolist()
        )
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss + 1e-9:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return (weights + step).tolist()
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    scaled_df: DataFrame, weights: list[float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian at ``weights``."""
    log_odds = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights, TERMS)
    )
    n, loss, gradient, hessian_sums = (
        scaled_df.selectExpr("*", f"{log_odds} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS p")
        .agg(
            F.count("*"),
            F.expr(
                "avg(greatest(log_odds, 0) - rose * log_odds - ln(greatest(p, 1 - p)))"
            ),
            F.array(*(F.expr(f"avg((p - rose) * {term})") for term in TERMS)),
            gram.product_sums(TERMS, weight="p * (1 - p)"),
        )
        .first()
    )
    return loss, np.array(gradient), gram.to_symmetric_matrix(hessian_sums) / n
