import math
import random
from datetime import UTC, datetime, time

import numpy as np
import pandas as pd
import pytest

from tests import odd_market
from tests.support import (
    NOW,
    assert_same_rows,
    make_df,
    capture_dir,
    collect_rows,
    run_sql,
    tick,
)
from ticklane import schemas
from ticklane.models import drift, evaluation, logit, scoring
from ticklane.operators import features
from ticklane.sources.capture import Capture


@pytest.fixture(scope="module")
def flat(spark):
    return Capture(spark, capture_dir("sf0.01")).ticks()


def reference_auc(scores, labels) -> float:
    """Compute AUC as the fraction of correctly ranked (positive, negative) pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def with_lag_and_lead(ticks_pdf: pd.DataFrame) -> pd.DataFrame:
    by_symbol = ticks_pdf.groupby("symbol")
    return ticks_pdf.assign(
        reversal=by_symbol["close_24h"].shift(1) / ticks_pdf["close_24h"],
        ahead=(by_symbol["close_24h"].shift(-1) / ticks_pdf["close_24h"]).map(
            lambda ratio: math.log(ratio) if 0 < ratio < math.inf else math.nan
        ),
        next_ts=by_symbol["ts"].shift(-1),
        seq=by_symbol.cumcount() + 1,
    )


def load_ordered_ticks(condition: str) -> pd.DataFrame:
    order_by = "symbol, ts, close_24h, quote_volume_24h NULLS FIRST"
    statement = f"FROM market_ticks WHERE {condition} ORDER BY {order_by}"
    return with_lag_and_lead(run_sql(capture_dir("sf0.01"), statement).to_pandas())


def test_auc_is_exact_with_ties_across_slices(slicing_spark):
    rng = random.Random(6)
    scores = rng.choices(range(150), k=900)
    labels = [rng.random() < score / 150 for score in scores]
    rows = [("pure", 1, True), *zip(["mixed"] * 900, scores, labels)]
    scores_df = make_df(slicing_spark, rows, "g STRING, score DOUBLE, positive BOOLEAN")
    expected = [("mixed", 900, reference_auc(scores, labels)), ("pure", 1, None)]
    assert_same_rows(evaluation.roc_auc(scores_df, ["g"]), expected)


def test_constant_feature_has_no_effect_in_logistic_regression(spark, tmp_path):
    rng = random.Random(7)
    constant_volume_ticks = [
        tick("A", second, rng.gauss(100, 1)) for second in range(80)
    ]
    terms_df = logit.fit(
        make_df(spark, constant_volume_ticks, schemas.FLAT_TICK_SCHEMA),
        str(tmp_path / "model"),
    )
    assert terms_df.where("term = 'vol_chg'").first().odds_ratio == 1


def test_edge_case_ticks_get_valid_scores(spark, tmp_path):
    ticks_df = make_df(
        spark, odd_market.ticks(random.Random(8)), schemas.FLAT_TICK_SCHEMA
    )
    scores_df = scoring.train_and_score(
        ticks_df, NOW, str(tmp_path / "m.json"), str(tmp_path / "scores")
    )
    assert (
        scores_df.where("p_up BETWEEN 0 AND 1").count()
        == features.build_inference_set(ticks_df, NOW).count()
    )


def test_walk_forward_counts_and_auc_match_reference(flat, tmp_path):
    daily_metrics = collect_rows(
        evaluation.evaluate_walk_forward(flat, str(tmp_path / "scores"))
    )
    scores_pdf = pd.read_parquet(tmp_path / "scores")
    ticks_pdf = load_ordered_ticks("ts IS NOT NULL AND close_24h > 0")
    examples_pdf = ticks_pdf[
        ticks_pdf["reversal"].notna() & (ticks_pdf["ahead"].abs() > features.DEAD_ZONE)
    ]
    assert len(daily_metrics) == examples_pdf["ts"].dt.date.nunique() - 1
    for day, n_train, n_test, baseline_auc, model_auc in daily_metrics:
        test_pdf = examples_pdf[examples_pdf["ts"].dt.date == day]
        test_scores_pdf = scores_pdf[scores_pdf["test_day"] == day]
        assert (
            n_train
            == (examples_pdf["next_ts"] < datetime.combine(day, time(), UTC)).sum()
        )
        assert n_test == len(test_pdf) == len(test_scores_pdf)
        assert baseline_auc == pytest.approx(
            reference_auc(test_pdf["reversal"], test_pdf["ahead"] > 0)
        )
        assert model_auc == pytest.approx(
            reference_auc(test_scores_pdf["p_up"], test_scores_pdf["target"] == "SUBE")
        )
        assert model_auc > baseline_auc - 0.02


def test_drift_is_flagged_for_distribution_shift_but_not_sampling_noise(spark):
    rng, rows = np.random.default_rng(1), []
    stable_cases = {
        f"STEADY{n}-{i}": (n, 1) for n in (5, 40, 150, 1000) for i in range(15)
    }
    for symbol, (n, factor) in (stable_cases | {"SHIFTED": (1000, 5)}).items():
        scales = np.repeat([1, factor], n)
        closes, volumes = np.exp(
            np.cumsum(rng.normal(0, 0.001, (2, 2 * n)) * scales, axis=1)
        )
        rows += map(
            tick, [symbol] * 2 * n, range(-172_800 - n, -172_800 + n), closes, volumes
        )
    ticks_df = make_df(
        spark, [*rows, tick("UNTIMED", None, 1)], schemas.FLAT_TICK_SCHEMA
    )
    psi_pdf = drift.compute_psi(ticks_df, NOW).toPandas().set_index("symbol")
    assert psi_pdf.loc[list(stable_cases), "drifted"].mean() < 0.05
    assert psi_pdf.loc["SHIFTED", "drifted"].all()
    assert list(psi_pdf.loc["UNTIMED", "drifted"]) == [False] * 4
