import math

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NOW,
    NOW_MS,
    assert_same_rows,
    payload_element,
    make_df,
    collect_rows,
    tick,
)
from ticklane import schemas
from ticklane.jobs import derived_tables
from ticklane.operators import features, horizons

CLOSES = [100, 101, 101.01, 99, 100, 102, 0, 103, 103, 104, 102, 105]
VOLUMES = [1000, 1100, 1210, 0, 500, 550, 600, 660, 660, 726, 363, 726]
# One tick every six hours, ending at NOW.
HISTORY = [
    tick("A", (i - 11) * 6 * 3600, *pair) for i, pair in enumerate(zip(CLOSES, VOLUMES))
]


@pytest.fixture
def history(spark):
    return make_df(spark, HISTORY, schemas.FLAT_TICK_SCHEMA)


def test_training_set_keeps_complete_rows_outside_dead_zone(history):
    rows = sorted(collect_rows(features.build_training_set(history)))
    labels = {2: "BAJA", 3: "SUBE", 8: "SUBE", 9: "BAJA", 10: "SUBE"}
    assert [(row[0], row[-1]) for row in rows] == [
        (HISTORY[i][0], x) for i, x in labels.items()
    ]
    assert rows[-1][5:9] == pytest.approx((math.log(102 / 104), 103, 91.501, -0.5))


def test_inference_set_applies_lookback_before_moving_average(history):
    rows = sorted(
        collect_rows(features.build_inference_set(history, NOW).select("ts", "sma_10"))
    )
    assert [ts for ts, _ in rows] == [HISTORY[i][0] for i in (5, 8, 9, 10, 11)]
    assert rows[0][1] == pytest.approx((99 + 100 + 102) / 3)


def test_features_have_no_lookahead_bias(spark, history):
    extended = history.unionByName(
        make_df(spark, [tick("A", 1, 999)], schemas.FLAT_TICK_SCHEMA)
    )
    before, after = (features.with_features(df) for df in (history, extended))
    columns = ("ts", *features.FEATURES)
    assert_same_rows(
        after.filter("close_24h < 999").select(*columns), before.select(*columns)
    )


def test_label_is_null_at_dead_zone_boundaries(spark):
    expected = {
        0.00021: "SUBE",
        0.0002: None,
        -0.0002: None,
        -0.00021: "BAJA",
        math.nan: None,
    }
    changes = make_df(spark, [(change,) for change in expected], "change DOUBLE")
    assert collect_rows(changes.select(features.label("change"))) == [
        (x,) for x in expected.values()
    ]


def test_horizon_bounds_are_inclusive(spark):
    closes = [
        (-600, 1),
        (-300, 2),
        (-300, 3),
        (0, 4),
        (600, 5),
        (600, 6),
        (1200.001, 7),
    ]
    ticks_df = make_df(
        spark, [tick("A", *pair) for pair in closes], schemas.FLAT_TICK_SCHEMA
    )
    rows = horizons.compute_horizon_returns(ticks_df).orderBy("close_24h").collect()
    assert [row.past_close for row in rows] == [None, 1, 1, 3, 4, 4, None]
    assert [row.future_close for row in rows] == [2, 4, 4, 5, None, None, None]


def test_strict_view_fails_on_malformed_numbers(spark):
    payload = [payload_element("A", "1", NOW_MS), payload_element("A", "n/a", NOW_MS)]
    envelopes = make_df(spark, [(NOW_MS, payload)], schemas.ENVELOPE_SCHEMA)
    derived_tables.replace_flat_view(envelopes, "lenient_ticks")
    assert spark.sql("SELECT close_24h FROM lenient_ticks").collect() == [(1.0,)]
    with pytest.raises(PySparkException, match="'n/a' is not a finite decimal number"):
        derived_tables.replace_flat_view(
            envelopes, "strict_ticks", strict=True
        ).collect()


def test_rebuild_overwrites_training_table(history, tmp_path):
    table = str(tmp_path / "training")
    assert derived_tables.replace_training_table(history, table).count() == 5
    assert (
        derived_tables.replace_training_table(history, table, dead_zone=0.025).count()
        == 1
    )
