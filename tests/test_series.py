import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from ticklane.operators import series as series_module
from ticklane.operators.series import SLICE_ROWS_SETTING, Series

SCHEMA = "key STRING, time BIGINT, value BIGINT"


def background_rows(rng: random.Random, n: int) -> list[tuple]:
    keys = [None, "", *"abcdefgh"]
    return [(rng.choice(keys), rng.randrange(n), rng.randrange(9)) for _ in range(n)]


SKEW_CASES = {
    "one key": lambda rng, n: [("hot", rng.randrange(n), 1) for _ in range(n)],
    "one instant": lambda rng, n: [("a", 50, rng.randrange(n)) for _ in range(n)],
    "no time": lambda rng, n: [(None, None, rng.randrange(n)) for _ in range(n)],
    "copies": lambda rng, n: [("a", 50, 3)] * n,
}


def reference_window_results(rows: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups[row[0]].append(row)
    for group in groups.values():
        values = [value for *_, value in group]
        for i, (row, running_total) in enumerate(zip(group, accumulate(values))):
            result.append(
                (*row, i + 1, sum(values[max(0, i - 9) : i + 3]), running_total)
            )
    return result


def compute_window_results(series: Series):
    columns = {
        "nearby": F.sum("value").over(series.window.rowsBetween(-9, 2)),
        "total": series.so_far(F.col("value"), F.sum),
    }
    df = series.with_earlier(
        series.annotate(columns, "seq"), "earlier", F.col("value"), F.sum
    )
    return df.selectExpr(
        "key", "time", "value", "seq", "nearby", "total + coalesce(earlier, 0)"
    )


def max_window_rows(series: Series) -> int:
    """Return the row count of the largest window partition, including overlap rows."""
    numbered_df = series.annotate({"n": F.row_number().over(series.window)})
    return numbered_df.agg(F.max("n")).first()[0]


@pytest.mark.parametrize("hot_group", SKEW_CASES)
def test_skewed_groups_are_split_without_changing_results(slicing_spark, hot_group):
    slicing_spark.conf.set(SLICE_ROWS_SETTING, "1000")
    rng = random.Random(hot_group)
    rows = background_rows(rng, 9_000) + SKEW_CASES[hot_group](rng, 12_000)
    series = Series(
        make_df(slicing_spark, rows, SCHEMA), ["key"], ["time", "value"], 9, 2
    )
    assert_same_rows(compute_window_results(series), reference_window_results(rows))
    assert max_window_rows(series) < 1_500


def test_results_are_exact_when_slices_barely_exceed_overlap(slicing_spark):
    slicing_spark.conf.set(SLICE_ROWS_SETTING, "1")
    rows = background_rows(random.Random(1), 400)
    series = Series(
        make_df(slicing_spark, rows, SCHEMA), ["key"], ["time", "value"], 9, 2
    )
    assert_same_rows(compute_window_results(series), reference_window_results(rows))


def test_slice_count_is_bounded(slicing_spark, monkeypatch):
    monkeypatch.setattr(series_module, "MAX_SLICES", 4)
    rng = random.Random(2)
    rows = background_rows(rng, 600) + SKEW_CASES["one key"](rng, 700)
    series = Series(
        make_df(slicing_spark, rows, SCHEMA), ["key"], ["time", "value"], 9, 2
    )
    assert series.split_rows().select(*series.slice_keys).distinct().count() <= 8
    assert_same_rows(compute_window_results(series), reference_window_results(rows))


def test_skewed_key_in_large_table_is_split_by_default(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "greatest(id % 300, 99) AS key", "id AS time"
    )
    if spark.sparkContext.defaultParallelism <= 3:
        pytest.skip("a third is no more than one core's share here")
    assert max_window_rows(Series(skewed_df, ["key"], ["time"])) < 30_000


def test_short_series_use_unsliced_window(spark):
    rows = background_rows(random.Random(3), 200)
    series = Series(make_df(spark, rows, SCHEMA), ["key"], ["time", "value"], 9, 2)
    assert not series.is_split
    assert_same_rows(compute_window_results(series), reference_window_results(rows))
