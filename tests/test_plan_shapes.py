"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from tests.support import NOW, NOW_MS, physical_plan, capture_dir
from ticklane.operators import (
    dashboard,
    envelopes,
    features,
    frames,
    horizons,
    movers,
    ticks,
)
from ticklane.sources import tables
from ticklane.sources.capture import Capture


@pytest.fixture
def capture(spark):
    verbose_spark = spark.newSession()
    verbose_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Capture(verbose_spark, capture_dir("sf0.001"))


def test_ranking_prunes_nested_columns_and_partitions_and_pushes_down_filters(
    capture, tmp_path
):
    dated_df = ticks.with_receive_date(capture.envelopes())
    stored_df = tables.replace(
        dated_df, str(tmp_path / "envelopes"), ticks.RECEIVE_DATE
    )
    plan = physical_plan(movers.get_top_movers(stored_df, NOW))
    assert (
        "payload:array<struct<symbol:string,close:string,raw:struct<e:string>>>" in plan
    )
    assert f"GreaterThanOrEqual(t_ms,{NOW_MS - 600_000})" in plan
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-01-01", plan)


def test_rankings_use_partial_aggregation_and_limit_before_shuffles(capture):
    plan = physical_plan(movers.compute_ranking_history(capture.envelopes()))
    assert "partial_min" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_latest_prices_avoid_global_sort(capture):
    plan = physical_plan(dashboard.latest_prices(capture.envelopes()))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_features_use_one_shuffle_and_one_window(capture):
    plan = physical_plan(features.build_inference_set(capture.ticks(), NOW))
    assert (plan.count("Exchange "), plan.count("Window ")) == (1, 1)
    assert "GreaterThanOrEqual(ts," in plan and "open_24h" not in plan


def test_sliced_features_use_one_shuffle_and_one_scan(slicing_spark):
    ticks_df = Capture(slicing_spark, capture_dir("sf0.001")).ticks()
    plan = physical_plan(features.build_training_set(ticks_df))
    assert (plan.count("Exchange hashpartitioning"), plan.count("market_ticks")) == (
        1,
        1,
    )
    assert re.search(r"hashpartitioning\(symbol#\d+, _slice", plan)


def test_horizon_returns_avoid_joins(capture):
    assert "Join" not in physical_plan(
        horizons.compute_horizon_returns(capture.ticks())
    )


def test_each_numeric_column_is_parsed_once(capture):
    assert physical_plan(ticks.flatten(capture.envelopes())).count("RLIKE") == len(
        ticks.NUMBERS
    )


def test_json_is_parsed_once_without_python_udfs(spark, capture):
    decode_plan = physical_plan(
        ticks.filter_valid_receive_time(
            envelopes.from_records(capture.topic().read(spark))
        )
    )
    assert decode_plan.count("from_json") == 1
    for plan in (decode_plan, physical_plan(frames.normalize(capture.frames()))):
        assert not re.search("Python|Arrow|Pandas", plan)


def test_sliced_horizon_returns_scan_input_three_times(slicing_spark):
    ticks_df = Capture(slicing_spark, capture_dir("sf0.001")).ticks()
    rows_read = slicing_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    horizons.compute_horizon_returns(
        ticks_df.mapInArrow(count_rows, ticks_df.schema)
    ).collect()
    # One scan for sampling, one for both cross-slice carry-over values and one for the main pass.
    assert rows_read.value == 3 * ticks_df.count()


def test_latest_tick_queries_prune_older_date_partitions(capture, tmp_path):
    dated_df = ticks.with_receive_date(capture.envelopes())
    stored_df = tables.replace(
        dated_df, str(tmp_path / "envelopes"), ticks.RECEIVE_DATE
    )
    for query in (dashboard.latest_prices, dashboard.symbol_snapshots):
        assert query(stored_df).collect() == query(capture.envelopes()).collect()
    plan = physical_plan(dashboard.latest_prices(stored_df))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-01-01", plan)
