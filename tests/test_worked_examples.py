"""Check named queries on small synthetic inputs against hand-calculated results."""

import math

import pytest

from tests.support import (
    NOW_MS,
    assert_same_rows,
    time_at,
    payload_element,
    record,
    tick,
    write_capture,
)
from ticklane import plans

TWO_DAYS = 172_800


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **rows: plans.get_named_queries()[name](
        spark, write_capture(tmp_path, **rows)
    )


def make_tick_series(symbol: str, closes: list[float], start: int = 0) -> list[tuple]:
    return [tick(symbol, start + second, close) for second, close in enumerate(closes)]


def test_empty_window_resets_streak(run):
    rows = (
        make_tick_series("A", [10, 11])
        + make_tick_series("A", [10, 8], 600)
        + make_tick_series("A", [0, 5], 1800)
    )
    actual_df = run("mover_follow_through", market_ticks=rows).filter(
        "direction = 'up'"
    )
    assert_same_rows(
        actual_df.select("window_start", "pct_change", "next_pct_change", "streak"),
        [
            (time_at(0), 10.0, -20.0, 1),
            (time_at(600), -20.0, None, 2),
            (time_at(1800), None, None, 1),
        ],
    )


def test_minute_prices_are_forward_filled_from_first_observation(run):
    rows = [
        (
            NOW_MS - 9 * 86_400_000,
            [payload_element("OLD", 1), payload_element("OLD", 3)],
        ),
        (NOW_MS - 60_001, [payload_element("NEW", 5), payload_element("OLD", "n/a")]),
        (NOW_MS, [payload_element("OLD", 7)]),
        (NOW_MS + 1, [payload_element("NEW", 9)]),
    ]
    expected = [
        (time_at(60 * n), "OLD", 2.0, time_at(-9 * 86_400), 0) for n in range(-30, 0)
    ]
    expected += [
        (time_at(60 * n), "NEW", 5.0, time_at(-120), int(n == -2)) for n in (-2, -1, 0)
    ]
    expected += [(time_at(0), "OLD", 7.0, time_at(0), 1)]
    assert_same_rows(run("recent_minute_prices_filled", tick_envelopes=rows), expected)


def test_tick_is_late_only_if_newer_event_arrived_strictly_earlier(run):
    rows = [
        (1, [payload_element("A", 1, NOW_MS + 50), payload_element("A", 1, NOW_MS)]),
        (2, [payload_element("A", 1, NOW_MS + 50), payload_element("a", 1, NOW_MS)]),
        (3, [payload_element("A", None, NOW_MS)] * 2),
        (None, [payload_element("A", 1, 0)]),
    ]
    assert_same_rows(
        run("late_ticks", tick_envelopes=rows), [("A", 3, time_at(0), 50)] * 2
    )


def test_feed_gaps_exceed_thirty_seconds_and_can_span_days(run):
    rows = [(NOW_MS + ms, None) for ms in (-TWO_DAYS * 1000, 0, 0, 30_000, 60_001)] + [
        (None, [])
    ]
    expected = [
        (time_at(-TWO_DAYS), time_at(0), TWO_DAYS * 1000),
        (time_at(30), time_at(60.001), 30_001),
    ]
    assert_same_rows(run("feed_gaps", tick_envelopes=rows), expected)


def test_offset_gaps_are_detected_only_between_records_in_same_partition(run):
    rows = [
        record(5, None),
        record(6, "x", sent=time_at(9)),
        record(9, "{}"),
        record(20, "{}", 1),
    ]
    expected = [("envelopes", 0, 7, 8, 2, time_at(9), time_at(0))]
    assert_same_rows(run("topic_offset_gaps", topic_records=rows), expected)


def test_price_spikes_exclude_level_shifts_and_series_endpoints(run):
    actual_df = run(
        "price_spikes",
        market_ticks=make_tick_series("A", [5, 10, 10, 0, 12, 10, 10, 15, 15]),
    )
    expected = [
        (time_at(3), 0.0, None, None, "non_positive"),
        (time_at(4), 12.0, 10.0, 10.0, "spike"),
    ]
    assert_same_rows(actual_df.drop("symbol"), expected)


def test_market_breadth_uses_lower_median_and_excludes_undefined_changes(run):
    closes = {"A": [10, 12], "B": [10, 11], "C": [7], "D": [10, 5], "E": [0, 1]}
    rows = [
        row
        for symbol, prices in closes.items()
        for row in make_tick_series(symbol, prices)
    ]
    assert_same_rows(
        run("market_breadth", market_ticks=rows), [(time_at(0), 5, 2, 1, 1, 0.0)]
    )


def test_volume_movers_include_declines_and_exclude_zero_baselines(run):
    volumes = {"B": [10, None, 15], "A": [2, 3], "C": [8, 2], "Z": [0, 9]}
    rows = [
        tick(symbol, i, 1, v)
        for symbol, series in volumes.items()
        for i, v in enumerate(series)
    ]
    actual_df = run("volume_movers", market_ticks=rows).select(
        "rank", "symbol", "vol_chg", "n_events"
    )
    assert_same_rows(
        actual_df, [(1, "A", 0.5, 2), (2, "B", 0.5, 2), (3, "C", -0.75, 2)]
    )


def test_null_timestamp_tick_causes_train_infer_skew(run):
    rows = [
        tick("A", None, 2),
        *make_tick_series("A", [4, 6], -TWO_DAYS),
        *make_tick_series("NO_PAST", [1, 2]),
    ]
    actual_df = run("train_infer_skew", market_ticks=rows)
    assert_same_rows(
        actual_df.select(
            "symbol", "seq", "ret_train", "ret_infer", "sma_3_train", "sma_3_infer"
        ),
        [
            ("A", 1, math.log(2), None, 3.0, 4.0),
            ("A", 2, math.log(1.5), math.log(1.5), 4.0, 5.0),
        ],
    )


def test_symbol_variants_map_to_most_frequent_spelling(run):
    rows = [
        *make_tick_series("abc", [1, 1, 1]),
        *make_tick_series(" ABC", [1, 1], 5),
        tick("ABD", 0, 1),
    ]
    assert_same_rows(
        run("symbol_spellings", market_ticks=rows),
        [(" ABC", "abc", 2, time_at(5), time_at(6))],
    )


def test_backtest_accrues_returns_after_entry_and_charges_fee_per_trade(run):
    # The EMAs first diverge at 20, and the short EMA is below the long EMA at the third 5.
    rows = make_tick_series("A", [10, 10, 10, 20, 0, 40, 5, 5, 5])
    expected = [
        ("A", 8, 2, math.log(5 / 20) - 0.002, math.log(8) + 0.001, math.log(0.5))
    ]
    assert_same_rows(run("crossover_backtest", market_ticks=rows), expected)
