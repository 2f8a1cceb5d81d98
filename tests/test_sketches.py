"""Compare approximate aggregations with their exact results."""

import math

import pytest

from tests.support import assert_same_rows, capture_dir, collect_rows, run_sql
from ticklane.operators import feed_health, returns
from ticklane.sources.capture import Capture

MOVES_SQL = """
    SELECT symbol, list(move ORDER BY move) FROM (
        SELECT symbol, abs(ln(lead(close_24h) OVER w / close_24h)) AS move
        FROM market_ticks WHERE ts IS NOT NULL AND close_24h > 0
        WINDOW w AS (PARTITION BY symbol ORDER BY ts, close_24h)
    ) WHERE move IS NOT NULL GROUP BY symbol
"""
LATENCIES_SQL = """
    SELECT hour_start, list(t_ms - event_ms ORDER BY t_ms - event_ms) FROM (
        SELECT t_ms, date_trunc('hour', make_timestamptz(t_ms * 1000)) AS hour_start,
            TRY_CAST(unnest(payload).raw.e AS BIGINT) AS event_ms
        FROM tick_envelopes WHERE t_ms IS NOT NULL
    ) WHERE event_ms BETWEEN -62135596800000 AND 253402300799999 GROUP BY ROLLUP (hour_start)
"""
COVERAGE_SQL = """
    SELECT grain, period_start, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, ts))
    FROM (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain,
            unnest([date_trunc('hour', ts), date_trunc('day', ts), NULL]) AS period_start
        FROM market_ticks WHERE ts IS NOT NULL
    ) GROUP BY ALL
"""


@pytest.fixture
def folder():
    return capture_dir("sf0.1")


def assert_within_rank_error(approx_df, exact, quantiles, rank_error):
    values_by_key = dict(collect_rows(exact))
    rows = collect_rows(approx_df)
    assert {key: n for key, n, *_ in rows} == {
        key: len(values_by_key[key]) for key in values_by_key
    }
    for key, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            lower_bound = values_by_key[key][
                max(math.floor((quantile - rank_error) * n), 1) - 1
            ]
            upper_bound = values_by_key[key][
                min(math.ceil((quantile + rank_error) * n), n) - 1
            ]
            assert lower_bound - 1e-15 <= estimate <= upper_bound + 1e-15


def test_move_quantiles_are_within_rank_error(spark, folder):
    approx_df = returns.compute_move_quantiles(Capture(spark, folder).ticks())
    assert_within_rank_error(
        approx_df, run_sql(folder, MOVES_SQL), returns.MOVE_QUANTILES.values(), 0.005
    )


def test_latency_percentiles_are_within_rank_error(spark, folder):
    approx_df = feed_health.compute_latency_percentiles(
        Capture(spark, folder).envelopes().repartition(40)
    )
    quantiles = feed_health.LATENCY_QUANTILES.values()
    assert_within_rank_error(
        approx_df, run_sql(folder, LATENCIES_SQL), quantiles, 0.002
    )


def test_coverage_estimates_are_within_five_percent(spark, folder):
    exact = {row[:2]: row[2:] for row in collect_rows(run_sql(folder, COVERAGE_SQL))}
    estimated = collect_rows(
        feed_health.compute_coverage(Capture(spark, folder).ticks())
    )
    assert {row[:2]: row[2] for row in estimated} == {
        key: row[0] for key, row in exact.items()
    }
    for row in estimated:
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05, abs=2)


def test_duplicates_and_row_order_do_not_change_coverage_estimates(spark, folder):
    ticks_df = Capture(spark, folder).ticks()
    expected_df = feed_health.compute_coverage(ticks_df.coalesce(1))
    actual_df = feed_health.compute_coverage(
        ticks_df.unionByName(ticks_df).repartition(7, "close_24h")
    )
    assert_same_rows(actual_df.drop("n_ticks"), expected_df.drop("n_ticks"))
