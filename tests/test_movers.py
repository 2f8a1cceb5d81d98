import pytest

from tests.support import NOW, NOW_MS, payload_element, make_df, collect_rows
from ticklane import schemas
from ticklane.functions.times import DAY, MINUTE, TEN_MINUTES
from ticklane.jobs import derived_tables
from ticklane.operators import dashboard, movers, ticks

# Maps each symbol to (offset from NOW in milliseconds, close price) pairs.
MARKET = {
    "BTC": [(-600_001, 50), (-600_000, 100), (-300_000, 120), (0, 110)],
    "ETH": [(-500_000, 200), (-1_000, 190)],
    "SOL": [(-400_000, 10), (1_000, 12)],
    "BNB": [(-200_000, 300)],
    "XRP": [(-400_000, 2), (-100_000, 2)],
    "DOGE": [(-400_000, 4), (-100_000, 3)],
    "ADA": [(-400_000, 0), (-100_000, 1)],
}


@pytest.fixture
def envelopes(spark):
    rows = [
        (NOW_MS + offset_ms, [payload_element(symbol, close, NOW_MS + offset_ms)])
        for symbol, quotes in MARKET.items()
        for offset_ms, close in quotes
    ]
    return make_df(spark, rows, schemas.ENVELOPE_SCHEMA)


def test_rankings_do_not_filter_by_sign_and_break_ties_by_symbol(envelopes):
    ranking = movers.get_top_movers(envelopes, NOW).orderBy("rank").collect()
    up, down = (
        [row for row in ranking if row.direction == direction]
        for direction in ("up", "down")
    )
    assert [row.symbol for row in up] == ["SOL", "BTC", "BNB", "XRP", "ETH"]
    assert [row.symbol for row in down] == ["DOGE", "ETH", "BNB", "XRP", "BTC"]
    assert [row.pct_change for row in up] == pytest.approx([20, 10, 0, 0, -5])
    assert [row.n_events for row in up] == [2, 3, 1, 2, 2]


def test_null_change_ranks_last_in_both_directions(envelopes):
    last_rank_df = movers.get_top_movers(envelopes, NOW, k=7).filter("rank = 7")
    assert (
        collect_rows(last_rank_df.select("symbol", "pct_change")) == [("ADA", None)] * 2
    )


def test_receive_time_filters_apply_inclusive_and_exclusive_bounds(envelopes):
    start = NOW - TEN_MINUTES
    for df in (envelopes, ticks.with_receive_date(envelopes)):
        assert ticks.filter_received_after(df, start).count() == 13
        assert ticks.filter_received_since(df, start).count() == 14
        assert ticks.filter_received_between(df, start, NOW).count() == 13


def test_minute_prices_sort_oldest_first_and_latest_prices_newest_first(envelopes):
    minutes = [row[0] for row in collect_rows(dashboard.minute_prices(envelopes))]
    assert minutes == sorted(minutes)
    assert [row.symbol for row in dashboard.latest_prices(envelopes, 2).collect()] == [
        "SOL",
        "BTC",
    ]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_empty_window_produces_empty_table(envelopes, tmp_path, in_catalog):
    table = "rankings" if in_catalog else str(tmp_path / "rankings")
    assert derived_tables.replace_rankings(envelopes, table, NOW).count() == 10
    derived_tables.replace_rankings(envelopes, table, NOW + DAY)
    reader = envelopes.sparkSession.read
    stored_df = reader.table(table) if in_catalog else reader.parquet(table)
    assert (stored_df.count(), tuple(stored_df.columns)) == (0, movers.RANKING_COLUMNS)


def test_history_span_must_be_multiple_of_refresh_interval(envelopes):
    with pytest.raises(ValueError):
        movers.compute_ranking_history(envelopes, span=7 * MINUTE)
