import random
from itertools import groupby

import pytest

from tests import odd_market
from tests.support import assert_same_rows, make_df, collect_rows, tick
from ticklane import schemas
from ticklane.operators import trends
from ticklane.operators.series import SLICE_ROWS_SETTING


def reference_averages(history: list[tuple]) -> list[tuple]:
    prices = sorted((symbol, ts, close) for ts, symbol, close, *_ in history if ts)
    result = []
    for _, rows in groupby(prices, key=lambda row: row[0]):
        for seq, (symbol, ts, close) in enumerate(rows, start=1):
            short_ema, long_ema = result[-1][-2:] if seq > 1 else (close, close)
            short_ema = (close + short_ema) / 2
            long_ema = (2 * close + 9 * long_ema) / 11
            result.append((symbol, seq, ts, close, short_ema, long_ema))
    return result


@pytest.mark.parametrize("slice_rows", [3, 1_000_000])
def test_emas_match_reference_recurrence(slicing_spark, slice_rows):
    slicing_spark.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    history = odd_market.ticks(random.Random(4)) + [tick("AAA", -7, 42)] * 30
    df = make_df(slicing_spark, history, schemas.FLAT_TICK_SCHEMA)
    slicing_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(trends.compute_emas(df), reference_averages(history))


def test_detects_crossovers_across_slices_with_equal_emas(slicing_spark):
    closes = [1, 2, 3, 4, 5] + [5] * 120 + [4] * 120 + [3] * 120 + [6]
    df = make_df(
        slicing_spark,
        [tick("A", *pair) for pair in enumerate(closes)],
        schemas.FLAT_TICK_SCHEMA,
    )
    crossovers_df = trends.find_crossovers(df).select("seq", "direction")
    assert sorted(collect_rows(crossovers_df)) == [(126, "down"), (366, "up")]
