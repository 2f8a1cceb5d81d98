import random

import pytest

from tests import odd_market
from tests.support import (
    NOW_MS,
    assert_same_rows,
    payload_element,
    make_df,
    collect_rows,
)
from ticklane import schemas
from ticklane.operators import features, ticks
from ticklane.streaming.training import IncrementalTrainingTable


@pytest.fixture
def table(tmp_path):
    paths = str(tmp_path / "training"), str(tmp_path / "store")
    return IncrementalTrainingTable(*paths, n_buckets=64, segments_per_merge=2)


def make_quote(symbol: str, hour: float, close: float) -> tuple:
    return NOW_MS, [
        payload_element(symbol, close, NOW_MS + int(hour * 3_600_000), quantity="5")
    ]


def merge_and_compare(spark, table, batches, batch_ids) -> None:
    """Merge each batch and assert that the table matches a full rebuild of the batches so far."""
    for n_merged, batch_id in enumerate(batch_ids, start=1):
        table.merge(
            make_df(spark, batches[batch_id], schemas.ENVELOPE_SCHEMA), batch_id
        )
        merged_rows = [row for n in set(batch_ids[:n_merged]) for row in batches[n]]
        expected_df = features.build_training_set(
            ticks.flatten(make_df(spark, merged_rows, schemas.ENVELOPE_SCHEMA))
        )
        assert_same_rows(table.read(spark), expected_df)


def test_out_of_order_and_replayed_merges_match_full_rebuild(spark, table):
    rows = odd_market.envelopes(random.Random(9))
    merge_and_compare(
        spark, table, [rows[0::3], rows[1::3], [], rows[2::3]], [0, 1, 2, 3, 1]
    )


def test_late_tick_rewrites_only_affected_partitions(spark, table, tmp_path):
    quotes_a = [make_quote("A", hour, 100 + hour % 7) for hour in range(-30, 0)]
    quotes_b = [make_quote("B", hour, 50 + hour % 5) for hour in range(-30, 0, 2)]
    batches = [quotes_a + quotes_b, [make_quote("A", -17.5, 250)]]
    merge_and_compare(spark, table, batches, [0])
    files_before = set((tmp_path / "training").glob("*/*.parquet"))
    table.merge(make_df(spark, batches[1], schemas.ENVELOPE_SCHEMA), 1)
    expected_df = features.build_training_set(
        ticks.flatten(make_df(spark, sum(batches, []), schemas.ENVELOPE_SCHEMA))
    )
    assert_same_rows(table.read(spark), expected_df)
    # The merge rewrites the late tick's hour, the previous hour and the next nine.
    files_after = set((tmp_path / "training").glob("*/*.parquet"))
    assert len(files_before - files_after) == 11
    rewritten_df = spark.read.parquet(*map(str, files_after - files_before))
    assert collect_rows(rewritten_df.groupBy("symbol").count()) == [("A", 12)]


def test_late_tick_can_empty_a_partition(spark, table):
    batches = [
        [make_quote("A", -3, 1), make_quote("A", -2, 2), make_quote("A", 0, 3)],
        [make_quote("A", -1, 0)],
    ]
    merge_and_compare(spark, table, batches, [0, 1])
    assert table.read(spark).count() == 0
