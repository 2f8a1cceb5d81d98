"""Compare streaming jobs with their reference SQL across micro-batches, out-of-order input and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_market
from tests.support import (
    NOW_MS,
    TABLES,
    append_parquet_file,
    assert_same_rows,
    payload_element,
    envelope_json,
    make_df,
    record,
    collect_rows,
    run_sql,
    tick,
)
from ticklane import plans, schemas
from ticklane.sources import tables
from ticklane.sources.files import FileSystem
from ticklane.streaming import distinct_ticks, prices, signals
from ticklane.streaming.merging import MergedTable
from ticklane.streaming.progress import Progress


def minute_prices_from_lines(lines, table, progress):
    """Run the lake minute-price job with its file source stubbed by a stream of lines."""
    arrivals = SimpleNamespace(
        each_batch=lambda progress, batch_fn: progress.each_batch(lines, batch_fn)
    )
    return prices.stream_minute_prices_from_lake(arrivals, table, progress)


JOBS = {
    "ingest_rate": (prices.meter_frames, "feed_frames"),
    "minute_prices_upsert": (minute_prices_from_lines, "lake_lines"),
    "stream_minute_prices": (prices.minute_prices_from_topic, "topic_records"),
    "stream_latest_quotes": (prices.latest_quotes, "topic_records"),
    "stream_top_movers": (signals.top_movers, "topic_records"),
    "stream_ticks_once": (distinct_ticks.keep_distinct, "topic_records"),
    "stream_inference_features": (signals.current_features, "market_ticks"),
    "stream_move_alerts": (signals.move_alerts, "market_ticks"),
    "stream_symbol_sessions": (signals.symbol_sessions, "market_ticks"),
}
MIDNIGHT = -6 * 3600


class StreamHarness:
    """Feed batches to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder, job, schema):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.schema = schema

    def deliver(self, rows):
        append_parquet_file(self.folder / "input", rows, self.schema)
        stream_df = tables.stream(self.spark, str(self.folder / "input"), self.schema)
        table = str(self.folder / "table")
        self.job(
            stream_df, table, Progress(str(self.folder / "progress"))
        ).awaitTermination()
        return self.spark.read.parquet(table)


@pytest.fixture(scope="module")
def odd_capture(spark, tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def final_tables(spark, odd_capture, tmp_path_factory):
    def run_job(name, folder):
        job, source = JOBS[name]
        rows = collect_rows(pq.read_table(f"{odd_capture}/{source}.parquet"))
        if source == "lake_lines":
            rows = [row for row in rows if row[0].endswith(".json")]
        random.Random(name).shuffle(rows)
        harness = StreamHarness(spark, folder, job, TABLES[source])
        for batch in (rows[0::3], [], rows[1::3]):
            harness.deliver(batch)
        return harness.deliver(rows[2::3])

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_batches_and_restarts_do_not_change_the_result(name, odd_capture, final_tables):
    expected = run_sql(odd_capture, plans.get_sql_statements()[name])
    assert_same_rows(
        final_tables[name].result().select(expected.column_names), expected
    )


def test_late_ticks_revise_and_withdraw_alerts(spark, tmp_path):
    job = partial(signals.move_alerts, changes=str(tmp_path / "changes"))
    harness = StreamHarness(spark, tmp_path, job, schemas.FLAT_TICK_SCHEMA)
    assert harness.deliver([tick("A", 10, 100), tick("A", 20, 105)]).count() == 2
    assert harness.deliver([tick("A", 15, 1), tick("B", 15, 1)]).count() == 2
    assert harness.deliver([tick("A", 7, 90)]).count() == 2
    assert harness.deliver([tick("A", 5, 105)]).count() == 0
    changelog_df = spark.read.parquet(str(tmp_path / "changes")).select(
        "batch", "event"
    )
    assert_same_rows(
        changelog_df, [(0, "raised"), (2, "revised"), (3, "withdrawn")] * 2
    )


def test_late_tick_merges_sessions_across_midnight(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, signals.symbol_sessions, schemas.FLAT_TICK_SCHEMA
    )
    assert (
        harness.deliver(
            [tick("A", MIDNIGHT - 700, 1), tick("A", MIDNIGHT + 500, 3)]
        ).count()
        == 2
    )
    merged_df = harness.deliver(
        [tick("A", MIDNIGHT - 100, 2), tick("B", MIDNIGHT - 600, 7)]
    )
    assert merged_df.count() == 2
    extended_df = harness.deliver([tick("B", MIDNIGHT, 8)])
    actual_df = extended_df.select("symbol", "n_ticks", "low_price", "high_price")
    assert_same_rows(actual_df, [("A", 3, 1.0, 3.0), ("B", 2, 7.0, 8.0)])


def test_only_changed_feature_rows_are_published(spark, tmp_path):
    job = partial(signals.current_features, changes=str(tmp_path / "changes"))
    harness = StreamHarness(spark, tmp_path, job, schemas.FLAT_TICK_SCHEMA)
    harness.deliver(
        [tick(symbol, second, 10) for symbol in "ABC" for second in range(12)]
    )
    features_df = harness.deliver(
        [tick("A", 10.5, 40), tick("B", -99, 40), tick("D", 0, 1)]
    )
    expected = [("A", 20.0), ("D", 1.0), ("B", 10.0), ("C", 10.0)]
    assert_same_rows(features_df.select("symbol", "sma_3"), expected)
    published_df = spark.read.parquet(str(tmp_path / "changes")).filter("batch = 1")
    assert_same_rows(published_df.select("symbol", "sma_3"), expected[:2])


def test_empty_envelope_advances_ranking_window(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, signals.top_movers, schemas.TOPIC_RECORD_SCHEMA
    )
    assert (
        harness.deliver(
            [record(0, envelope_json(NOW_MS, payload_element("A", 1)))]
        ).count()
        == 2
    )
    assert harness.deliver([record(1, envelope_json(NOW_MS + 600_000))]).count() == 2
    assert harness.deliver([record(2, envelope_json(NOW_MS + 600_001))]).count() == 0


def test_append_new_ticks_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "ticks")
    batches = [[tick("A", 0, 1, None)], [tick("A", 0, 1, None), tick("A", 0, 1, 0.0)]]
    for batch_id in (0, 0, 1, 1):
        batch_df = make_df(spark, batches[batch_id], schemas.CORE_TICK_SCHEMA)
        distinct_ticks.append_new_ticks(batch_df, batch_id, table)
    stored_df = spark.read.parquet(table).select("quote_volume_24h", "batch")
    assert_same_rows(stored_df, [(None, 0), (0.0, 1)])


def test_duplicate_candidates_are_pruned_by_batch_timestamps(spark, tmp_path):
    table = str(tmp_path / "ticks")
    history = [tick("A", -second, 1) for second in range(1, 7200)]
    hours = distinct_ticks.append_new_ticks(
        make_df(spark, history, schemas.CORE_TICK_SCHEMA), 0, table
    )
    batch_df = make_df(
        spark,
        [tick("A", second, 2) for second in (-7000, -5, -1)],
        schemas.CORE_TICK_SCHEMA,
    )
    assert distinct_ticks.read_candidate_duplicates(batch_df, hours, table).count() == 6


def test_completed_hour_partition_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distinct_ticks, "FOLDERS_PER_HOUR", 1)
    harness = StreamHarness(
        spark, tmp_path, distinct_ticks.keep_distinct, schemas.TOPIC_RECORD_SCHEMA
    )
    for ms in (-2, -1, 0, -2):
        stored_df = harness.deliver(
            [record(0, envelope_json(NOW_MS, payload_element("A", 1, NOW_MS + ms)))]
        )
    expected = [(2025010105, 2), (2025010105, 2), (2025010106, 2)]
    assert_same_rows(stored_df.select("hour", "batch"), expected)


def test_ranking_state_is_bounded_by_window_and_rewrites_only_minute_aggregates(
    spark, tmp_path
):
    def make_quote_records(seconds: range) -> list[tuple]:
        messages = (
            envelope_json(NOW_MS + s * 1000, payload_element("A", 5000 + s))
            for s in seconds
        )
        return [record(0, message) for message in messages]

    harness = StreamHarness(
        spark, tmp_path, signals.top_movers, schemas.TOPIC_RECORD_SCHEMA
    )
    harness.deliver(make_quote_records(range(-3600, 0)))
    ranking_df = harness.deliver(make_quote_records(range(0, 30)))
    assert_same_rows(
        ranking_df.select("n_events", "pct_change"), [(601, 60_000 / 4429)] * 2
    )
    state_dir = tmp_path / "progress/window"
    row_counts = [
        pq.read_table(state_dir / name).num_rows
        for name in ("ticks/slot=0", "ticks/slot=1")
    ]
    assert (row_counts, pq.read_table(state_dir / "spans/1").num_rows) == (
        [601, 30],
        10,
    )


def totals_table(tmp_path, checkpoint="progress", partition_by="day") -> MergedTable:
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    progress = Progress(str(tmp_path / checkpoint))
    return MergedTable(
        str(tmp_path / "totals"), progress, sum_by_day, sum_by_day, partition_by
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_interrupted_merge_recovers_without_loss_or_duplicates(
    spark, tmp_path, partition_by
):
    table = totals_table(tmp_path, partition_by=partition_by)
    schema = "day STRING, n BIGINT"
    batches = [
        make_df(spark, rows, schema)
        for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)])
    ]
    table.merge(batches[0], 0)

    def corrupt_table_and_fail(*_):
        target_path = f"{table.path}/day=b" if partition_by else table.path
        tables.replace(make_df(spark, [], "n BIGINT"), target_path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        replace(table, on_change=corrupt_table_and_fail).merge(batches[1], 1)
    for batch_id in (1, 1, 0):
        table.merge(batches[batch_id], batch_id)
    stored_df = tables.read_or_empty(spark, table.path, schema)
    assert_same_rows(stored_df, [("a", 1), ("b", 3), ("c", 2)])


def test_truncated_commit_marker_does_not_double_count_batch(spark, tmp_path):
    table = totals_table(tmp_path)
    batch_df = make_df(spark, [("a", 1)], "day STRING, n BIGINT")
    for batch_id in (0, 0, 1, 1):
        table.merge(batch_df, batch_id)
        marker_path = f"{table.progress.checkpoint}/merged.json"
        FileSystem(spark, marker_path).write_text(marker_path, '{"batch_')
    assert_same_rows(spark.read.parquet(table.path).select("n"), [(2,)])


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = totals_table(tmp_path)
    schema = "day STRING, n BIGINT"
    table.merge(make_df(spark, [("a", 1), ("b", 1)], schema), 0)
    files_before = sorted((tmp_path / "totals/day=a").iterdir())
    table.merge(make_df(spark, [("b", 1)], schema), 1)
    assert sorted((tmp_path / "totals/day=a").iterdir()) == files_before


def test_merge_with_new_checkpoint_rejects_existing_table(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1)], "day STRING, n BIGINT")
    totals_table(tmp_path).merge(batch_df, 0)
    with pytest.raises(FileExistsError):
        totals_table(tmp_path, checkpoint="another").merge(batch_df, 0)
