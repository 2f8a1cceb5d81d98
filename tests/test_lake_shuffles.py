"""What the lake's jobs shuffle, and the files they leave. All lines are made up for the tests."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    NOW_MS,
    assert_same_rows,
    time_at,
    payload_element,
    envelope_json,
    make_df,
    physical_plan,
    shuffled_columns,
    write_lines,
)
from ticklane import schemas, session
from ticklane.jobs import lake_upkeep, loading
from ticklane.sources import tables
from ticklane.sources.lake import Lake
from ticklane.streaming import transport
from ticklane.streaming.progress import Progress

PERIOD_MS = 300_000
TASK_BYTES = 16_000


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "lake"


@pytest.fixture(params=["reload", "refresh"])
def load(request, spark, tmp_path, root):
    """Provide a function that loads the lake in tasks of ``TASK_BYTES`` and returns the table."""
    load_spark = session.configure(spark.newSession())
    load_spark.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES)
    )
    lake = Lake(str(root))
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "corrupt")
    checkpoint = Progress(str(tmp_path / "progress"))

    def run_load():
        if request.param == "reload":
            loading.reload_table(load_spark, lake, table, quarantine)
        else:
            query = transport.refresh_table(
                load_spark, lake, table, checkpoint, quarantine=quarantine
            )
            query.awaitTermination()
        return spark.read.parquet(table)

    return run_load


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the envelope DataFrames passed to ``tables.replace`` for plan inspection."""
    captured_dfs = []
    original_replace = tables.replace

    def spy_replace(df, *args):
        if "payload" in df.columns:
            captured_dfs.append(df)
        return original_replace(df, *args)

    monkeypatch.setattr(tables, "replace", spy_replace)
    return captured_dfs


def folder(period: int, plain: bool = True) -> str:
    """Return the partition path for a five-minute period (0-11), counted from ``NOW``."""
    hour_prefix = (
        "2025/01/01/01/" if plain else "year=2025/month=01/day=01/hour=01/minute="
    )
    return f"raw/{hour_prefix}{5 * period:02d}"


def make_line(period: int, offset_ms: int = 0) -> str:
    return envelope_json(
        NOW_MS + period * PERIOD_MS + offset_ms, payload_element("A", 1, NOW_MS)
    )


def times_per_file(table_path: Path) -> list[list[int]]:
    files = table_path.glob("receive_date=*/*.parquet")
    return sorted(pq.read_table(path)["t_ms"].to_pylist() for path in files)


def test_load_shuffles_file_paths_but_not_envelopes(root, load, written):
    write_lines(root, f"{folder(0)}/a.json", make_line(0))
    write_lines(root, f"{folder(1, plain=False)}/b.json", make_line(1), "broken")
    assert load().count() == 2
    shuffled = shuffled_columns(written[0])
    assert "file_path" in shuffled and not shuffled & {"payload", "line_text"}


def test_small_adjacent_partitions_are_coalesced(tmp_path, root, load):
    for period in range(12):
        for n in range(3):
            lines = [make_line(period, offset_ms) for offset_ms in range(30 + n, 0, -3)]
            write_lines(root, f"{folder(period, plain=n > 0)}/{n}.json", *lines)
    load()
    file_times = times_per_file(tmp_path / "table")
    assert 1 < len(file_times) < 6 and all(
        times == sorted(times) for times in file_times
    )
    assert all(a[-1] // PERIOD_MS <= b[0] // PERIOD_MS for a, b in pairwise(file_times))


@pytest.mark.parametrize("n_files", [1, 1000])
def test_large_partition_is_split_across_tasks_by_size(tmp_path, root, load, n_files):
    lines = [make_line(0, offset_ms) for offset_ms in range(1000)]
    for n in range(n_files):
        write_lines(root, f"{folder(0)}/{n}.json", *lines[n::n_files])
    assert_same_rows(load().select("t_ms"), zip(range(NOW_MS, NOW_MS + 1000)))
    assert (
        max(map(len, times_per_file(tmp_path / "table"))) * len(lines[0])
        < 2 * TASK_BYTES
    )


def test_unpartitioned_envelopes_are_read_once_and_coalesced(
    tmp_path, root, load, written
):
    write_lines(root, f"{folder(0)}/a.json", make_line(0))
    for n in range(20):
        write_lines(root, f"imports/{n}.json", make_line(1, n))
    load()
    assert [len(times) for times in times_per_file(tmp_path / "table")] == [1, 20]
    # One reader for time-partitioned files and one for unpartitioned files.
    assert physical_plan(written[0]).count("MapInArrow") == 2


def test_edge_case_lines_load_identically_from_any_directory(
    spark, tmp_path, root, load
):
    long_text = "x" * 3 * TASK_BYTES
    lines = [
        make_line(0),
        make_line(0),
        "",
        "  ",
        "broken",
        "{}",
        envelope_json(None, None),
    ]
    lines += [
        envelope_json(5),
        envelope_json(2**63 - 1),
        envelope_json(7, {"raw": long_text}),
    ]
    directories = [folder(0), folder(3, plain=False), "raw/2025/13/01/01/00", "imports"]
    for directory in directories:
        write_lines(root, f"{directory}/a.json", *lines)
        write_lines(root, f"{directory}/a.json.tmp", *lines)
    write_lines(root, f"{folder(1)}/empty.json")

    loaded_df = load()
    assert loaded_df.columns == ["t_ms", "payload", "receive_date"]
    expected = [(NOW_MS, ["A"], [None])] * 2 + [
        (None, None, None),
        (None, [None], [None]),
    ]
    expected += [(5, [], []), (2**63 - 1, [], []), (7, [None], [long_text])]
    assert_same_rows(
        loaded_df.select("t_ms", "payload.symbol", "payload.raw_text"), expected * 4
    )
    corrupt_df = spark.read.parquet(str(tmp_path / "corrupt")).select(
        "file_path", "line_text"
    )
    assert_same_rows(
        corrupt_df, [(f"{directory}/a.json", "broken") for directory in directories]
    )


def test_empty_lake_reloads_as_empty_table(spark, tmp_path, root):
    lake = Lake(str(root))
    table = str(tmp_path / "table")
    lake.create(spark)
    assert loading.reload_table(spark, lake, table).count() == 0
    write_lines(root, f"{folder(0)}/empty.json")
    assert loading.reload_table(spark, lake, table).count() == 0


def test_backfill_shuffles_frames_instead_of_larger_envelopes(spark, root, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        Lake, "_write_dealt", lambda _, lines, order, in_use: captured_dfs.append(lines)
    )
    frames_df = make_df(
        spark, [("[]", NOW), ("[]", time_at(300))], schemas.FRAME_SCHEMA
    )
    lake_upkeep.backfill(frames_df, Lake(str(root)))
    shuffled = shuffled_columns(captured_dfs[0])
    assert "value" in shuffled and not shuffled & {"payload", "line_text"}


def test_backfill_preserves_malformed_and_duplicate_frames_when_splitting_partition(
    spark, root
):
    def make_fallback_payload(text):
        return [{"symbol": None, "close": None, "raw": None, "raw_text": text}]

    tick = {"symbol": "A", "close": "1.50", "raw": {"open": "2"}, "raw_text": None}
    payloads = {
        '[{"s": "A", "c": 1.50, "o": "2"}]': [tick],
        "[]": [],
        "{}": [],
        '""': [],
    }
    payloads |= {
        text: make_fallback_payload(text) for text in (None, "", '[{"s":\n"cut')
    }
    inputs = [(text, period) for text in payloads for period in (1, 0)] * 2
    frames_df = make_df(
        spark,
        [(text, time_at(300 * period)) for text, period in inputs],
        schemas.FRAME_SCHEMA,
    )
    for _ in range(2):
        lake_upkeep.backfill(frames_df, Lake(str(root)), file_bytes=200)

    files = list(root.rglob("*.json*"))
    actual = [
        (str(path.parent.relative_to(root)), *json.loads(text).values())
        for path in files
        for text in path.read_text().splitlines()
    ]
    expected = [
        (folder(n, plain=False), NOW_MS + n * PERIOD_MS, payloads[x]) for x, n in inputs
    ]
    assert_same_rows(actual, expected)
    assert len(files) > 2
