"""Landing, loading and maintaining the lake. The corrupt lines here are made up for the tests."""

import base64
import json
import logging
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NOW,
    NOW_MS,
    append_parquet_file,
    assert_same_rows,
    time_at,
    payload_element,
    envelope_json,
    make_df,
    record,
    collect_rows,
    write_lines,
)
from ticklane import schemas
from ticklane.functions.lake_paths import Layout
from ticklane.jobs import chains, lake_upkeep, loading, repair
from ticklane.sources import lake as lake_module
from ticklane.sources.files import FileSystem
from ticklane.sources.lake import Lake
from ticklane.sources.topic import FolderTopic
from ticklane.streaming import transport
from ticklane.streaming.progress import Progress

KEYED_NOW = "raw/year=2025/month=01/day=01/hour=01/minute=00"
KEYED_EARLIER = "raw/year=2025/month=01/day=01/hour=00/minute=55"
PLAIN_NOW = "raw/2025/01/01/01/00"


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the lake"


@pytest.fixture
def lake(root) -> Lake:
    return Lake(str(root))


def read_lake_lines(
    root: Path, pattern: str = "raw/**/*.json"
) -> list[tuple[str, str]]:
    """Return sorted (directory, line) pairs read directly from disk, bypassing the lake reader."""
    return sorted(
        (str(path.parent.relative_to(root)), line)
        for path in root.glob(pattern)
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def test_ingestion_preserves_envelopes_and_quarantines_invalid_records(
    spark, tmp_path, root, lake
):
    nonstandard_json = f'{{"payload": [{{"raw": "<p>", "n": 1.50}}],\r\n"t_ms": {NOW_MS - 1}, "new": "é"}}'
    values = [
        nonstandard_json,
        '{"t_ms": "soon"}',
        f'{{"t_ms": {2**63 - 1}}}',
        b"\xff{",
        None,
        "[1]",
    ]
    append_parquet_file(
        tmp_path / "topic", map(record, range(6), values), schemas.TOPIC_RECORD_SCHEMA
    )
    records_df = FolderTopic(str(tmp_path / "topic")).stream(spark)
    transport.land_records(
        records_df, lake, Progress(str(tmp_path / "progress"))
    ).awaitTermination()

    assert read_lake_lines(root) == [
        (KEYED_EARLIER, nonstandard_json.replace("\r\n", "  ")),
        (KEYED_NOW, values[1]),
        (KEYED_NOW, values[2]),
    ]
    quarantined = [
        json.loads(line) for _, line in read_lake_lines(root, "quarantine/**/*.jsonl")
    ]
    actual = {
        x["msg_offset"]: x["msg_value"] and base64.b64decode(x["msg_value"])
        for x in quarantined
    }
    assert actual == {3: b"\xff{", 4: None, 5: b"[1]"}


def test_ingestion_resumes_after_partial_commit(
    spark, tmp_path, root, lake, monkeypatch
):
    messages = [envelope_json(NOW_MS - 300_000 * i) for i in range(4)]
    batch_df = make_df(
        spark, map(record, range(4), messages), schemas.TOPIC_RECORD_SCHEMA
    )
    checkpoint = Progress(str(tmp_path / "progress"))

    def move_one_and_fail(fs, moves):
        fs.move(*moves[0])
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "move_all", move_one_and_fail)
        transport.land_batch(batch_df, 0, lake, checkpoint)
    assert len(read_lake_lines(root)) == 1
    for batch_id in (0, 0, 1):
        transport.land_batch(batch_df, batch_id, lake, checkpoint)
    assert sorted(line for _, line in read_lake_lines(root)) == sorted(messages * 2)


def test_reload_overwrites_table_and_quarantines_corrupt_lines(
    spark, tmp_path, root, lake, caplog
):
    write_lines(
        root, f"{PLAIN_NOW}/a b+%.json", envelope_json(1), '{"t_ms": 2,', " ", "{}"
    )
    write_lines(root, f"{KEYED_NOW}/b.json", envelope_json(3, {"raw": "oops"}))
    write_lines(root, f"{KEYED_NOW}/c.json.tmp", envelope_json(4))
    write_lines(root, "raw/probe.txt", "hello")
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    with caplog.at_level(logging.INFO, "ticklane"):
        for _ in range(2):
            loaded_df = loading.reload_table(spark, lake, table, quarantine)
    expected = [(1, []), (None, None), (3, ["oops"])]
    assert_same_rows(loaded_df.select("t_ms", "payload.raw_text"), expected)
    assert collect_rows(spark.read.parquet(quarantine)) == [
        (f"{PLAIN_NOW}/a b+%.json", '{"t_ms": 2,')
    ]
    assert [m.split(":")[0] for m in caplog.messages] == [
        "load started",
        "load finished",
    ] * 2
    assert spark.read.parquet(table).dtypes == loaded_df.dtypes


def test_reload_with_schema_inference_preserves_all_fields(spark, tmp_path, root, lake):
    evolved_element = {
        "symbol": "A",
        "close": 1.5,
        "raw": {"e": 7, "E": True, "tags": ["x"], "none": {}},
    }
    write_lines(
        root, "raw/a.json", envelope_json(1, evolved_element, {"raw": "oops"}), "broken"
    )
    loaded_df = loading.reload_table(
        spark, lake, str(tmp_path / "table"), detect_schema=True
    )
    expected_raw = {"e": 7, "E_2": True, "tags": ["x"], "none": "{}"}
    assert [row.asDict(recursive=True)["payload"] for row in loaded_df.collect()] == [
        [
            {"symbol": "A", "close": 1.5, "raw": expected_raw, "raw_text": None},
            {"symbol": None, "close": None, "raw": None, "raw_text": "oops"},
        ]
    ]


def test_incremental_refresh_matches_full_reload(spark, tmp_path, root, lake):
    table = str(tmp_path / "refreshed")
    checkpoint = Progress(str(tmp_path / "progress"))
    line = envelope_json(NOW_MS, payload_element("A", 1, NOW_MS))
    write_lines(root, f"{KEYED_NOW}/a.json", line, line, "broken")
    transport.refresh_table(spark, lake, table, checkpoint).awaitTermination()
    write_lines(
        root, "raw/2020/01/01/00/00/late.json", envelope_json(5), envelope_json(None)
    )
    os.utime(root / "raw/2020/01/01/00/00/late.json", (1e9, 1e9))
    for _ in range(2):
        transport.refresh_table(spark, lake, table, checkpoint).awaitTermination()
    reloaded_df = loading.reload_table(spark, lake, str(tmp_path / "reloaded"))
    assert reloaded_df.count() == 4
    assert_same_rows(spark.read.parquet(table), reloaded_df)


def test_range_scan_prunes_files_outside_range(spark, root, lake):
    for partition_dir in (KEYED_EARLIER, KEYED_NOW, PLAIN_NOW, "raw/2025/01/01/01/05"):
        write_lines(root, f"{partition_dir}/a.json", "{}")
    lines_df = lake.lines_between(spark, time_at(-299), time_at(300))
    assert lake.files_between(spark, time_at(-299), time_at(300)).count() == 2
    assert {os.path.dirname(row.file_path) for row in lines_df.collect()} == {
        KEYED_NOW,
        PLAIN_NOW,
    }
    assert lake.lines_between(spark, time_at(301), time_at(9000)).count() == 0


def test_backfill_overwrites_only_affected_partitions(spark, root, lake):
    write_lines(root, f"{KEYED_EARLIER}/kept.json", "{}")
    write_lines(root, f"{KEYED_NOW}/replaced.json", "{}")
    for _ in range(2):
        lake_upkeep.backfill(
            make_df(spark, [("[]", NOW)] * 2, schemas.FRAME_SCHEMA), lake
        )
    backfilled = (KEYED_NOW, f'{{"t_ms":{NOW_MS},"payload":[]}}')
    assert read_lake_lines(root) == [(KEYED_EARLIER, "{}"), backfilled, backfilled]


def test_compaction_preserves_lines_byte_for_byte(spark, tmp_path, root, lake):
    lines = [' {"a": "é\\n"} ', "{}", "{}", 'cut "off', "\t", "carriage\rreturn\r"]
    write_lines(root, f"{PLAIN_NOW}/a.json", *lines[:2], "", "  ")
    write_lines(root, f"{KEYED_NOW}/b.json", *lines[2:])
    write_lines(root, f"{KEYED_NOW}/c.json.tmp", "{}")
    source_lines = read_lake_lines(root, "**/*.json*")
    for _ in range(2):
        report_df = lake_upkeep.compact_lake(
            spark, lake, Lake(str(tmp_path / "compact"))
        )
    assert read_lake_lines(tmp_path / "compact") == sorted(
        (KEYED_NOW, line) for line in lines
    )
    assert collect_rows(report_df) == [
        (KEYED_NOW[4:], 2, 1, 6, len("".join(lines).encode()))
    ]
    assert read_lake_lines(root, "**/*.json*") == source_lines


def test_compaction_splits_large_partition_into_multiple_files(spark, lake):
    lines = [(f"{PLAIN_NOW}/a.json", n, "x" * 100) for n in range(1, 1001)]
    report_df = lake_upkeep.compact(
        make_df(spark, lines, schemas.LAKE_LINE_SCHEMA), lake, file_bytes=20_000
    )
    (partition_stats,) = report_df.collect()
    assert (partition_stats.n_lines, partition_stats.n_bytes) == (1000, 100_000)
    assert partition_stats.n_files_out == 5


@pytest.mark.parametrize("target", ["", "/", "/raw/inside"])
def test_compaction_rejects_target_overlapping_source(spark, lake, target):
    with pytest.raises(ValueError, match="overlaps"):
        lake_upkeep.compact_lake(spark, lake, Lake(lake.root + target))


def test_block_reads_return_each_line_exactly_once(spark, root, lake, monkeypatch):
    monkeypatch.setattr(lake_module, "BLOCK_BYTES", 4)
    write_lines(root, "raw/empty.json")
    (root / "raw/a.json").write_bytes(
        "abc\n\né\na much longer line\n\nunended".encode()
    )
    expected = [
        (0, "abc"),
        (4, ""),
        (5, "é"),
        (8, "a much longer line"),
        (27, ""),
        (28, "unended"),
    ]
    assert_same_rows(lake.lines(spark).drop("file_path"), expected)


def test_refresh_resumes_and_quarantines_corrupt_lines(
    spark, tmp_path, root, lake, monkeypatch
):
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")

    def refresh():
        checkpoint = Progress(str(tmp_path / "progress"))
        transport.refresh_table(
            spark, lake, table, checkpoint, 9, quarantine
        ).awaitTermination()

    def move_one_and_fail(fs, moves):
        fs.move(*moves[0])
        raise ConnectionError

    write_lines(root, "raw/a.json", envelope_json(1), "broken", envelope_json(NOW_MS))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(FileSystem, "move_all", move_one_and_fail)
        refresh()
    write_lines(root, "raw/b.json", envelope_json(2))
    refresh()
    assert_same_rows(spark.read.parquet(table).select("t_ms"), [(1,), (2,), (NOW_MS,)])
    assert collect_rows(spark.read.parquet(quarantine)) == [("raw/a.json", "broken", 0)]


@pytest.mark.parametrize("plain", [True, False])
def test_backfill_avoids_duplicates_and_archives_superseded_files(
    spark, tmp_path, root, plain
):
    for path in (
        f"{PLAIN_NOW}/a.json",
        f"{KEYED_NOW}/b.json",
        f"{PLAIN_NOW}/c.json.tmp",
    ):
        write_lines(root, path, envelope_json(NOW_MS))
    frames_df = make_df(spark, [("[]", NOW)], schemas.FRAME_SCHEMA)
    lake = Lake(str(root), Layout(plain=plain))
    loaded_df = chains.backfill_and_reload(frames_df, lake, str(tmp_path / "table"))
    assert collect_rows(loaded_df.select("folder")) == [
        (PLAIN_NOW if plain else KEYED_NOW,)
    ]
    assert len(read_lake_lines(root, "superseded/**/*.jsonl")) == 2
    assert (root / PLAIN_NOW / "c.json.tmp").exists()


def test_resumed_repair_fixes_only_discrepancies(
    spark, tmp_path, root, lake, monkeypatch
):
    matched, duplicate, expired = (
        envelope_json(NOW_MS, {"symbol": symbol}) for symbol in "ABC"
    )
    missing = json.dumps({"t_ms": NOW_MS, "payload": [{"close": 1.5}], "unknown": 1})
    equivalent = json.dumps(
        {"payload": [{"raw": {"x": 1}, "symbol": "B"}], "t_ms": NOW_MS}
    )
    write_lines(root, f"{PLAIN_NOW}/a.json", matched, duplicate, expired, expired)
    write_lines(root, f"{PLAIN_NOW}/b.json", "broken", equivalent, " ")
    write_lines(root, f"{PLAIN_NOW}/c.json", duplicate)
    messages = [matched, duplicate, missing, missing]
    records_df = make_df(
        spark, map(record, range(4), messages), schemas.TOPIC_RECORD_SCHEMA
    )
    changelog_path = str(tmp_path / "changes")
    original_write = Lake.write

    def write_and_fail(*args):
        original_write(*args)
        raise ConnectionError

    def get_mtimes() -> dict:
        return {path.name: path.stat().st_mtime_ns for path in root.rglob("*.json")}

    original_mtimes = get_mtimes()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Lake, "write", write_and_fail)
        repair.repair_lake(records_df, lake, changelog_path)
    repair.repair_lake(records_df, lake, changelog_path)
    repaired_mtimes = get_mtimes()
    repair.repair_lake(records_df, lake, changelog_path)

    assert (
        get_mtimes() == repaired_mtimes
        and repaired_mtimes["a.json"] == original_mtimes["a.json"]
    )
    retained = [
        (PLAIN_NOW, line)
        for line in (matched, duplicate, expired, expired, "broken", " ")
    ]
    assert read_lake_lines(root) == sorted(retained + [(KEYED_NOW, missing)] * 2)
    changelog_df = spark.read.parquet(changelog_path).select("change", "line_text")
    assert_same_rows(
        changelog_df,
        [("added", missing)] * 2 + [("removed", equivalent), ("removed", duplicate)],
    )
