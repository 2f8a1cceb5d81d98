import json
import shlex
from datetime import timedelta

import pytest

from tests.support import (
    NOW_MS,
    append_parquet_file,
    assert_same_rows,
    time_at,
    capture_dir,
)
from ticklane import cli, schemas

NOW_ISO = "2025-01-01T01:00:00-05:00"


def make_feed(seconds: range) -> list[tuple]:
    def frame_json(second: int) -> str:
        common = {"E": NOW_MS + second * 1000, "q": "9"}
        prices = {"UP": 1000 + second, "DOWN": 1000 - second}
        return json.dumps([{"s": s, "c": str(c), **common} for s, c in prices.items()])

    return [(frame_json(second), time_at(second)) for second in seconds]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        shlex.split(command.replace("@", f"'{tmp_path}'/")), spark
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_parses_option_values():
    assert (cli.pace("once"), cli.pace("90s")) == (None, timedelta(seconds=90))
    assert cli.position("0:120,1:95") == {0: 120, 1: 95}
    assert cli.instant("2025-01-01 06:00") == cli.instant(NOW_ISO) == time_at(0)


def test_pipeline_stages_run_individually(run, read, tmp_path):
    append_parquet_file(
        tmp_path / "frames", make_feed(range(-20, 0)), schemas.FRAME_SCHEMA
    )
    run("ingest --frames @frames --topic @topic --checkpoint @1 --every once")
    run("land --topic @topic --lake @lake --checkpoint @2 --every once --zone UTC")
    assert (tmp_path / "lake/raw/year=2025/month=01/day=01/hour=05/minute=55").is_dir()
    run("refresh --lake @lake --envelopes @envelopes --checkpoint @3 --every once")
    run(f"rank --envelopes @envelopes --table @rankings --now {NOW_ISO} --top 1")
    top_movers = read("rankings").select("direction", "symbol")
    assert_same_rows(top_movers, [("up", "UP"), ("down", "DOWN")])
    run(
        f"features --envelopes @envelopes --training @train --inference @infer --now {NOW_ISO}"
    )
    assert (read("train").count(), read("infer").count()) == (36, 38)
    run(
        "merge-training --envelopes @envelopes --training @merged --checkpoint @4 --every once"
    )
    assert_same_rows(read("merged").drop("part"), read("train"))
    run(
        "live --job sessions --topic @topic --table @sessions --checkpoint @5 --every once"
    )
    assert_same_rows(
        read("sessions").select("symbol", "n_ticks"), [("UP", 20), ("DOWN", 20)]
    )
    run(
        f"show --panel recent-prices --envelopes @envelopes --now {NOW_ISO} --out @recent"
    )
    run("sql --statement 'SELECT * FROM flat_ticks' --envelopes @envelopes --out @flat")
    assert read("recent").count() == read("flat").count() == 40
    run("reconcile --topic @topic --envelopes @envelopes --out @matched")
    assert read("matched").drop("window_start").collect() == [(20, 20, 0, 0)]
    run("audit --lake @lake --zone UTC --out @audit")
    assert read("audit").selectExpr("sum(n_envelopes)", "sum(n_misplaced)").first() == (
        20,
        0,
    )


def test_batch_commands(run, read, tmp_path):
    append_parquet_file(
        tmp_path / "frames", make_feed(range(-10, 10)), schemas.FRAME_SCHEMA
    )
    run("backfill --frames @frames --lake @lake")
    run("compact --lake @lake --into @compact --out @report")
    run(f"scan --lake @compact --start {NOW_ISO} --end 2025-01-02 --out @prices")
    avg_prices = read("prices").select("symbol", "avg_price")
    assert_same_rows(avg_prices, [("UP", 1004.5), ("DOWN", 995.5)])
    run("infer-schema --lake @compact --out @fields")
    assert ("payload[].raw.quantity", "string") in read("fields").collect()
    run("reload --lake @compact --envelopes @envelopes")
    run("republish --envelopes @envelopes --topic @topic")
    run("replay --topic @topic --table @replayed --checkpoint @1")
    assert read("replayed").count() == 40
    run(
        "score --envelopes @envelopes --model @model.json --table @scores --now 2025-01-03T06:00"
    )
    predictions = read("scores").select("symbol", "predicted")
    assert_same_rows(predictions, [("UP", "SUBE"), ("DOWN", "BAJA")] * 9)


def test_feed_to_rankings_ingests_incrementally(run, read, tmp_path):
    def run_and_get_event_counts() -> set[int]:
        run(f"feed-to-rankings --frames @frames --workspace @work --now {NOW_ISO}")
        return {row.n_events for row in read("work/tables/rankings").collect()}

    append_parquet_file(
        tmp_path / "frames", make_feed(range(-20, -10)), schemas.FRAME_SCHEMA
    )
    assert run_and_get_event_counts() == run_and_get_event_counts() == {10}
    append_parquet_file(
        tmp_path / "frames", make_feed(range(-10, 0)), schemas.FRAME_SCHEMA
    )
    assert run_and_get_event_counts() == {20}


def test_published_view_is_visible_to_other_sessions_across_reloads(
    spark, run, read, tmp_path
):
    for batch_index, seconds in enumerate([range(-10, 0), range(0, 5)]):
        append_parquet_file(
            tmp_path / "frames", make_feed(seconds), schemas.FRAME_SCHEMA
        )
        run("backfill --frames @frames --lake @lake --plain --envelopes served")
        if batch_index == 0:
            run("publish-view --envelopes served --view served_ticks")
        run(f"inference --view served_ticks --table @infer --now {NOW_ISO}")
        n_ticks = spark.newSession().table("served_ticks").count()
        assert (n_ticks, read("infer").count()) == [(20, 18), (30, 28)][batch_index]


def test_named_query_writes_output(run, read):
    run(f"query --name latest_prices --capture {capture_dir('sf0.001')} --out @prices")
    assert read("prices").count() == 50
    with pytest.raises(SystemExit, match="does not take --symbol"):
        run(f"query --name latest_prices --capture {capture_dir('sf0.001')} --symbol A")
