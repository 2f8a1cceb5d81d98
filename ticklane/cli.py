"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticklane import plans, schemas, session
from ticklane.functions import times
from ticklane.functions.lake_paths import Layout
from ticklane.functions.times import FIVE_MINUTES, TEN_MINUTES
from ticklane.jobs import chains, derived_tables, lake_upkeep, loading
from ticklane.jobs.chains import Workspace
from ticklane.models import scoring, tuning
from ticklane.operators import (
    dashboard,
    lake_checks,
    lake_schema,
    movers,
    reconciliation,
    ticks,
)
from ticklane.operators.envelopes import sample
from ticklane.operators.lake_schema import MAX_FIELDS
from ticklane.sources import feed, tables
from ticklane.sources.lake import Lake
from ticklane.sources.topic import EARLIEST, StartingOffsets, open_topic
from ticklane.streaming import distinct_ticks, prices, signals, transport
from ticklane.streaming.arrivals import Arrivals
from ticklane.streaming.evolving import EvolvingTable
from ticklane.streaming.progress import Progress
from ticklane.streaming.scoring import LiveScorer
from ticklane.streaming.training import IncrementalTrainingTable

_SHORT_TRIGGER_INTERVAL = timedelta(seconds=5)


def ingest(spark, frames, topic, checkpoint, every=_SHORT_TRIGGER_INTERVAL):
    """Publish every raw frame to the topic as an envelope."""
    frames_df = feed.stream(spark, frames)
    transport.publish_frames(
        frames_df, topic, Progress(checkpoint, every)
    ).awaitTermination()


def meter(spark, frames, table, checkpoint, every=_SHORT_TRIGGER_INTERVAL):
    """Maintain a table of frames received per second."""
    frames_df = feed.stream(spark, frames)
    prices.meter_frames(
        frames_df, table, Progress(checkpoint, every)
    ).awaitTermination()


def land(
    spark,
    topic,
    lake,
    checkpoint,
    every=FIVE_MINUTES,
    offsets=EARLIEST,
    folder_width=Layout.width,
    zone=Layout.zone,
):
    """Append the topic's envelopes to the lake, quarantining malformed records."""
    records_df = topic.stream(spark, offsets)
    target = Lake(lake, Layout(folder_width, zone))
    transport.land_records(
        records_df, target, Progress(checkpoint, every)
    ).awaitTermination()


def replay(spark, topic, table, checkpoint, offsets=EARLIEST):
    """Decode the topic into a table of ticks with their source offsets."""
    transport.replay_topic(
        spark, topic, table, Progress(checkpoint), offsets
    ).awaitTermination()


def republish(spark, envelopes, topic):
    """Republish the envelope table to a topic."""
    transport.republish_envelopes(tables.read(spark, envelopes), topic)


def reload(
    spark, lake, envelopes, quarantine=None, detect_schema=False, max_fields=MAX_FIELDS
):
    """Overwrite the envelope table with a full load from the lake."""
    source = Lake(lake)
    loading.reload_table(
        spark, source, envelopes, quarantine, detect_schema, max_fields=max_fields
    )


def refresh(
    spark,
    lake,
    envelopes,
    checkpoint,
    every=FIVE_MINUTES,
    quarantine=None,
    detect_schema=False,
    changes=None,
    max_fields=MAX_FIELDS,
):
    """Append new lake files to the envelope table, with optional schema evolution."""
    source = Lake(lake)
    progress = Progress(checkpoint, every)
    if detect_schema:
        table = EvolvingTable(envelopes, progress, quarantine, changes, max_fields)
        streaming_query = table.follow(Arrivals(spark, source))
    else:
        streaming_query = transport.refresh_table(
            spark, source, envelopes, progress, quarantine=quarantine
        )
    streaming_query.awaitTermination()


def backfill(
    spark,
    frames,
    lake,
    envelopes=None,
    folder_width=Layout.width,
    zone=Layout.zone,
    plain=False,
):
    """Overwrite the lake partitions covered by archived frames and optionally reload the envelope table."""
    frames_df = feed.read(spark, frames)
    target = Lake(lake, Layout(folder_width, zone, plain))
    if envelopes:
        chains.backfill_and_reload(frames_df, target, envelopes)
    else:
        lake_upkeep.backfill(frames_df, target)


def repair(
    spark, topic, lake, envelopes, changes, folder_width=Layout.width, zone=Layout.zone
):
    """Repair the lake so each envelope's count matches the topic, then reload the envelope table."""
    target = Lake(lake, Layout(folder_width, zone))
    chains.repair_and_reload(topic.read(spark), target, envelopes, changes)


def compact(spark, lake, into, zone=Layout.zone, out=None):
    """Compact the lake into large files under a new root."""
    source, target = (Lake(root, Layout(zone=zone)) for root in (lake, into))
    _write_or_show(lake_upkeep.compact_lake(spark, source, target), out)


def audit(spark, lake, folder_width=Layout.width, zone=Layout.zone, out=None):
    """Report corrupt lines and envelopes in the wrong partition for each lake file."""
    lines_df = Lake(lake).lines(spark, stray_files=True)
    _write_or_show(lake_checks.file_audit(lines_df, Layout(folder_width, zone)), out)


def infer_schema(spark, lake, out=None):
    """List the fields and inferred types of the lake's envelopes."""
    _write_or_show(
        lake_schema.fields(Lake(lake).lines(spark)).drop("steps").orderBy("field_path"),
        out,
    )


def scan(spark, lake, start, end, zone=Layout.zone, out=None):
    """Compute mean prices for a time range directly from the lake."""
    source = Lake(lake, Layout(zone=zone))
    _write_or_show(
        lake_checks.folder_prices(
            source.lines_between(spark, start, end), source.layout
        ),
        out,
    )


def reconcile(spark, topic, envelopes, out=None):
    """Find envelopes that are in the topic but missing from the envelope table, and vice versa."""
    envelopes_df = tables.read(spark, envelopes, schemas.ENVELOPE_SCHEMA)
    _write_or_show(
        reconciliation.reconcile_topic_with_table(topic.read(spark), envelopes_df), out
    )


_PANELS = {
    "sample": sample,
    "recent-prices": dashboard.recent_prices,
    "latest-prices": dashboard.latest_prices,
    "recent-minute-prices": dashboard.recent_minute_prices,
    "filled-minute-prices": dashboard.filled_minute_prices,
    "minute-prices": dashboard.minute_prices,
    "symbol-snapshots": dashboard.symbol_snapshots,
    "symbol-minute-stats": dashboard.symbol_minute_stats,
}


def show(spark, panel, envelopes, now=None, symbol=None, out=None):
    """Run a dashboard panel's query against the envelope table."""
    panel_fn = _PANELS[panel]
    if "now" in inspect.signature(panel_fn).parameters:
        now = _resolve_now(now)
    options = _validate_options(panel, panel_fn, now=now, symbol=symbol)
    _write_or_show(panel_fn(tables.read(spark, envelopes), **options), out)


def sql(spark, statement, envelopes, out=None):
    """Run a Spark SQL statement over the views 'envelopes' and 'flat_ticks'."""
    envelopes_df = tables.replace_view(tables.read(spark, envelopes), "envelopes")
    derived_tables.replace_flat_view(envelopes_df)
    _write_or_show(spark.sql(statement), out)


def rank(spark, envelopes, table, now=None, span=TEN_MINUTES, top=movers.DEFAULT_TOP_K):
    """Overwrite the rankings table with the top gainers and losers."""
    envelopes_df = tables.read(spark, envelopes)
    _write_or_show(
        derived_tables.replace_rankings(
            envelopes_df, table, _resolve_now(now), span, top
        ),
        None,
    )


def features(spark, envelopes, training, inference, now=None, strict=False):
    """Rebuild the flat view, the training table and the inference table."""
    envelopes_df = tables.read(spark, envelopes)
    derived_tables.rebuild_feature_tables(
        envelopes_df, training, inference, _resolve_now(now), strict
    )


def publish_view(spark, envelopes, view=derived_tables.FLAT_VIEW):
    """Create a persistent flat view over a catalog table for other sessions to read."""
    derived_tables.publish_flat_view(spark, envelopes, view)


def inference(spark, table, view=derived_tables.FLAT_VIEW, envelopes=None, now=None):
    """Rebuild only the inference table, from the published view or from an envelope table."""
    if envelopes:
        ticks_df = ticks.flatten(tables.read(spark, envelopes))
    else:
        ticks_df = derived_tables.read_flat_view(spark, view)
    derived_tables.replace_inference_table(ticks_df, table, _resolve_now(now))


def merge_training(
    spark,
    envelopes,
    training,
    checkpoint,
    every=FIVE_MINUTES,
    buckets=IncrementalTrainingTable.n_buckets,
):
    """Incrementally update the training table from envelopes appended by 'refresh'."""
    table = IncrementalTrainingTable(training, f"{checkpoint}/store", n_buckets=buckets)
    envelopes_df = tables.stream(spark, envelopes, schemas.ENVELOPE_SCHEMA)
    table.follow(envelopes_df, Progress(checkpoint, every)).awaitTermination()


def score(spark, envelopes, model, table, now=None):
    """Train the direction classifier on older ticks and score the last two days."""
    ticks_df = derived_tables.materialize_feature_input(tables.read(spark, envelopes))
    scoring.train_and_score(ticks_df, _resolve_now(now), model, table)


def tune(spark, envelopes, model, table, out=None):
    """Tune the direction classifier, then save the best model and a table of its feature importances."""
    _write_or_show(
        tuning.search(ticks.flatten(tables.read(spark, envelopes)), model, table), out
    )


def _score_live(records: DataFrame, folder: str, progress: Progress):
    return LiveScorer(folder).follow(records, progress)


_RECORD_JOBS = {
    "minute-prices": prices.minute_prices_from_topic,
    "latest-quotes": prices.latest_quotes,
    "top-movers": signals.top_movers,
    "ticks": distinct_ticks.keep_distinct,
    "scores": _score_live,
}
_TICK_JOBS = {
    "alerts": signals.move_alerts,
    "sessions": signals.symbol_sessions,
    "features": signals.current_features,
}


def live(
    spark,
    job,
    topic,
    table,
    checkpoint,
    every=_SHORT_TRIGGER_INTERVAL,
    offsets=EARLIEST,
    changes=None,
):
    """Run a streaming job that updates a table directly from the topic."""
    start_job = (_RECORD_JOBS | _TICK_JOBS)[job]
    source_df = topic.stream(spark, offsets)
    if job in _TICK_JOBS:
        source_df = distinct_ticks.parse_valid_ticks(source_df)
    options = _validate_options(job, start_job, changes=changes)
    start_job(
        source_df, table, Progress(checkpoint, every), **options
    ).awaitTermination()


def cycle(spark, lake, envelopes, now=None, out=None):
    """Reload the envelope table from the lake and run the live dashboard queries against it."""
    _write_or_show(
        chains.lake_to_dashboard(spark, Lake(lake), envelopes, _resolve_now(now)), out
    )


def feed_to_rankings(spark, frames, workspace, topic=None, now=None):
    """Run the full pipeline from raw frames to the rankings table."""
    frames_df = feed.stream(spark, frames)
    _write_or_show(
        chains.feed_to_rankings(
            frames_df, Workspace(workspace), _resolve_now(now), topic
        ),
        None,
    )


def topic_to_training(spark, topic, workspace):
    """Run the full pipeline from the topic to the training table."""
    chains.topic_to_training_set(topic.stream(spark), Workspace(workspace))


def query(spark, name, capture, now=None, symbol=None, out=None):
    """Run a named query over a capture."""
    query_fn = plans.get_named_queries()[name]
    _write_or_show(
        query_fn(
            spark, capture, **_validate_options(name, query_fn, now=now, symbol=symbol)
        ),
        out,
    )


COMMANDS = (
    *(ingest, meter, land, replay, republish),
    *(reload, refresh, backfill, repair, compact, audit, infer_schema, scan, reconcile),
    *(
        show,
        sql,
        rank,
        features,
        publish_view,
        inference,
        merge_training,
        score,
        tune,
        live,
    ),
    *(cycle, feed_to_rankings, topic_to_training, query),
)


def _validate_options(name: str, func: Callable, **options) -> dict:
    """Return the options that are not None, exiting if ``func`` does not accept one of them."""
    provided = {option: value for option, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(func).parameters.keys():
        raise SystemExit(f"{name} does not take --{unsupported.pop()}")
    return provided


def _resolve_now(now: datetime | None) -> datetime:
    return now or datetime.now(UTC)


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        tables.replace(df, out)
    else:
        df.show(100, truncate=60)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return times.as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    unit = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}[match[2]]
    return timedelta(**{unit: int(match[1])})


def pace(text: str) -> timedelta | None:
    """Parse a trigger interval, returning None for ``once``."""
    return None if text == "once" else duration(text)


def position(text: str) -> StartingOffsets:
    """Parse starting offsets: ``earliest``, ``latest``, or per-partition values such as ``0:120,1:95``."""
    if text in (EARLIEST, "latest"):
        return text
    return dict(tuple(map(int, pair.split(":"))) for pair in text.split(","))


_OPTIONS = {
    "frames": {"help": "table of raw frames (value, received_at)"},
    "topic": {"type": open_topic, "help": "kafka://HOST:PORT/NAME, or a folder"},
    "lake": {"help": "root folder of the lake"},
    "into": {"help": "root folder of the compacted lake"},
    "envelopes": {"help": "the envelope table"},
    "training": {"help": "the training table"},
    "inference": {"help": "the inference table"},
    "table": {"help": "the table to write"},
    "quarantine": {"help": "table that receives corrupt lines"},
    "changes": {"help": "table in which the job logs what it changes"},
    "view": {"help": "catalog name of the flat view"},
    "plain": {"action": "store_true", "help": "name folders like 2024/12/31/23/05"},
    "buckets": {
        "type": int,
        "help": "groups of symbols into which each hour is divided",
    },
    "max_fields": {
        "type": int,
        "help": "fail rather than detect more fields than this",
    },
    "model": {"help": "path at which the model is saved"},
    "workspace": {
        "help": "folder for the topic, lake, tables and checkpoints of all stages"
    },
    "capture": {"help": "folder with the capture's tables"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "out": {
        "help": "table that receives the result; without it the first rows are shown"
    },
    "every": {
        "type": pace,
        "help": "time between batches, or 'once' to catch up and stop",
    },
    "offsets": {
        "type": position,
        "help": "where to begin: earliest, latest, or like 0:120,1:95",
    },
    "folder_width": {"type": duration, "help": "time that one lake folder spans"},
    "zone": {"help": "time zone in which lake folders are named"},
    "now": {"type": instant, "help": "the instant at which look-backs end"},
    "start": {"type": instant, "help": "start of the range, included"},
    "end": {"type": instant, "help": "end of the range, excluded"},
    "span": {"type": duration, "help": "how far to look back"},
    "top": {"type": int, "help": "length of each list"},
    "symbol": {"help": "the trading pair"},
    "strict": {"action": "store_true", "help": "fail on malformed numbers"},
    "detect_schema": {
        "action": "store_true",
        "help": "keep every field that the lake has",
    },
    "statement": {"help": "the statement's text"},
    "panel": {"choices": list(_PANELS), "metavar": "PANEL", "help": "%(choices)s"},
    "job": {"choices": [*_RECORD_JOBS, *_TICK_JOBS], "help": "what the table holds"},
    "name": {
        "choices": list(plans.get_named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticklane", description="Market ticker jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            spec = dict(_OPTIONS[parameter.name])
            if not required and parameter.default:
                spec["help"] += " (default: %(default)s)"
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, required=required, default=parameter.default, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticklane").setLevel(logging.INFO)
    options.pop("command")(
        session.configure(spark) if spark else session.get_session(), **options
    )
