"""Named queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklane import schemas
from ticklane.plans.staging import get_files_per_trigger, create_workspace, restore_lake
from ticklane.sources import tables
from ticklane.sources.capture import Capture
from ticklane.streaming import distinct_ticks, prices, signals
from ticklane.streaming.arrivals import Arrivals


def _run_until_caught_up(
    job: Callable[..., StreamingQuery],
    stream: DataFrame,
    schema: str,
    log_changes: bool = False,
) -> DataFrame:
    workspace = create_workspace(stream.sparkSession)
    options = {"changes": workspace.table("changes")} if log_changes else {}
    job(
        stream, workspace.table("live"), workspace.progress("live"), **options
    ).awaitTermination()
    return tables.read_or_empty(stream.sparkSession, workspace.table("live"), schema)


def stream_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute price and volume aggregates directly from the topic."""
    return _run_until_caught_up(
        prices.minute_prices_from_topic,
        Capture(spark, data_dir).record_stream(),
        "time_bucket TIMESTAMP, symbol STRING, n_ticks BIGINT, avg_price DOUBLE, avg_volume DOUBLE",
    )


def minute_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute prices from each batch of lake files, updating past minutes with late data."""
    workspace = create_workspace(spark)
    restore_lake(spark, data_dir, workspace)
    arrivals = Arrivals(spark, workspace.lake, get_files_per_trigger(spark, data_dir))
    table = workspace.table("live")
    prices.stream_minute_prices_from_lake(
        arrivals, table, workspace.progress("live")
    ).awaitTermination()
    return tables.read_or_empty(
        spark,
        table,
        "time_bucket TIMESTAMP, symbol STRING, n_ticks BIGINT, n_prices BIGINT, avg_price DOUBLE",
    )


def stream_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top movers ranking for the latest ten minutes."""
    return _run_until_caught_up(
        signals.top_movers,
        Capture(spark, data_dir).record_stream(),
        schemas.RANKING_SCHEMA,
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest price; a late tick never overwrites a newer one."""
    return _run_until_caught_up(
        prices.latest_quotes,
        Capture(spark, data_dir).record_stream(),
        "symbol STRING, ts TIMESTAMP, t_ms BIGINT, close_price DOUBLE, n_ticks BIGINT",
    )


def stream_ticks_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a typed tick table, deduplicating redelivered ticks."""
    records = Capture(spark, data_dir).record_stream()
    return _run_until_caught_up(
        distinct_ticks.keep_distinct, records, schemas.CORE_TICK_SCHEMA
    )


def stream_inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest feature row for scoring."""
    ticks = Capture(spark, data_dir).tick_stream()
    features = _run_until_caught_up(
        signals.current_features, ticks, schemas.FEATURE_ROW_SCHEMA, log_changes=True
    )
    return features.selectExpr("symbol", "* EXCEPT (symbol)")


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every price move of more than one percent within a sliding ten-minute window."""
    return _run_until_caught_up(
        signals.move_alerts,
        Capture(spark, data_dir).tick_stream(),
        "window_start TIMESTAMP, symbol STRING, first_price DOUBLE, last_price DOUBLE, "
        "pct_change DOUBLE, n_events BIGINT",
        log_changes=True,
    )


def stream_symbol_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, splitting on inactivity gaps longer than ten minutes."""
    return _run_until_caught_up(
        signals.symbol_sessions,
        Capture(spark, data_dir).tick_stream(),
        "symbol STRING, session_start TIMESTAMP, session_end TIMESTAMP, n_ticks BIGINT, "
        "low_price DOUBLE, high_price DOUBLE",
    )
