"""Streaming price tables. Late ticks are never dropped; they update the rows they belong to."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklane.functions import times
from ticklane.operators import envelopes, frames, ticks
from ticklane.streaming.arrivals import Arrivals
from ticklane.streaming.merging import MergedTable
from ticklane.streaming.progress import Progress

_MINUTE_NUMERIC_COLUMNS = ("close_24h", "base_volume_24h")
_MINUTE_AGGREGATES = {
    "n_ticks": "count(*)",
    "n_prices": "count(close_24h)",
    "price_sum": "sum(close_24h)",
    "n_volumes": "count(base_volume_24h)",
    "volume_sum": "sum(base_volume_24h)",
}


def meter_frames(
    feed: DataFrame,
    table: str,
    progress: Progress,
    width: timedelta = frames.RATE_WINDOW,
) -> StreamingQuery:
    """Maintain a table of the frame count and arrival rate per window."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = frames.count_frames(batch_df, width)
        return counts_df.withColumn("hour", times.hour_label("window_start"))

    def merge_counts(df: DataFrame) -> DataFrame:
        n_frames = F.sum("n_frames")
        return df.groupBy("hour", "window_start").agg(
            n_frames.alias("n_frames"),
            (n_frames / width.total_seconds()).alias("frames_per_sec"),
        )

    return MergedTable(table, progress, aggregate_batch, merge_counts, "hour").follow(
        feed
    )


def build_minute_price_table(
    table: str, progress: Progress, named_only: bool = False
) -> MergedTable:
    """Build a table of price and volume averages and sums per receive-time minute and symbol.

    Input batches contain envelopes. Ticks whose ``t_ms`` is not a valid timestamp cannot be
    bucketed, so they are dropped and their count is logged.
    """

    def aggregate_batch(envelopes_df: DataFrame) -> DataFrame:
        ticks_df = ticks.unnest(
            envelopes_df.filter("t_ms IS NOT NULL"), *_MINUTE_NUMERIC_COLUMNS
        )
        ticks_df = ticks_df.filter("symbol IS NOT NULL") if named_only else ticks_df
        minute = times.bucket_of_millis("t_ms", times.MINUTE).alias("time_bucket")
        totals_df = ticks_df.groupBy(minute, "symbol").agg(
            *(
                F.expr(agg_expr).alias(name)
                for name, agg_expr in _MINUTE_AGGREGATES.items()
            )
        )
        return totals_df.withColumn("day", times.utc_date("time_bucket"))

    def merge_aggregates(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("day", "time_bucket", "symbol").agg(
            *(F.sum(name).alias(name) for name in _MINUTE_AGGREGATES)
        )
        return totals_df.selectExpr(
            "*",
            "try_divide(price_sum, n_prices) AS avg_price",
            "try_divide(volume_sum, n_volumes) AS avg_volume",
        )

    def drop_invalid_timestamps(totals_df: DataFrame) -> DataFrame:
        (n_invalid,) = (
            totals_df.filter("time_bucket IS NULL").agg(F.sum("n_ticks")).first()
        )
        ticks.report_invalid_timestamps(n_invalid, "ticks")
        return totals_df.filter("time_bucket IS NOT NULL")

    return MergedTable(
        table,
        progress,
        aggregate_batch,
        merge_aggregates,
        "day",
        screen=drop_invalid_timestamps,
    )


def minute_prices_from_topic(
    records: DataFrame, table: str, progress: Progress
) -> StreamingQuery:
    """Maintain minute prices from the topic. Null symbols form their own group, as on the dashboard."""
    envelopes_df = envelopes.from_records(records, *_MINUTE_NUMERIC_COLUMNS)
    return build_minute_price_table(table, progress).follow(envelopes_df)


def stream_minute_prices_from_lake(
    arrivals: Arrivals, table: str, progress: Progress
) -> StreamingQuery:
    """Maintain minute prices for non-null symbols from new lake files."""
    merged_table = build_minute_price_table(table, progress, named_only=True)

    def merge_batch(lines_df: DataFrame, batch_id: int) -> None:
        merged_table.merge(
            envelopes.decode_for_ticks(lines_df, "line_text", *_MINUTE_NUMERIC_COLUMNS),
            batch_id,
        )

    return arrivals.each_batch(progress, merge_batch)


def latest_quotes(records: DataFrame, table: str, progress: Progress) -> StreamingQuery:
    """Maintain one row per symbol with its latest price by event time and its tick count."""
    columns = ("event_ms", "close_24h")
    envelopes_df = envelopes.from_records(records, *columns).filter("t_ms IS NOT NULL")
    quotes_df = ticks.filter_valid(ticks.unnest(envelopes_df, *columns)).select(
        "symbol",
        ticks.event_time().alias("ts"),
        "t_ms",
        F.col("close_24h").alias("close_price"),
        F.lit(1).alias("n_ticks"),
    )

    def aggregate_quotes(df: DataFrame) -> DataFrame:
        latest_quote = F.max(F.struct("ts", "t_ms", "close_price")).alias("quote")
        per_symbol_df = df.groupBy("symbol").agg(
            latest_quote, F.sum("n_ticks").alias("n_ticks")
        )
        return per_symbol_df.select("symbol", "quote.*", "n_ticks")

    return MergedTable(table, progress, aggregate_quotes, aggregate_quotes).follow(
        ticks.filter_has_event_time(quotes_df)
    )
