"""Dashboard panel queries over the envelope table, based on receive time."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.times import HALF_HOUR, MINUTE, TEN_MINUTES
from ticklane.operators import ticks

DEFAULT_SYMBOL = "BTCUSDT"


def _get_latest_ticks(df: DataFrame, n: int, aliases: dict[str, str]) -> DataFrame:
    """Return the latest ``n`` ticks.

    Ticks in the same envelope share a timestamp, so the symbol and value columns break ties.
    """
    ts = times.from_millis("t_ms").alias("ts")
    projected_df = df.select(ts, "symbol", *aliases).withColumnsRenamed(aliases)
    return projected_df.orderBy(F.desc("ts"), "symbol", *aliases.values()).limit(n)


def _prune_to_latest_envelopes(
    envelopes: DataFrame, has_tick: Column, n: int
) -> DataFrame:
    """Filter envelopes to a time range that contains the latest ``n`` ticks.

    Finding the cutoff scans only timestamps and symbols, so older prices are never read. If the
    table has a receive date column, the last two days are searched first.
    """
    candidate_dfs = [ticks.filter_valid_receive_time(envelopes)]
    if ticks.RECEIVE_DATE in envelopes.columns:
        day = F.unix_date(F.col(ticks.RECEIVE_DATE).cast("date"))
        (last_day,) = envelopes.agg(F.max(day)).first()
        candidate_dfs.insert(0, candidate_dfs[0].filter(day + 1 >= last_day))
    for candidate_df in candidate_dfs:
        latest = (
            candidate_df.filter(has_tick).select("t_ms").orderBy(F.desc("t_ms")).take(n)
        )
        if latest and len(latest) == n:
            return ticks.filter_received_since(
                envelopes, times.datetime_from_millis(latest[-1].t_ms)
            )
    return envelopes


def _get_latest_prices(envelopes: DataFrame, n: int) -> DataFrame:
    return _get_latest_ticks(
        ticks.unnest(envelopes, "close_24h"), n, {"close_24h": "close_price"}
    )


def _average_by_minute(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    minute = times.bucket_of_millis("t_ms", MINUTE).alias("time_bucket")
    avg_exprs = [F.avg(source).alias(alias) for source, alias in aliases.items()]
    return df.groupBy(minute, "symbol").agg(*avg_exprs)


def _sort_by_time_bucket(df: DataFrame) -> DataFrame:
    return df.orderBy("time_bucket", "symbol")


def latest_prices(envelopes: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest ``n`` ticks across all symbols, regardless of age."""
    return _get_latest_prices(
        _prune_to_latest_envelopes(envelopes, F.array_size("payload.symbol") > 0, n), n
    )


def recent_prices(
    envelopes: DataFrame, now: datetime, span: timedelta = TEN_MINUTES, n: int = 50
) -> DataFrame:
    """Return the latest ``n`` ticks received strictly after ``now - span``."""
    return _get_latest_prices(ticks.filter_received_after(envelopes, now - span), n)


def minute_prices(envelopes: DataFrame) -> DataFrame:
    """Return the average price per minute and symbol, oldest first. Empty minutes are omitted."""
    prices_df = ticks.unnest(envelopes, "close_24h")
    return _sort_by_time_bucket(
        _average_by_minute(prices_df, {"close_24h": "avg_price"})
    )


def recent_minute_prices(
    envelopes: DataFrame, now: datetime, span: timedelta = HALF_HOUR
) -> DataFrame:
    """Return per-minute prices from ``now - span`` to ``now``, inclusive.

    The first and last minutes may be partial.
    """
    return minute_prices(ticks.filter_received_between(envelopes, now - span, now))


def symbol_snapshots(
    envelopes: DataFrame, symbol: str = DEFAULT_SYMBOL, n: int = 100
) -> DataFrame:
    """Return a symbol's latest ``n`` ticks with their rolling 24-hour statistics (not candles)."""
    aliases = {
        "close_24h": "close_price",
        "open_24h": "open_price",
        "high_24h": "high_price",
        "low_24h": "low_price",
        "base_volume_24h": "volume",
    }
    pruned_df = _prune_to_latest_envelopes(
        envelopes, F.array_contains("payload.symbol", symbol), n
    )
    return _get_latest_ticks(
        ticks.filter_by_symbol(ticks.unnest(pruned_df, *aliases), symbol), n, aliases
    )


def symbol_minute_stats(
    envelopes: DataFrame, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's average price and average 24-hour volume per minute, oldest first."""
    aliases = {"close_24h": "avg_close_price", "base_volume_24h": "avg_volume"}
    matching_df = envelopes.filter(F.array_contains("payload.symbol", symbol))
    ticks_df = ticks.filter_by_symbol(ticks.unnest(matching_df, *aliases), symbol)
    return _sort_by_time_bucket(_average_by_minute(ticks_df, aliases))


def filled_minute_prices(
    envelopes: DataFrame, now: datetime, span: timedelta = HALF_HOUR
) -> DataFrame:
    """Return per-minute prices, forward-filling each symbol's gaps with no staleness limit."""
    step_ms = times.to_millis(MINUTE)
    first_ms, last_ms = (
        times.epoch_millis(ts) // step_ms * step_ms for ts in (now - span, now)
    )
    history_df = ticks.filter_received_between(envelopes, datetime.min, now)
    minute_prices_df = (
        ticks.filter_valid(ticks.unnest(history_df, "close_24h"))
        .groupBy("symbol", times.floor_millis("t_ms", MINUTE).alias("source"))
        .agg(F.avg("close_24h").alias("avg_price"), F.count("*").alias("n_ticks"))
    )
    # Collapse earlier history into one row per symbol to seed the fill at the start of the range.
    intervals_df = (
        minute_prices_df.groupBy(
            "symbol", F.greatest("source", F.lit(first_ms)).alias("start")
        )
        .agg(F.max(F.struct("source", "avg_price", "n_ticks")).alias("latest"))
        .withColumn(
            "end", F.lead("start").over(Window.partitionBy("symbol").orderBy("start"))
        )
    )
    minute = F.expr(
        f"explode(sequence(start, coalesce(end - {step_ms}, {last_ms}), {step_ms})) AS minute"
    )
    return intervals_df.select("symbol", "latest.*", minute).selectExpr(
        "timestamp_millis(minute) AS time_bucket",
        "symbol",
        "avg_price",
        "timestamp_millis(source) AS source_bucket",
        "if(minute = source, n_ticks, 0) AS n_ticks",
    )


def build_live_panels(
    envelopes: DataFrame, now: datetime, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Union the three live panels for a given ``now`` into rows of (panel, ts, symbol, price)."""
    envelopes = ticks.filter_valid_receive_time(envelopes)
    panels = {
        "recent_prices": recent_prices(envelopes, now),
        "recent_minute_prices": recent_minute_prices(envelopes, now),
        "symbol_minute_stats": symbol_minute_stats(envelopes, symbol).drop(
            "avg_volume"
        ),
    }
    tagged_dfs = (
        df.toDF("ts", "symbol", "price").select(F.lit(name).alias("panel"), "*")
        for name, df in panels.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
