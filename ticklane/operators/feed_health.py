"""Feed data quality checks: gaps, latency, out-of-order ticks, duplicates and invalid numbers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.columns import length_or_zero
from ticklane.functions.numbers import decimal_number, whole_number
from ticklane.functions.times import DAY, FIVE_MINUTES, HOUR, MINUTE
from ticklane.operators import ticks
from ticklane.operators.envelopes import fingerprint
from ticklane.operators.series import Series
from ticklane.session import create_small_dataframe

# The collector's maximum reconnect delay.
OUTAGE_THRESHOLD = timedelta(seconds=30)
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def find_outages(
    envelopes: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``threshold`` in which no envelope was received.

    An outage cannot fit inside a time bucket (``pane``) as wide as the threshold, so only each
    bucket's first and last timestamps matter. Buckets are compared within each day, and daily
    bounds are compared to find gaps across days.
    """
    receive_times_df = ticks.filter_valid_receive_time(envelopes).select(
        "t_ms",
        times.floor_millis("t_ms", DAY).alias("day"),
        times.floor_millis("t_ms", threshold).alias("pane"),
    )
    window = Window.partitionBy(F.expr("if(pane IS NULL, NULL, day)")).orderBy(
        "first_ms"
    )
    return (
        receive_times_df.groupingSets([["day", "pane"], ["day"]], "day", "pane")
        .agg(F.min("t_ms").alias("first_ms"), F.max("t_ms").alias("last_ms"))
        .withColumn("before_ms", F.lag("last_ms").over(window))
        .selectExpr(
            "timestamp_millis(before_ms) AS gap_start",
            "timestamp_millis(first_ms) AS gap_end",
            "first_ms - before_ms AS gap_ms",
        )
        .filter(F.col("gap_ms") > times.to_millis(threshold))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    offsets_df = records.select("topic", "msg_partition", "msg_offset", "msg_timestamp")
    series = Series(offsets_df, ["topic", "msg_partition"], ["msg_offset"], before=1)
    lag_cols = {
        "before_offset": F.lag("msg_offset").over(series.window),
        "before_ts": F.lag("msg_timestamp").over(series.window),
    }
    return (
        series.annotate(lag_cols)
        .filter("msg_offset > before_offset + 1")
        .selectExpr(
            "topic",
            "msg_partition",
            "before_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - before_offset - 1 AS n_missing",
            "before_ts",
            "msg_timestamp AS after_ts",
        )
    )


def _unnest_with_latency(envelopes: DataFrame, symbol: bool = False) -> DataFrame:
    ticks_df = ticks.unnest(
        ticks.filter_valid_receive_time(envelopes), "event_ms", symbol=symbol
    )
    ticks_df = ticks_df.withColumn("event_ms", times.calendar_millis("event_ms"))
    return ticks_df.selectExpr("*", "t_ms - event_ms AS latency")


def compute_latency(envelopes: DataFrame) -> DataFrame:
    """Aggregate tick latency (receive time minus event time) per minute of receive time."""
    return (
        _unnest_with_latency(envelopes)
        .groupBy(times.bucket_of_millis("t_ms", MINUTE).alias("time_bucket"))
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("count_if(latency IS NULL) AS n_untimed"),
            F.expr("count_if(latency < 0) AS n_ahead"),
            F.expr("min(latency) AS min_latency_ms"),
            F.expr("max(latency) AS max_latency_ms"),
            F.expr("avg(latency) AS avg_latency_ms"),
        )
    )


def compute_latency_percentiles(
    envelopes: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate latency percentiles per hour and overall (null ``hour_start``)."""
    percentiles = F.percentile_approx(
        "latency", list(LATENCY_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        _unnest_with_latency(envelopes)
        .filter("latency IS NOT NULL")
        .withColumn("hour_start", times.bucket_of_millis("t_ms", HOUR))
        .rollup("hour_start")
        .agg(
            F.count("*").alias("n_ticks"),
            *(percentiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def late_ticks(envelopes: DataFrame) -> DataFrame:
    """Find out-of-order ticks and how far each lags the latest event time seen for its symbol.

    Ticks with the same receive time are ordered by event time, so they are never late relative to
    each other.
    """
    ticks_df = (
        _unnest_with_latency(envelopes, symbol=True)
        .filter("event_ms IS NOT NULL")
        .drop("latency")
    )
    series = Series(
        ticks_df.filter("symbol IS NOT NULL"), ["symbol"], ["t_ms", "event_ms"]
    )
    running_max_df = series.annotate(
        {"newest": series.so_far(F.col("event_ms"), F.max)}
    )
    return (
        series.with_earlier(running_max_df, "newest_earlier", F.col("event_ms"), F.max)
        .selectExpr(
            "symbol",
            "t_ms",
            "timestamp_millis(event_ms) AS event_ts",
            "greatest(newest, newest_earlier) - event_ms AS behind_ms",
        )
        .filter("behind_ms > 0")
    )


def find_duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Find groups of identical envelopes and count the duplicate ticks in each group."""
    return (
        envelopes.groupBy(
            "t_ms",
            length_or_zero("payload").alias("n_ticks"),
            F.expr("get(payload, 0).symbol AS first_symbol"),
            fingerprint().alias("content"),
        )
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .selectExpr("* EXCEPT (content)", "(n_copies - 1) * n_ticks AS extra_ticks")
    )


def find_invalid_numbers(envelopes: DataFrame) -> DataFrame:
    """Return one row per stored price, volume or event time that is non-null but invalid."""

    def get_failure_reason(field: str, text: Column) -> Column:
        if field != ticks.SOURCE_FIELDS["event_ms"]:
            return F.when(decimal_number(text).isNull(), "not_a_number")
        number = whole_number(text)
        parse_error = F.when(number.isNull(), "not_an_integer")
        return parse_error.when(times.calendar_millis(number).isNull(), "out_of_range")

    numeric_fields = {
        name: ticks.SOURCE_FIELDS[name] for name in ("event_ms", *ticks.NUMBERS)
    }
    field_arrays = [
        F.expr(f"payload.{ticks.SOURCE_FIELDS[name]} AS {name}")
        for name in ("symbol", *numeric_fields)
    ]
    check_results = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(f"tick.{name}").alias("bad_text"),
            get_failure_reason(field, F.col(f"tick.{name}")).alias("reason"),
        )
        for name, field in numeric_fields.items()
    ]
    return (
        envelopes.select(
            "t_ms", F.posexplode(F.arrays_zip(*field_arrays)).alias("pos", "tick")
        )
        .select("t_ms", "pos", "tick.symbol", F.inline(F.array(*check_results)))
        .filter("bad_text IS NOT NULL AND reason IS NOT NULL")
    )


def symbol_spellings(ticks_df: DataFrame) -> DataFrame:
    """Find symbols that differ from a more common one only in case or leading/trailing spaces.

    All other jobs match symbols exactly, so each variant gets separate rankings and features.
    """
    window = Window.partitionBy(F.lower(F.trim("symbol"))).orderBy(
        F.desc("n_ticks"), "symbol"
    )
    return (
        ticks_df.groupBy("symbol")
        .agg(
            F.expr("count(*) n_ticks"),
            F.expr("min(ts) first_seen"),
            F.expr("max(ts) last_seen"),
        )
        .withColumn("usual_symbol", F.first("symbol").over(window))
        .filter("symbol != usual_symbol")
        .select("symbol", "usual_symbol", "n_ticks", "first_seen", "last_seen")
    )


def summarize_load(
    envelopes: DataFrame, window_size: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Summarize the envelope table per receive time window. Null times form their own group."""
    is_fallback = F.expr(
        "transform(payload.raw_text, text -> text IS NOT NULL) AS is_fallback"
    )
    elements = F.posexplode_outer(
        F.arrays_zip(F.expr("payload.symbol AS symbol"), is_fallback)
    )
    return (
        envelopes.select("t_ms", elements.alias("pos", "tick"))
        .groupBy(times.bucket_of_millis("t_ms", window_size).alias("window_start"))
        .agg(
            F.expr("count_if(coalesce(pos, 0) = 0) AS n_envelopes"),
            F.expr("count(pos) AS n_ticks"),
            F.expr("count_if(tick.is_fallback) AS n_fallbacks"),
            F.expr("count(DISTINCT tick.symbol) AS n_symbols"),
            F.expr("min(t_ms) AS first_t_ms"),
            F.expr("max(t_ms) AS last_t_ms"),
        )
    )


def compute_coverage(ticks_df: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols and quotes per hour, per day and overall.

    HyperLogLog sketches are built once at hourly grain, then merged for daily and overall counts.
    """
    hash_exprs = {"symbols": "xxhash64(symbol)", "quotes": "xxhash64(symbol, ts)"}
    hourly_df = (
        ticks.filter_has_event_time(ticks_df)
        .groupBy(times.bucket("ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_ticks"),
            *(
                F.expr(f"hll_sketch_agg({v}, {_SKETCH_BITS}) AS {k}")
                for k, v in hash_exprs.items()
            ),
        )
    )
    grains = "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period_start)"
    # A zero-count row ensures that the overall total is present even when the input is empty.
    zero_total_df = create_small_dataframe(
        ticks_df.sparkSession, [("all", 0)], "grain STRING, n_ticks BIGINT"
    )

    def estimate_distinct(name: str) -> Column:
        # A self-union forces a register-only estimate, which is independent of input order.
        merged = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"approx_{name}"
        )

    return (
        hourly_df.withColumn("day", times.bucket("hour", DAY))
        .selectExpr("*", grains)
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(F.sum("n_ticks").alias("n_ticks"), *map(estimate_distinct, hash_exprs))
    )
