"""Flatten nested envelopes into typed ticks, and filter by receive time or event time.

Receive time (``t_ms``) is the collector's clock and drives dashboards and rankings. Event time
(``ts``) is the exchange's clock and drives features.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.columns import with_column_no_pushdown
from ticklane.functions.numbers import (
    decimal_number,
    decimal_number_sql,
    whole_number,
    whole_number_sql,
)

log = logging.getLogger(__name__)

# The partition column of the envelope table.
RECEIVE_DATE = "receive_date"

# Maps each typed column to its source field in the nested payload.
SOURCE_FIELDS = {
    "symbol": "symbol",
    "event_ms": "raw.e",
    "close_24h": "close",
    "base_volume_24h": "raw.volume",
    "quote_volume_24h": "raw.quantity",
    "open_24h": "raw.open",
    "high_24h": "raw.high",
    "low_24h": "raw.low",
}
NUMBERS = (
    "close_24h",
    "base_volume_24h",
    "quote_volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
)


def unnest(
    envelopes: DataFrame,
    *columns: str,
    keep: Sequence[str] = ("t_ms",),
    symbol: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Explode the payload to one row per tick with ``keep``, ``symbol`` and numeric ``columns``.

    Zipping only the required fields allows nested column pruning; exploding the payload directly
    would read every field.
    """
    string_cols = ["symbol"] if symbol else []
    field_arrays = [
        F.expr(f"payload.{SOURCE_FIELDS[name]} AS {name}")
        for name in (*string_cols, *columns)
    ]
    parsed_cols = [
        (whole_number if name == "event_ms" else decimal_number)(name, strict).alias(
            name
        )
        for name in columns
    ]
    return envelopes.select(*keep, F.inline(F.arrays_zip(*field_arrays))).select(
        *keep, *string_cols, *parsed_cols
    )


def event_time() -> Column:
    """Convert ``event_ms`` to a timestamp, or null outside the years 1 to 9999."""
    return times.from_millis("event_ms")


def filter_valid(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have a symbol and a numeric close."""
    parsed = with_column_no_pushdown(ticks, "close_24h", F.col("close_24h"))
    return parsed.filter("symbol IS NOT NULL AND close_24h IS NOT NULL")


def filter_by_symbol(ticks: DataFrame, symbol: str) -> DataFrame:
    """Keep ticks that match ``symbol`` exactly, including case and whitespace."""
    return ticks.filter(F.col("symbol") == symbol)


def flatten(
    envelopes: DataFrame, numeric_cols: Sequence[str] = NUMBERS, strict: bool = False
) -> DataFrame:
    """Flatten envelopes into valid ticks on event time, matching ``schemas.FLAT_TICK_SCHEMA``.

    A malformed number becomes null or, if ``strict``, fails the query that reads it.
    """
    ticks = unnest(envelopes, "event_ms", *numeric_cols, keep=(), strict=strict)
    return filter_valid(ticks).select(event_time().alias("ts"), "symbol", *numeric_cols)


def build_flatten_sql(table: str) -> str:
    """Build the Spark SQL equivalent of ``flatten`` over ``table``, for use as a catalog view."""
    leaf_fields = ", ".join(f"payload.{field}" for field in SOURCE_FIELDS.values())
    event_ms = whole_number_sql("tick.event_ms")
    numeric_exprs = (
        f"{decimal_number_sql(f'tick.{name}')} AS {name}" for name in NUMBERS
    )
    valid_range = " AND ".join(
        str(times.epoch_millis(bound)) for bound in (datetime.min, datetime.max)
    )
    return f"""
        SELECT timestamp_millis(if(event_ms BETWEEN {valid_range}, event_ms, NULL)) AS ts,
            symbol, {", ".join(NUMBERS)}
        FROM (
            SELECT {event_ms} AS event_ms, tick.symbol, {", ".join(numeric_exprs)}
            FROM {table} LATERAL VIEW inline(arrays_zip({leaf_fields})) tick AS {", ".join(SOURCE_FIELDS)}
        )
        WHERE symbol IS NOT NULL AND close_24h IS NOT NULL"""


def filter_has_event_time(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null event time."""
    return ticks.filter("ts IS NOT NULL")


def filter_priced(ticks: DataFrame) -> DataFrame:
    """Keep ticks with an event time and a positive close, so returns between them are defined."""
    return filter_has_event_time(ticks).filter("close_24h > 0")


def filter_event_time_since(ticks: DataFrame, start: datetime) -> DataFrame:
    """Keep ticks with an event time at or after ``start``."""
    return ticks.filter(F.col("ts") >= times.timestamp_literal(start))


def with_receive_date(envelopes: DataFrame) -> DataFrame:
    """Add the envelope table's partition column."""
    return envelopes.withColumn(RECEIVE_DATE, times.utc_date(times.from_millis("t_ms")))


def filter_valid_receive_time(envelopes: DataFrame) -> DataFrame:
    """Keep envelopes whose receive time is a valid timestamp (years 1 to 9999)."""
    return filter_received_between(envelopes, datetime.min, datetime.max)


def report_invalid_timestamps(
    n_invalid: int | None, record_type: str = "envelopes"
) -> None:
    """Log a warning with the number of records skipped for an out-of-range ``t_ms``, if any."""
    if n_invalid:
        log.warning(
            "%d %s were set aside: their t_ms lies outside the years 1 to 9999",
            n_invalid,
            record_type,
        )


def get_latest_receive_time(envelopes: DataFrame) -> int | None:
    """Return the maximum valid ``t_ms``, logging a warning if any values are out of range."""
    valid_ms = times.calendar_millis("t_ms")
    latest_ms, n_invalid = envelopes.agg(
        F.max(valid_ms), F.count("t_ms") - F.count(valid_ms)
    ).first()
    report_invalid_timestamps(n_invalid)
    return latest_ms


def filter_received_between(
    envelopes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep envelopes received from ``start`` to ``end`` inclusive, at millisecond precision.

    The bounds are numeric and date literals, which enables row group and partition pruning.
    """
    if RECEIVE_DATE in envelopes.columns:
        start_date = times.as_utc(start).date()
        end_date = times.as_utc(end).date()
        envelopes = envelopes.filter(
            f"{RECEIVE_DATE} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
    bounds = times.epoch_millis(start), times.epoch_millis(end)
    return envelopes.filter(F.col("t_ms").between(*bounds))


def filter_received_since(envelopes: DataFrame, start: datetime) -> DataFrame:
    """Keep envelopes received at or after ``start``."""
    return filter_received_between(envelopes, start, datetime.max)


def filter_received_after(envelopes: DataFrame, start: datetime) -> DataFrame:
    """Keep envelopes received strictly after ``start``."""
    return filter_received_since(envelopes, start + timedelta(milliseconds=1))
