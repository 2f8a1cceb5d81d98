"""Normalize raw feed frames into envelopes and report on malformed frames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane import schemas, session
from ticklane.functions import json_text, times
from ticklane.functions.columns import let, with_column_no_pushdown
from ticklane.functions.json_text import WHITESPACE

# Map the feed's one-letter keys to stored field names: two top-level, six nested under ``raw``.
TOP_LEVEL_KEYS = {"s": "symbol", "c": "close"}
RAW_KEYS = {
    "q": "quantity",
    "v": "volume",
    "h": "high",
    "l": "low",
    "o": "open",
    "e": "event_time",
}

RATE_WINDOW = timedelta(milliseconds=250)

# Use a map because a struct cannot hold distinct keys that differ only in case.
_WIRE_TICKS_TYPE = "ARRAY<MAP<STRING, STRING>>"
_EMPTY_VALUE_PATTERN = (
    rf'\A{WHITESPACE}(?:\[{WHITESPACE}\]|\{{{WHITESPACE}\}}|""){WHITESPACE}\z'
)
_UNQUOTED_DECIMAL_PATTERN = rf'[:,\[](?!")\s*+{json_text.LOSSY_NUMBER_PREFIX}'
# A malformed frame may be missing a quote, so match strings only where JSON allows them.
_DELIMITED_STRING_PATTERN = (
    rf"(?<=[{{\[,:\s]){json_text.STRING}(?={WHITESPACE}(?:[,:\]}}]|\z))"
)
_BRACE_OR_CONTENT_PATTERN = rf"[{{}}]|(?:{_DELIMITED_STRING_PATTERN}|[^{{}}])++"


def _parse_wire_ticks(text: Column) -> Column:
    return json_text.parse_as(text, _WIRE_TICKS_TYPE, '[{"n":"%s"}]')


def _parse_preserving_decimals(text: Column) -> Column:
    """Parse a frame's objects, preserving unquoted decimals that plain parsing would reformat."""
    return F.transform(
        _parse_wire_ticks(json_text.quote_decimals(text)),
        lambda tick: F.transform_values(
            tick, lambda _, value: json_text.unquote_decimals(value)
        ),
    )


def _with_ticks(frames: DataFrame, verbatim: bool = False) -> DataFrame:
    """Add ``ticks`` as an array of string maps, or null if the frame is not an array of objects."""
    session.configure(frames.sparkSession)
    text = F.col("value")
    ticks = _parse_wire_ticks(text)
    if verbatim:
        ticks = F.when(
            text.rlike(_UNQUOTED_DECIMAL_PATTERN), _parse_preserving_decimals(text)
        ).otherwise(ticks)
    parsed_df = with_column_no_pushdown(frames, "ticks", ticks)
    return parsed_df.withColumn(
        "ticks", F.expr("if(exists(ticks, t -> t IS NULL), NULL, ticks)")
    )


def _constant_map(mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def raw_name(wire_key: Column) -> Column:
    """Map a wire key to its field name in ``raw``."""
    return F.coalesce(_constant_map(RAW_KEYS)[wire_key], F.lower(wire_key))


def _to_tick_struct(wire: Column) -> Column:
    def get_last_value(key: str) -> Column:
        return F.try_element_at(
            F.map_values(F.map_filter(wire, lambda k, _: k == key)), F.lit(-1)
        )

    raw_fields = F.map_filter(wire, lambda key, _: ~key.isin(*TOP_LEVEL_KEYS))
    return F.struct(
        *(get_last_value(key).alias(name) for key, name in TOP_LEVEL_KEYS.items()),
        F.transform_keys(raw_fields, lambda key, _: raw_name(key)).alias("raw"),
        F.lit(None).cast("string").alias("raw_text"),
    )


def normalize(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each frame to a ``schemas.OPEN_ENVELOPE_SCHEMA`` row, in batch or streaming mode.

    An array of objects produces one tick per object; duplicate or colliding keys take the last
    value. ``[]``, ``{}`` and ``""`` produce an empty payload. Any other frame is stored unchanged
    as the ``raw_text`` of a single fallback element. Only fallback elements have a null ``raw``.
    The columns in ``keep`` come first in the output.
    """
    fallback = F.expr(
        "array(struct(NULL symbol, NULL close, NULL raw, value raw_text))"
    )
    payload = F.coalesce(
        F.transform("ticks", _to_tick_struct),
        F.when(F.col("value").rlike(_EMPTY_VALUE_PATTERN), F.array()).otherwise(
            fallback
        ),
    )
    return _with_ticks(frames, verbatim=True).select(
        *keep, F.unix_millis("received_at").alias("t_ms"), payload.alias("payload")
    )


def with_outcome(frames: DataFrame) -> DataFrame:
    """Add ``outcome``: ok, empty, or the reason why ``normalize`` falls back."""
    text = F.col("value")
    outcome = (
        F.when(F.array_size("ticks") > 0, "ok")
        .when(text.isNull(), "missing")
        .when(text.rlike(_EMPTY_VALUE_PATTERN), "empty")
        .when(json_text.parse_variant(text).isNull(), "invalid_json")
        .when(json_text.starts_with_bracket(text, "["), "bad_element")
        .otherwise("not_array")
    )
    return _with_ticks(frames).select(*frames.columns, outcome.alias("outcome"))


def salvage(frames: DataFrame) -> DataFrame:
    """Recover complete ticks as envelopes from frames that ``normalize`` stores as raw text.

    A frame that is truncated or has an invalid element can still contain valid objects. Each
    outermost object, including its nested content, is reparsed as a separate frame and kept if it
    has a symbol. A frame that is a single object with no one-letter keys is treated as a wrapper
    and unwrapped first.
    """
    text = F.col("value")
    is_object = (
        json_text.starts_with_bracket(text, "{")
        & json_text.parse_variant(text).isNotNull()
    )
    is_wrapper = is_object & F.forall(
        F.json_object_keys(text), lambda key: F.length(key) > 1
    )
    inner_text = F.regexp_extract(text, r"(?s)\{(.*)\}", 1)
    objects = let(
        F.when(is_wrapper, inner_text).otherwise(text), _extract_outermost_objects
    )
    fragments_df = (
        _with_ticks(frames)
        .filter("ticks IS NULL")
        .withColumn("piece", F.explode(objects))
    )
    reparsed_df = normalize(
        fragments_df.selectExpr("'[' || piece || ']' AS value", "received_at")
    )
    return reparsed_df.filter("payload[0].symbol IS NOT NULL")


def _extract_outermost_objects(text: Column) -> Column:
    """Extract the outermost substrings enclosed in balanced braces.

    An unmatched closing brace ends an object whose start was truncated, so all earlier matches
    are nested objects and are discarded.
    """

    def make_state(depth: Column, buffer: Column, objects: Column) -> Column:
        return F.struct(
            depth.alias("depth"), buffer.alias("open_text"), objects.alias("found")
        )

    def consume_token(state: Column, token: Column) -> Column:
        depth, objects = state["depth"], state["found"]
        buffer = F.concat(state["open_text"], token)
        completed_state = make_state(
            F.lit(0), F.lit(""), F.array_append(objects, buffer)
        )
        return (
            F.when(token == "{", make_state(depth + 1, buffer, objects))
            .when((token == "}") & (depth == 0), initial_state)
            .when((token == "}") & (depth == 1), completed_state)
            .when(
                depth > 0,
                make_state(depth - (token == "}").cast("int"), buffer, objects),
            )
            .otherwise(state)
        )

    initial_state = make_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    tokens = F.regexp_extract_all(text, F.lit(_BRACE_OR_CONTENT_PATTERN), 0)
    return F.aggregate(
        tokens, initial_state, consume_token, lambda state: state["found"]
    )


def profile_wire_keys(frames: DataFrame) -> DataFrame:
    """Report each wire key's field name, presence in the schema, counts and first/last seen."""
    key = F.col("wire_key")
    field = F.coalesce(
        _constant_map(TOP_LEVEL_KEYS)[key], F.concat(F.lit("raw."), raw_name(key))
    )
    return (
        _with_ticks(frames)
        .select("received_at", F.explode("ticks").alias("tick"))
        .select(
            "received_at",
            F.explode(F.map_from_entries(F.map_entries("tick"))).alias(
                "wire_key", "value"
            ),
        )
        .groupBy("wire_key")
        .agg(
            field.alias("field_name"),
            field.isin(*schemas.TICK_FIELDS).alias("in_schema"),
            F.count("*").alias("n_ticks"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def count_frames(frames: DataFrame, window_size: timedelta = RATE_WINDOW) -> DataFrame:
    """Count the frames received per time window, including malformed frames."""
    window_start = times.bucket("received_at", window_size).alias("window_start")
    return frames.groupBy(window_start).agg(F.count("*").alias("n_frames"))
