"""JSON encoding, decoding and previews of envelopes."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane import schemas, session
from ticklane.functions import json_text, times
from ticklane.functions.columns import (
    ColumnOrName,
    to_column,
    length_or_zero,
    let,
    with_column_no_pushdown,
)
from ticklane.operators import ticks

# Values the typed parser does not preserve: it reformats unquoted decimals and coerces booleans,
# arrays and objects to strings.
_IRREGULAR_VALUE_PATTERN = rf"\s*:\s*(?:{json_text.LOSSY_NUMBER_PREFIX}|[\[{{tf])"
# Matching keys by name would miss those that contain a Unicode-escaped letter.
_ESCAPED_LETTER_PATTERN = r"\\u00[5-7]"
_JSON_OBJECT_TYPE = "MAP<STRING, VARIANT>"


def encode(envelopes: DataFrame) -> DataFrame:
    """Serialize each envelope to ``msg_value`` as single-line UTF-8 JSON with explicit nulls."""
    json_col = json_text.to_json_line(F.struct("t_ms", "payload"))
    return envelopes.select(json_col.cast("binary").alias("msg_value"))


def record_text() -> Column:
    """Return a topic record's value as a string, or null if it is null or invalid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def decode(
    df: DataFrame,
    json_col: ColumnOrName,
    verbatim: Sequence[str] = schemas.TICK_FIELDS,
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Parse JSON and add ``readable``, ``t_ms`` and ``payload``. Malformed input never raises.

    Input is readable if it is a single standard JSON object. Missing or mistyped fields are null,
    unquoted numbers keep their original text, and a string-valued ``raw`` becomes ``raw_text``.
    Ticks contain the leaf fields listed in ``verbatim`` and ``numeric``. The ``numeric`` fields are
    cheaper to parse but should only be read as numbers.

    Regular envelopes take one pass of the typed parser. The rest fall back to per-field variant
    parsing.
    """
    session.configure(df.sparkSession)
    json_df = with_column_no_pushdown(df, "_json", to_column(json_col))
    envelope = _build_envelope_expr(tuple(verbatim), tuple(numeric))
    return with_column_no_pushdown(json_df, "_envelope", envelope).select(
        *df.columns, F.isnotnull("_envelope").alias("readable"), "_envelope.*"
    )


def decode_for_ticks(df: DataFrame, json_col: ColumnOrName, *columns: str) -> DataFrame:
    """Decode only the fields that ``ticks.unnest`` needs to produce ``columns``."""
    return decode(
        df, json_col, ["symbol"], [ticks.SOURCE_FIELDS[name] for name in columns]
    )


def from_records(records: DataFrame, *columns: str) -> DataFrame:
    """Decode topic records into envelopes, dropping unreadable records.

    Only the fields that ``ticks.unnest`` needs to produce ``columns`` are decoded.
    """
    decoded_df = decode_for_ticks(records, record_text(), *columns)
    return decoded_df.filter("readable").select("t_ms", "payload")


@cache
def _build_envelope_expr(verbatim: tuple[str, ...], numeric: tuple[str, ...]) -> Column:
    """Build the expression that parses ``_json`` into an envelope.

    Cached because rebuilding this large expression would take longer than a small micro-batch.
    """
    fields = [*verbatim, *numeric]
    if "raw_text" in fields and "raw" not in schemas.tick_layout(fields):
        fields.append("raw.e")
    keys = [field.rpartition(".")[2] for field in verbatim]
    patterns = [
        _ESCAPED_LETTER_PATTERN,
        *(f'"{key}"{_IRREGULAR_VALUE_PATTERN}' for key in keys),
    ]
    is_regular = F.expr(
        " AND ".join(f"_json NOT RLIKE r'{pattern}'" for pattern in patterns)
    )
    data_type = f"STRUCT<t_ms: BIGINT, payload: {schemas.payload_type(fields)}>"
    return F.coalesce(
        F.when(
            is_regular, json_text.parse_as(F.col("_json"), data_type, '{"t_ms":%s}')
        ),
        _parse_envelope_as_variant(F.col("_json"), schemas.tick_layout(fields)),
    )


def _variant_to_string(value: Column) -> Column:
    return json_text.unquote_decimals(
        json_text.scalar(value, "STRING|BIGINT|DECIMAL", "string")
    )


def _parse_envelope_as_variant(
    json_col: Column, layout: dict[str, list[str]]
) -> Column:
    def build_raw_struct(raw_map: Column) -> Column:
        return F.when(
            raw_map.isNotNull(), F.struct(*(raw_map[k].alias(k) for k in layout["raw"]))
        )

    def parse_field(tick: Column, name: str) -> Column:
        if name == "raw":
            raw_map = tick["raw"].try_cast(_JSON_OBJECT_TYPE)
            return let(
                F.transform_values(raw_map, lambda _, value: _variant_to_string(value)),
                build_raw_struct,
            )
        if name == "raw_text":
            raw = json_text.scalar(tick["raw"], "STRING", "string")
            return F.when(~raw.startswith(json_text.NUMBER_MARKER), raw).otherwise(
                _variant_to_string(tick[name])
            )
        return _variant_to_string(tick[name])

    def parse_tick(tick: Column) -> Column:
        return F.when(
            tick.isNotNull(), F.struct(*(parse_field(tick, n).alias(n) for n in layout))
        )

    def parse_envelope(value: Column) -> Column:
        t_ms = json_text.scalar(json_text.get_path(value, "t_ms"), "BIGINT", "bigint")
        payload = F.transform(
            F.try_variant_get(value, "$.payload", f"ARRAY<{_JSON_OBJECT_TYPE}>"),
            parse_tick,
        )
        return F.when(
            value.isNotNull(), F.struct(t_ms.alias("t_ms"), payload.alias("payload"))
        )

    return let(
        json_text.parse_object(json_text.quote_decimals(json_col)), parse_envelope
    )


def fingerprint() -> Column:
    """Return the payload's SHA-256 hash, used to compare envelopes without shuffling payloads."""
    return F.sha2(F.to_json("payload"), 256)


def elements(envelopes: DataFrame) -> DataFrame:
    """Explode the payload into one row per element, with a zero-based ``pos``.

    An envelope with a null or empty payload still produces one row.
    """
    other_cols = [name for name in envelopes.columns if name != "payload"]
    exploded_df = envelopes.select(
        *other_cols, F.posexplode_outer("payload").alias("pos", "tick")
    )
    return exploded_df.select(*other_cols, "pos", "tick.*")


def sample(envelopes: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary envelopes with the full payload as JSON."""
    return envelopes.limit(n).select(
        "t_ms",
        length_or_zero("payload").alias("n_ticks"),
        json_text.to_json_line(F.col("payload")).alias("payload_json"),
    )


def preview(envelopes: DataFrame, n: int = 3) -> DataFrame:
    """Format each envelope's receive time and first ``n`` ticks (``symbol:close``) for logging."""
    formatted_ticks = F.zip_with(
        F.slice("payload.symbol", 1, n),
        F.slice("payload.close", 1, n),
        lambda symbol, close: F.array_join(F.array(symbol, close), ":", "None"),
    )
    return envelopes.select(
        times.format_iso(times.from_millis("t_ms")).alias("received_iso"),
        length_or_zero("payload.symbol").alias("n_ticks"),
        F.concat_ws(", ", formatted_ticks).alias("preview"),
    )
