"""Schemas for each pipeline stage, from feed frame to typed tick."""

from collections.abc import Iterable

# Leaf fields of a stored tick. All are strings, exactly as the feed sent them. ``raw.e`` is the
# event time in epoch milliseconds; ``raw.event_time`` is a type label, despite its name.
# ``raw_text`` holds the full text of a frame that could not be parsed.
TICK_FIELDS = (
    "symbol",
    "close",
    "raw.event_time",
    "raw.e",
    "raw.open",
    "raw.high",
    "raw.low",
    "raw.volume",
    "raw.quantity",
    "raw_text",
)


def tick_layout(fields: Iterable[str] = TICK_FIELDS) -> dict[str, list[str]]:
    """Map each top-level field to its subfields; scalar fields map to an empty list."""
    layout: dict[str, list[str]] = {}
    for field in fields:
        name, *subfields = field.split(".")
        layout.setdefault(name, []).extend(subfields)
    return layout


def payload_type(fields: Iterable[str] = TICK_FIELDS) -> str:
    """Return the DDL type of a payload whose ticks contain only the given leaf fields."""

    def to_ddl_type(subfields: list[str]) -> str:
        return (
            f"STRUCT<{', '.join(f'{name}: STRING' for name in subfields)}>"
            if subfields
            else "STRING"
        )

    tick_ddl = ", ".join(
        f"{name}: {to_ddl_type(subfields)}"
        for name, subfields in tick_layout(fields).items()
    )
    return f"ARRAY<STRUCT<{tick_ddl}>>"


FRAME_SCHEMA = "value STRING, received_at TIMESTAMP"

# Between the feed and the lake, ``raw`` is a map so that unexpected keys are preserved.
OPEN_ENVELOPE_SCHEMA = (
    "t_ms BIGINT, payload ARRAY<STRUCT<"
    "symbol: STRING, close: STRING, raw: MAP<STRING, STRING>, raw_text: STRING>>"
)

TOPIC_RECORD_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, topic STRING, msg_partition BIGINT, msg_offset BIGINT, "
    "msg_timestamp TIMESTAMP, timestamp_type INT"
)

LAKE_LINE_SCHEMA = "file_path STRING, line_no BIGINT, line_text STRING"

ENVELOPE_SCHEMA = f"t_ms BIGINT, payload {payload_type()}"

CORE_TICK_SCHEMA = "ts TIMESTAMP, symbol STRING, close_24h DOUBLE, base_volume_24h DOUBLE, quote_volume_24h DOUBLE"

FLAT_TICK_SCHEMA = (
    f"{CORE_TICK_SCHEMA}, open_24h DOUBLE, high_24h DOUBLE, low_24h DOUBLE"
)

FEATURE_ROW_SCHEMA = f"{CORE_TICK_SCHEMA}, ret_5m_back DOUBLE, sma_3 DOUBLE, sma_10 DOUBLE, vol_chg DOUBLE"

TRAINING_ROW_SCHEMA = f"{FEATURE_ROW_SCHEMA}, target STRING"

RANKING_SCHEMA = (
    "symbol STRING, pct_change DOUBLE, direction STRING, rank BIGINT, window_ts TIMESTAMP, "
    "n_events BIGINT"
)
