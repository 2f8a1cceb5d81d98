"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklane import schemas
from ticklane.functions import times

NOW = datetime(2025, 1, 1, 6, tzinfo=UTC)
NOW_MS = times.epoch_millis(NOW)

TABLES = {
    "feed_frames": schemas.FRAME_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "lake_lines": schemas.LAKE_LINE_SCHEMA,
    "tick_envelopes": schemas.ENVELOPE_SCHEMA,
    "market_ticks": schemas.FLAT_TICK_SCHEMA,
    "damaged_frames": schemas.FRAME_SCHEMA,
    "run_topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "run_lake_lines": schemas.LAKE_LINE_SCHEMA,
    "run_envelopes": schemas.ENVELOPE_SCHEMA,
}


def capture_dir(scale: str) -> str:
    """Return the directory of the recorded capture for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def time_at(seconds: float) -> datetime:
    """Return the timestamp offset from ``NOW`` by ``seconds``."""
    return NOW + timedelta(seconds=seconds)


def tick(symbol, seconds, close, quote_volume=1000.0, base_volume=1.0) -> tuple:
    """Build a tick row matching ``FLAT_TICK_SCHEMA``."""
    ts = None if seconds is None else time_at(seconds)
    return ts, symbol, float(close), base_volume, quote_volume, 100.0, 110.0, 90.0


def payload_element(symbol, close, event_ms=None, **raw) -> dict:
    """Build a payload element in its stored or published format."""
    raw = {"e": None if event_ms is None else str(event_ms), **raw}
    return {
        "symbol": symbol,
        "close": None if close is None else str(close),
        "raw": raw,
    }


def envelope_json(t_ms, *elements) -> str:
    return json.dumps({"t_ms": t_ms, "payload": list(elements)})


def record(
    offset: int, value: str | bytes | None, partition: int = 0, sent=NOW
) -> tuple:
    """Build a topic record matching ``TOPIC_RECORD_SCHEMA``."""
    value = value.encode() if isinstance(value, str) else value
    return None, value, "envelopes", partition, offset, sent, 0


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def append_parquet_file(table_dir: Path, rows: Iterable[tuple], schema: str) -> None:
    """Append one Parquet file to a table to simulate the arrival of a new batch."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), table_dir / f"{len(os.listdir(table_dir))}.parquet"
    )


def write_capture(data_dir: Path, **table_rows: Iterable[tuple]) -> str:
    """Write a capture as Parquet files; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(table_rows.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(root: Path, path: str, *lines: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes("".join(f"{line}\n" for line in lines).encode())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a capture."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding error does not reorder rows."""
    floats = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    non_floats = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a small tolerance."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through any shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))
