"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column, blocking predicate pushdown so it is computed once per row.

    Catalyst inlines a projected expression into every filter that it pushes past the projection,
    which would parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def length_or_zero(array: ColumnOrName) -> Column:
    """Return the array's size, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each field of ``struct``, replacing any column of the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns), default=0))
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
