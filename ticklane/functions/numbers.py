"""Numeric parsing, and arithmetic that returns null when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, to_column

# A plain cast would also accept "NaN", "inf", "1f" and hexadecimal.
_DECIMAL_CHARACTERS = r"\A[0123456789.eE+ -]+\z"


def decimal_number(text: ColumnOrName, strict: bool = False) -> Column:
    """The finite decimal number in ``text``; anything else is null, or an error if ``strict``."""
    text = to_column(text)
    parsed = F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    finite = F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))
    return (
        _raise_if_unparsed(finite, text, "a finite decimal number")
        if strict
        else finite
    )


def whole_number(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``text`` as a 64-bit integer. Invalid input yields null, or raises if ``strict``."""
    text = to_column(text)
    parsed = text.try_cast("bigint")
    return _raise_if_unparsed(parsed, text, "a 64-bit integer") if strict else parsed


def decimal_number_sql(text: str) -> str:
    """Return SQL that applies non-strict ``decimal_number`` parsing to a SQL expression."""
    cast_sql = (
        f"if({text} RLIKE r'{_DECIMAL_CHARACTERS}', try_cast({text} AS DOUBLE), NULL)"
    )
    return f"nullif(nullif({cast_sql}, double('inf')), double('-inf'))"


def whole_number_sql(text: str) -> str:
    """Return SQL that applies non-strict ``whole_number`` parsing to a SQL expression."""
    return f"try_cast({text} AS BIGINT)"


def _raise_if_unparsed(parsed: Column, text: Column, expected: str) -> Column:
    error = F.raise_error(F.format_string(f"'%s' is not {expected}", text))
    return F.coalesce(parsed, F.when(text.isNotNull(), error))


def log_return(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return ln(current / previous), or null if the ratio is undefined or not positive."""
    return F.ln(F.try_divide(current, previous))


def relative_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return (current - previous) / previous, or null if ``previous`` is zero."""
    return F.try_divide(to_column(current) - to_column(previous), previous)


def percent_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the relative change as a percentage."""
    return relative_change(previous, current) * 100
