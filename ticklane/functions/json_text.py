"""Strict JSON parsing on top of Spark's lenient built-in parsers.

The built-in parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array followed by a sentinel, and is accepted only if the second element is that sentinel.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import let

# Generated per process and never persisted, so input cannot forge a sentinel or a number marker.
_NONCE = str(10**17 + secrets.randbelow(8 * 10**18))

WHITESPACE = r"[ \t\r\n]*+"
NUMBER_MARKER = f"#{_NONCE}#"

STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"(?!-0)-?\d{1,19}+(?![\d.eE])"
# Matches the start of unquoted numbers that a parser would reformat.
LOSSY_NUMBER_PREFIX = r"(?:-0|-?\d++[.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match is anchored to the end of the previous one, so digits inside strings never match as numbers.
_UP_TO_DECIMAL = (
    rf'\G((?:{STRING}|[^"\d-]++|{_SHORT_INTEGER})*+)({_NUMBER})(?={WHITESPACE}[,\]}}])'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_as(text: Column, data_type: str, sentinel_template: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid JSON or any schema mismatch.

    ``sentinel_template`` is a compact JSON value of that type, with ``%s`` in place of a number.
    """
    key = f"items{_NONCE}"
    sentinel = sentinel_template % _NONCE

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = (
            F.to_json(F.get(parsed[key], 1), {"ignoreNullFields": "true"}) == sentinel
        )
        return F.when(parsed["misfit"].isNull() & has_sentinel, F.get(parsed[key], 0))

    wrapped_json = F.concat(F.lit(f'{{"{key}":['), text, F.lit(f",{sentinel}]}}"))
    schema = f"{key} ARRAY<{data_type}>, misfit STRING"
    return let(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null for invalid JSON."""

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "string") == _NONCE
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    return let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_NONCE}"]'))),
        unwrap_if_valid,
    )


def get_path(variant: Column, path: str) -> Column:
    """Extract the value at a path such as ``raw.open`` from a variant, or null if it is missing."""
    return F.try_variant_get(variant, f"$.{path}", "variant")


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first token of ``text`` is the given bracket."""
    return text.rlike(rf"\A{WHITESPACE}\{bracket}")


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is a single valid JSON object."""
    return F.when(starts_with_bracket(text, "{"), parse_variant(text))


def scalar(variant: Column, type_pattern: str, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if its type matches a pattern such as ``STRING|BIGINT``, else null."""
    return F.when(
        F.schema_of_variant(variant).rlike(rf"\A({type_pattern})"),
        variant.cast(data_type),
    )


def quote_decimals(text: Column) -> Column:
    """Convert unquoted numbers, except short integers, to strings prefixed with ``NUMBER_MARKER``.

    Parsing would otherwise reformat them: ``0.00050`` would become ``5.0E-4``, and ``-0`` would become ``0``.
    Valid JSON stays valid and invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _UP_TO_DECIMAL, f'$1"{NUMBER_MARKER}$2"')


def unquote_decimals(value: Column) -> Column:
    """Undo ``quote_decimals`` on a parsed value, which may be a number or nested JSON text."""
    return F.regexp_replace(value, rf'\A{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*)"', "$1")


def to_json_line(value: Column) -> Column:
    """Serialize a value as single-line JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
