"""Random generators for valid and malformed JSON, and a strict Python reference parser.

All test data here is synthetic.
"""

import json
import random

SCALARS = [
    *('"1.5"', '""', '"é\\n\\"1.5\\\\"', '"\\u0041: 2.50,"', '"[{"', '"true"'),
    *("null", "true", "false"),
    *(
        "7",
        "-12",
        "1.50",
        "0.00001",
        "-2E+3",
        "1e999",
        "9223372036854775808",
        "1" + "0" * 44,
    ),
]
INVALID = object()
# Suffixes that try to close, or close and reopen, the JSON wrapper a parser puts around its input.
INJECTION_SUFFIXES = [
    ',null],"sealed":true} junk',
    ',null],"x":[1',
    '],"items":[{}',
    "]",
    "]}",
    "],[1",
]


class NumberLiteral(str):
    """An unquoted JSON number, preserved as its source text."""


class ObjectPairs(list):
    """A JSON object, represented as an ordered list of key-value pairs."""


def parse(text: str | None):
    """Parse the text as strict JSON, returning ``INVALID`` on failure."""

    def reject_constant(name: str):
        raise ValueError(name)

    hooks = {
        "parse_int": NumberLiteral,
        "parse_float": NumberLiteral,
        "object_pairs_hook": ObjectPairs,
    }
    try:
        return json.loads(text, parse_constant=reject_constant, **hooks)
    except (TypeError, ValueError):
        return INVALID


def any_value(chance: random.Random) -> str:
    draw = chance.random()
    if draw < 0.08:
        return random_array(chance, any_value)
    if draw < 0.16:
        return random_object(chance, {"a": any_value, "raw": any_value})
    return chance.choice(SCALARS if draw < 0.5 else SCALARS[:2])


def random_array(chance: random.Random, make_item) -> str:
    return f"[{', '.join(make_item(chance) for _ in range(chance.randrange(4)))}]"


def random_object(chance: random.Random, value_factories: dict) -> str:
    """Generate an object from a subset of the keys, sometimes with duplicate keys or mistyped values."""
    keys = chance.sample(list(value_factories), len(value_factories))[
        : 1 + chance.randrange(6)
    ]
    if chance.random() < 0.1:
        keys.append(chance.choice(keys))
    colon = chance.choice([":", ": ", " :\t"])
    values = (
        (value_factories[key] if chance.random() < 0.9 else any_value)(chance)
        for key in keys
    )
    return (
        "{"
        + ",".join(f'"{key}"{colon}{value}' for key, value in zip(keys, values))
        + "}"
    )


def maybe_corrupt(chance: random.Random, text: str) -> str:
    if chance.random() < 0.7:
        return text
    position = chance.randrange(len(text) + 1)
    junk = chance.choice(
        [*"{}[],:\"'\\0.e-\t\x00", "NaN", ",null]", " {}", "//", "\ufeff"]
    )
    head, tail = text[:position], text[position:]
    corrupted = [
        head,
        tail,
        head + junk + tail,
        head + tail[1:],
        text + junk,
        junk + text,
    ]
    return chance.choice(corrupted)
