import json
import random

import pytest

from tests import json_cases
from tests.json_cases import (
    INVALID,
    NumberLiteral,
    ObjectPairs,
    any_value,
    random_array,
    random_object,
)
from tests.support import NOW, NOW_MS, time_at, make_df, collect_rows
from ticklane import schemas
from ticklane.operators import frames


def stored_element(symbol=None, close=None, **raw) -> dict:
    return {"symbol": symbol, "close": close, "raw": raw, "raw_text": None}


def normalize_payloads(spark, texts) -> list[list[dict]]:
    feed = make_df(spark, [(text, NOW) for text in texts], schemas.FRAME_SCHEMA)
    return [
        row.asDict(recursive=True)["payload"]
        for row in frames.normalize(feed).collect()
    ]


def test_normalizes_frame_to_one_timestamped_envelope(spark):
    text = '[{"e":"ticker","E":17,"s":"BTC","c":"100.00","o":"1","h":"2","l":"3","v":"4","q":"5"}]'
    (envelope,) = frames.normalize(
        make_df(spark, [(text, time_at(0.2509))], schemas.FRAME_SCHEMA)
    ).collect()
    raw = {"open": "1", "high": "2", "low": "3", "volume": "4", "quantity": "5"}
    assert envelope.asDict(recursive=True) == {
        "t_ms": NOW_MS + 250,
        "payload": [
            stored_element("BTC", "100.00", event_time="ticker", e="17", **raw)
        ],
    }


def test_normalize_handles_key_and_value_edge_cases(spark):
    expected = {
        '[{"s":"A"},{"c":"1"},{}]': [
            stored_element("A"),
            stored_element(close="1"),
            stored_element(),
        ],
        '[{"c":"1","c":"2","s":"A","s":null}]': [stored_element(close="2")],
        '[{"X":"7","x":"8","v":"1","Volume":"2"}]': [stored_element(x="8", volume="2")],
        '[{"S":"a","C":"b","Q":"c","AÑO":null}]': [
            stored_element(s="a", c="b", q="c", año=None)
        ],
        '[{"c":0.00050,"a":1e3,"b":false}]': [
            stored_element(close="0.00050", a="1e3", b="false")
        ],
        '[\n {"m": {"a": [1.50, "x"]}}\n]': [stored_element(m='{"a":[1.50,"x"]}')],
        '[{"c":-0,"s":"\ufdd0A"}]': [stored_element("\ufdd0A", "-0")],
        " [ ] ": [],
        "{}": [],
        '""': [],
    }
    assert normalize_payloads(spark, expected) == list(expected.values())


def test_parses_large_frame_without_truncation(spark):
    memo = json.dumps('"1.5"\n' * 50_000)
    text = "[" + '{"s":"A","c":1.50},' * 20_000 + f'{{"memo":{memo},"c":2.50}}]'
    (payload,) = normalize_payloads(spark, [text])
    assert payload == [stored_element("A", "1.50")] * 20_000 + [
        stored_element(close="2.50", memo=json.loads(memo))
    ]


def test_preserves_malformed_frame_as_raw_text(spark):
    # Synthetic frames, intentionally malformed.
    texts = [
        None,
        "",
        " ",
        "7",
        "null",
        '"x"',
        '{"s":"A"}',
        "[null]",
        '[{"s":"A"},2]',
        '[{"s":',
    ]
    texts += [
        "[{'s':'A'}]",
        '[{"c":NaN}]',
        '[{"s":"A"}] trailing',
        "[{1.5:2}]",
        "<html>\n</html>",
    ]
    texts += [f'[{{"s":"A"}}]{suffix}' for suffix in json_cases.INJECTION_SUFFIXES]
    fallbacks = [
        [{"symbol": None, "close": None, "raw": None, "raw_text": t}] for t in texts
    ]
    assert normalize_payloads(spark, texts) == fallbacks


def test_salvage_recovers_complete_ticks_from_malformed_frames(spark):
    # Synthetic frames, intentionally malformed.
    texts = [
        '[{"s":"A","c":"1","m":"}{"},{"s":"B","c":2.50},{"s":"cut","c":"3',
        '[{"s":"C"},7,{"no":"symbol"},{"s":broken}]',
        '{"s":"D"}',
        '[{"s":"readable"}]',
        "<style>p {margin: 0}</style>",
        None,
    ]
    recovered = frames.salvage(
        make_df(spark, [(text, NOW) for text in texts], schemas.FRAME_SCHEMA)
    )
    actual = recovered.selectExpr("inline(payload)").select("symbol", "close")
    assert collect_rows(actual) == [("A", "1"), ("B", "2.50"), ("C", None), ("D", None)]


def test_salvage_preserves_nested_objects_without_treating_them_as_ticks(spark):
    # Synthetic frames, intentionally malformed.
    texts = [
        '[{"s":"A","x":{"y":1}},{"s":"B","x":{"s":"inner"}},{"legs":[{"s":"inner"}],"s":"cut',
        '1","legs":[{"s":"inner"}]},{"s":"C","memo":"halt }, then {"}]',
        '[{"e":"lost quote,"s":"bad","x":{"s":"inner"}},{"s":"D","path":"a\\\\"}]',
        '{"data":[{"s":"E"},{"s":"F","echo":"{\\"s\\":\\"inner\\"}"}]}',
        '{"c":"1","legs":[{"s":"inner"}]}',
    ]
    recovered = frames.salvage(
        make_df(spark, [(text, NOW) for text in texts], schemas.FRAME_SCHEMA)
    )
    actual = recovered.selectExpr("inline(payload)").collect()
    assert [row.symbol for row in actual] == list("ABCDEF")
    assert actual[1].raw == {"x": '{"s":"inner"}'}


@pytest.fixture(scope="module")
def random_frames():
    def random_element(rng):
        fields = dict.fromkeys("scxXy", any_value)
        return random_object(rng, fields) if rng.random() < 0.95 else any_value(rng)

    rng = random.Random(3)
    texts = [
        random_array(rng, random_element) if n % 20 else any_value(rng)
        for n in range(3000)
    ]
    return [None, *(json_cases.maybe_corrupt(rng, text) for text in texts)]


def reference_outcome(text: str | None) -> str:
    value = json_cases.parse(text)
    predicates = {
        "missing": lambda: text is None,
        "invalid_json": lambda: value is INVALID,
        "empty": lambda: value in ([], ""),
        "not_array": lambda: type(value) is not list,
        "bad_element": lambda: not all(isinstance(item, ObjectPairs) for item in value),
    }
    return next((name for name, predicate in predicates.items() if predicate()), "ok")


def compact(value) -> str:
    if isinstance(value, ObjectPairs):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(member)}" for key, member in value)
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    return (
        value
        if isinstance(value, NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def test_outcomes_match_strict_parser(spark, random_frames):
    feed = make_df(spark, [(text, NOW) for text in random_frames], schemas.FRAME_SCHEMA)
    classified = collect_rows(frames.with_outcome(feed).select("value", "outcome"))
    assert len({outcome for _, outcome in classified}) == 6
    assert classified == [(text, reference_outcome(text)) for text in random_frames]


def test_normalize_preserves_literals_and_keeps_last_duplicate_key(
    spark, random_frames
):
    def get_last_value(item: ObjectPairs, *keys: str):
        value = next((value for key, value in reversed(item) if key in keys), None)
        return value if value is None or isinstance(value, str) else compact(value)

    valid_frames = [text for text in random_frames if reference_outcome(text) == "ok"]
    for text, payload in zip(
        valid_frames, normalize_payloads(spark, valid_frames), strict=True
    ):
        actual = [
            (tick["symbol"], tick["close"], tick["raw"].get("x")) for tick in payload
        ]
        items = json_cases.parse(text)
        assert actual == [
            (
                get_last_value(i, "s"),
                get_last_value(i, "c"),
                get_last_value(i, "x", "X"),
            )
            for i in items
        ], text
