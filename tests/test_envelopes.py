import json
import random
import re
from collections import Counter

import pytest

from tests import json_cases, odd_market
from tests.json_cases import (
    NumberLiteral,
    ObjectPairs,
    any_value,
    random_array,
    random_object,
)
from tests.support import assert_same_rows, make_df, record, collect_rows, write_capture
from ticklane import schemas
from ticklane.operators import envelopes, ticks
from ticklane.plans import dashboard, ingest
from ticklane.sources.capture import Capture

RAW_LAYOUT = schemas.tick_layout()["raw"]


def random_envelope(rng: random.Random) -> str:
    def random_raw(rng):
        return random_object(
            rng, dict.fromkeys([*RAW_LAYOUT, "E", "other", "op\\u0065n"], any_value)
        )

    def random_element(rng):
        fields = {
            "symbol": any_value,
            "close": any_value,
            "raw": random_raw,
            "Close": any_value,
        }
        return random_object(rng, fields) if rng.random() < 0.9 else any_value(rng)

    text = random_object(
        rng,
        {
            "t_ms": lambda _: "17",
            "payload": lambda _: random_array(rng, random_element),
        },
    )
    return json_cases.maybe_corrupt(rng, text)


def reference_decode(line: str) -> tuple:
    def as_dict(value):
        return dict(value) if isinstance(value, ObjectPairs) else None

    def as_string(value):
        return str(value) if isinstance(value, str) else None

    def decode_tick(value):
        if (fields := as_dict(value)) is None:
            return None
        raw = as_dict(fields.get("raw"))
        return {
            "symbol": as_string(fields.get("symbol")),
            "close": as_string(fields.get("close")),
            "raw": (
                None
                if raw is None
                else {name: as_string(raw.get(name)) for name in RAW_LAYOUT}
            ),
            "raw_text": fields["raw"] if type(fields.get("raw")) is str else None,
        }

    if (envelope := as_dict(json_cases.parse(line))) is None:
        return False, None, None
    t_ms = envelope.get("t_ms")
    payload = envelope.get("payload")
    is_integer = (
        isinstance(t_ms, NumberLiteral)
        and re.fullmatch(r"-?\d+", t_ms)
        and int(t_ms) < 2**63
    )
    items = [decode_tick(item) for item in payload] if type(payload) is list else None
    return True, int(t_ms) if is_integer else None, items


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(1)
    return make_df(spark, [(random_envelope(rng),) for _ in range(4000)], "line STRING")


def test_decode_matches_strict_parser(lines):
    decoded = collect_rows(envelopes.decode(lines, "line"))
    assert 0.6 < sum(readable for _, readable, *_ in decoded) / len(decoded) < 0.9
    for line, *envelope in decoded:
        assert tuple(envelope) == reference_decode(line), line


def test_decode_for_ticks_matches_full_decode(lines):
    columns = ("event_ms", *ticks.NUMBERS)
    actual = ticks.unnest(envelopes.decode_for_ticks(lines, "line", *columns), *columns)
    assert collect_rows(actual) == collect_rows(
        ticks.unnest(envelopes.decode(lines, "line"), *columns)
    )


def test_drops_records_with_invalid_utf8(spark):
    values = ['{"t_ms": 1, "a": "é"}', b'{"t_ms": 2, "a": "\xe9"}', None]
    records = make_df(spark, map(record, range(3), values), schemas.TOPIC_RECORD_SCHEMA)
    assert collect_rows(envelopes.from_records(records).select("t_ms")) == [(1,)]


@pytest.fixture
def stored(spark, tmp_path):
    rows = odd_market.envelopes(random.Random(2)) + [
        (5, [{"raw_text": 'a "b"\n\\ \u2028 \x00'}])
    ]
    data_dir = write_capture(tmp_path, tick_envelopes=rows)
    return data_dir, Capture(spark, data_dir).envelopes().toArrow().to_pylist()


def test_republished_records_round_trip_to_stored_envelopes(spark, stored):
    data_dir, originals = stored
    published = collect_rows(ingest.envelope_republish(spark, data_dir))
    parsed = [json.loads(text) for _, _, text in published]
    assert Counter(map(repr, parsed)) == Counter(map(repr, originals))
    for (t_ms, n_ticks, text), envelope in zip(published, parsed):
        assert (t_ms, n_ticks) == (envelope["t_ms"], len(envelope["payload"] or []))
        assert "\n" not in text


def test_sample_returns_five_complete_envelopes(spark, stored):
    data_dir, originals = stored
    sample = collect_rows(dashboard.sample_envelopes(spark, data_dir))
    assert len(sample) == 5
    for t_ms, n_ticks, text in sample:
        payload = text and json.loads(text)
        assert {"t_ms": t_ms, "payload": payload} in originals
        assert n_ticks == len(payload or [])


def test_decode_rejects_injection_suffixes_and_preserves_negative_zero(spark):
    line = '{"t_ms": 1, "payload": [{"close": -0}]}'
    lines = make_df(
        spark,
        [(line + x,) for x in ["", *json_cases.INJECTION_SUFFIXES]],
        "line STRING",
    )
    decoded = envelopes.decode(lines, "line").filter("readable")
    assert collect_rows(decoded.select("line", "payload.close")) == [(line, ["-0"])]


def test_flatten_sql_matches_dataframe_flatten(spark, stored):
    nested_df = Capture(spark, stored[0]).envelopes()
    nested_df.createOrReplaceTempView("nested")
    assert_same_rows(
        spark.sql(ticks.build_flatten_sql("nested")), ticks.flatten(nested_df)
    )
