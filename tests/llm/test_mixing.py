import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_capture_rows
from tests.support import assert_same_rows, make_df, capture_dir
from ticklane.llm import mixing, queries
from ticklane.llm.mixing import Mixture

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def assert_proportionate(schedule: list, weights: dict) -> None:
    counts, period = Counter(), sum(weights.values())
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[x] * period - w * n_slots) < period for x, w in weights.items()
        )


def sources_by_slot(spans: list) -> list:
    assignments = sorted(
        {(row.slot, row.source) for row in spans if row.slot is not None}
    )
    assert [slot for slot, _ in assignments] == list(range(len(assignments)))
    return [source for _, source in assignments]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_its_target_share(weight_values):
    weights = {str(i): weight for i, weight in enumerate(weight_values)}
    turns = list(Mixture(weights, 0).turns())
    assert all(turn.release <= turn.slot < turn.deadline for turn in turns)
    assert_proportionate([turn.source for turn in turns] * 2, weights)


def test_tempering_downsamples_only_large_sources_and_bounds_the_period():
    assert Mixture.tempered({"a": 90, "b": 29, "c": 1}) == Mixture(
        {"a": 60, "b": 29, "c": 1}, 90
    )
    large_mixture = Mixture.tempered({"a": 10**12, "b": 10**12, "c": 1})
    assert large_mixture.period <= mixing.MAX_PERIOD and large_mixture.n_slots > 10**12
    with pytest.raises(ValueError, match="positive"):
        Mixture({"a": 0}, 1)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12), st.integers(1, 50))
def test_splitting_a_cycle_into_periods_preserves_slot_assignments(
    weight_values, max_period
):
    mixture = Mixture(
        {str(i): weight for i, weight in enumerate(weight_values)}, sum(weight_values)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "MAX_PERIOD", max_period)
        concatenated_turns = [
            turn for period in mixture.periods() for turn in mixture.turns(period)
        ]
    assert concatenated_turns == list(mixture.turns())


def test_periods_are_exact_for_huge_weights(monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 500)
    mixture = Mixture({"a": 10**17 + 3, "b": 3 * 10**16, "c": 1}, 2000)
    concatenated_turns = [
        turn for period in mixture.periods() for turn in mixture.turns(period)
    ]
    assert concatenated_turns == list(islice(mixture.turns(), 2000))


def test_every_quota_is_met_over_many_periods(spark, monkeypatch):
    sizes = {"large": 400, "b": 59, None: 17, "c": 1}
    sources = Counter(sizes).elements()
    documents = make_df(
        spark, [(i, source, "x") for i, source in enumerate(sources)], SCHEMA
    )
    single_period_spans = mixing.interleave(
        documents, Mixture.tempered(sizes), block_size=1
    ).collect()
    monkeypatch.setattr(mixing, "MAX_PERIOD", 14)
    mixture = Mixture.tempered(sizes)
    spans = mixing.interleave(documents, mixture, block_size=1).collect()
    assert {row.source for row in spans if row.slot is None} == {"large"}
    schedule = sources_by_slot(spans)
    assert len(schedule) == mixture.n_slots and Counter(schedule) == sizes | {
        "large": 218
    }
    assert_proportionate(schedule, mixture.weights)
    assert_same_rows(spans, single_period_spans)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["b", "b", None, "unwanted"]
    rows = [(i, rng.choice(sources), "x" * rng.randrange(30)) for i in range(300)]
    return [
        *rows,
        rows[0],
        (None, "b", "xyz"),
        (300, "b", None),
        (301, "hot", "x" * 900),
    ]


def test_spans_cover_documents_and_blocks_regardless_of_partitioning(
    spark, shuffling_spark, odd_rows
):
    documents = make_df(spark, odd_rows, SCHEMA).selectExpr(
        "*", "1 AS slot", "2 AS size"
    )
    weights = {"hot": 5, "b": 3, None: 1}
    mixture = Mixture.longest(
        weights, mixing.count_blocks_per_source(documents, block_size=20)
    )
    spans = mixing.interleave(documents, mixture, block_size=20).collect()

    schedule = sources_by_slot(spans)
    assert len(schedule) == mixture.n_slots
    assert_proportionate(schedule, weights)
    actual_lengths = Counter()
    expected_lengths = Counter()
    block_sizes = defaultdict(int)
    for row in sorted(spans, key=lambda row: (row.offset, row.length)):
        assert row.offset == block_sizes[row.source, row.block]
        block_sizes[row.source, row.block] += row.length
        actual_lengths[row.doc_id] += row.length
    for doc_id, _, text in odd_rows:
        expected_lengths[doc_id] += len(text or "")
    assert dict(actual_lengths) == dict(expected_lengths)
    assert sum(size != 20 for size in block_sizes.values()) <= 4

    reversed_df = make_df(shuffling_spark, odd_rows[::-1], SCHEMA).repartition(5)
    assert_same_rows(mixing.interleave(reversed_df, mixture, block_size=20), spans)


def test_small_source_repeats_and_documents_follow_the_schedule(spark):
    rows = [(i, "rare" if i < 2 else "common", "x") for i in range(20)]
    documents = make_df(spark, rows, SCHEMA).selectExpr("*", "'mine' AS slot")
    spans = mixing.interleave(
        documents, Mixture({"rare": 1, "common": 2}, 18), None, 1, epochs=5
    )
    mixed_rows = mixing.order_by_mixture(documents, spans).collect()
    assert [row.source for row in mixed_rows] == ["common", "common", "rare"] * 6
    assert sorted(Counter(row.doc_id for row in mixed_rows).values()) == [1] * 12 + [
        3,
        3,
    ]
    assert {row[2:] for row in mixed_rows} == {("x", "mine")}


def test_mixture_spans_include_every_captured_document(spark):
    spans = queries.mixed_sources(spark, capture_dir("sf0.01")).collect()
    assert {row.doc_id for row in spans} == {
        row["doc_id"] for row in read_capture_rows("documents")
    }
    schedule = sources_by_slot(spans)
    assert_proportionate(schedule, Counter(schedule))
