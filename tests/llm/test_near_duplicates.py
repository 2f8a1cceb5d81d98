import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    random_words,
    read_capture_rows,
    tokenize,
)
from tests.support import assert_same_rows, make_df, capture_dir
from ticklane.llm import linking, minhash, near_duplicates, queries
from ticklane.llm.minhash import Scheme
from ticklane.sources import scratch


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = tokenize(text)
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for current_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            x for shingle in shingles for x in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = clusters[current_id] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(current_id)
    min_ids = {doc_id: min(cluster) for doc_id, cluster in clusters.items()}
    return [
        (i, len(get_shingles(text)), min_ids.get(i), min_ids.get(i) == i)
        for i, text in rows
    ]


@pytest.mark.parametrize(
    "threshold, chunk_errors", [(0.8, 1), (0.85, 1), (0.7, 2), (0.9, 0)]
)
def test_signatures_within_the_radius_always_share_a_key(threshold, chunk_errors):
    scheme = Scheme.for_threshold(threshold, chunk_errors=chunk_errors)
    rng = random.Random(1)
    for _ in range(50):
        # The worst case spreads the errors evenly over the chunks.
        n_errors = Counter(error % scheme.n_chunks for error in range(scheme.radius))
        differences = [
            sum(
                1 << pos * scheme.bits
                for pos in rng.sample(range(scheme.chunk_length), n)
            )
            for n in (n_errors[chunk] for chunk in range(scheme.n_chunks))
        ]
        assert (scheme.symbols(np.array(differences)) > 0).sum() == scheme.radius
        assert any(not chunk & mask for chunk in differences for mask in scheme.masks())


def test_spark_hamming_distance_matches_numpy(spark):
    scheme = Scheme.for_threshold(0.85)
    rng = np.random.default_rng(1)
    sparse_signatures = np.bitwise_and.reduce(
        rng.integers(0, 2**60, (4, 50, scheme.n_chunks))
    )
    pairs = [(row, [0] * len(row)) for row in sparse_signatures.tolist()]
    actual_df = make_df(spark, pairs, "a ARRAY<LONG>, b ARRAY<LONG>").select(
        scheme.distance("a", "b")
    )
    assert [n for (n,) in actual_df.collect()] == list(
        (scheme.symbols(sparse_signatures) > 0).sum(axis=1)
    )


def test_distances_at_the_threshold_are_binomial():
    rng = random.Random(2)
    scheme = Scheme.for_threshold(0.8)
    unions = [random_words(rng, 100, 10**9) for _ in range(1000)]
    left_symbols, right_symbols = (
        scheme.symbols(
            scheme.signatures(minhash.compute_shingle_sets(pa.array(texts), 1))
        )
        for texts in (
            [" ".join(x[:90]) for x in unions],
            [" ".join(x[10:]) for x in unions],
        )
    )
    distances = (left_symbols != right_symbols).sum(axis=1)
    n = left_symbols.shape[1]
    assert distances.mean() == pytest.approx(0.2 * n, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * n, rel=0.2)
    assert distances.max() <= scheme.radius


def test_dense_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    shuffling_spark,
):
    rng = random.Random(3)
    base = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    long_doc = random_words(rng, 60_000)
    variants = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(70)]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    # This pair shares 8 of 10 distinct shingles, exactly meeting the Jaccard threshold.
    boundary_pair = [list("abcdefghijklm"), list("bcdefghijklmn")]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *chain,
            *boundary_pair,
            long_doc,
            long_doc[9:],
            *[base] * 30,
        ]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (None, "two words"), (-5, texts[0])]
    documents = make_df(shuffling_spark, rows, TEXT_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept"
    )
    actual_df = near_duplicates.find_duplicate_components(documents, block_rows=8)
    assert_same_rows(actual_df, brute_force_clusters(rows, 5, 80))


def test_star_shaped_cluster_needs_few_comparisons(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        is_hub = payloads.to_numpy() == 777

        def matches(index, candidates):
            n_comparisons.add(len(candidates))
            return is_hub[candidates] | is_hub[index]

        return matches

    members = spark.range(1000).selectExpr(
        "0L AS group", "id", "0.1d AS share", "100L AS n_blocks"
    )
    payloads = spark.range(1000).selectExpr("id", "id AS payload")
    links = linking.find_spanning_links(members, payloads, make_matcher, scratch.pin)
    assert links.filter("root = 777").distinct().count() == 999
    assert n_comparisons.value < 10_000


def test_captured_document_clusters_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_capture_rows("documents")]
    actual_df = queries.near_duplicate_groups(spark, capture_dir("sf0.01"))
    assert_same_rows(actual_df, brute_force_clusters(rows, 3, 85))
