import math

import duckdb
import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, capture_dir
from ticklane.llm import pivot_search, queries


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, x)), i)
            for i, x in candidates
            if i != query_id
        ]
        results += [
            (query_id, n, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_upper_bounds_prune_most_vectors_without_losing_recall():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (20, 16))
    vectors = centroids[rng.integers(0, 20, 4000)] + rng.integers(-9, 9, (4000, 16))
    table = pivot_search.PivotTable(np.arange(4000), vectors, n_pivots=24)
    for query in vectors[:30]:
        scores = vectors @ query
        assert (table.upper_bounds(query) >= scores).all()
        assert list(table.search(query, 5, -1)[0]) == list(
            np.argsort(-scores, stable=True)[:5]
        )
    assert table.n_scored < 0.2 * 30 * 4000


def test_top_k_handles_ties_duplicates_and_malformed_vectors_across_blocks(spark):
    valid = list(enumerate(np.random.default_rng(2).integers(-2, 3, (400, 2)).tolist()))
    valid += [
        (400, []),
        (401, [9]),
        (402, [1, 1, 7]),
        (403, [2**30 + 1, 2**30]),
        (401, [9]),
    ]
    valid += [(406, [0, 0, 2**40])]
    invalid = [(404, None), (405, [1, None]), (None, [50, 50])]
    vectors = make_df(spark, valid + invalid, "vec_id BIGINT, embedding ARRAY<BIGINT>")
    vectors = vectors.selectExpr("*", "1 AS id", "2 AS score")
    actual = pivot_search.top_k(
        vectors.filter("vec_id != 401"), vectors, 3, 4, block_rows=150
    )
    assert_same_rows(
        actual, brute_force_top_k([x for x in valid if x[0] != 401], valid, 3)
    )


def test_search_raises_only_on_score_overflow():
    def top_score(query: list, *vectors: list) -> list:
        table = pivot_search.PivotTable(
            np.arange(len(vectors)), np.array(vectors), n_pivots=2
        )
        return table.search(np.array(query), 1, -1)[1].tolist()

    assert top_score([2**40, 0], [3, 2**50], [2**23 - 1, 1], [-(2**40), 0]) == [
        2**63 - 2**40
    ]
    assert top_score([2.0, 1.0], [1e300, 0.0], [-1e300, 0.0], [1.0, 1.0]) == [2e300]
    with pytest.raises(OverflowError, match="long"):
        top_score([2**40, 0], [2**30 + 1, 2**30])
    with pytest.raises(OverflowError, match="double"):
        top_score([1e300], [1e300])


def test_large_norm_embeddings_are_valid_queries_and_candidates(spark, tmp_path):
    def search(rows: list[tuple]) -> list:
        vectors = make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
        vectors.write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        return queries.nearest_vectors(spark, str(tmp_path)).collect()

    rows = [(0, [2.0**54, 0.0]), (50, [1 / 256, 0.5]), (1, [math.nan, 1e30])]
    assert_same_rows(search(rows), [(0, 1, 50, 2**62), (50, 1, 0, 2**62)])
    with pytest.raises(Exception, match="vector 2 does not fit a long"):
        search([*rows, (2, [1e30, 0.0])])


def test_top_k_handles_floats_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [-0.25, 0.0]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    vectors = make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert_same_rows(
        pivot_search.top_k(vectors, vectors, 5),
        brute_force_top_k(rows[:2], rows[:2], 5),
    )
    assert pivot_search.top_k(vectors, vectors.limit(0), 5).collect() == []
    assert pivot_search.top_k(vectors.limit(0), vectors, 5).collect() == []


def test_nearest_vectors_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        path = f"{capture_dir('sf0.1')}/embeddings.parquet"
        connection.read_parquet(path).create_view("embeddings")
        expected = connection.sql(
            queries.sql_statement("nearest_vectors")
        ).to_arrow_table()
    actual = queries.nearest_vectors(spark, capture_dir("sf0.1")).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
