"""Exact top-k inner product search, using a pivot table to prune most comparisons.

By the triangle inequality, a candidate is at least ``|d(q, p) - d(x, p)|`` from a query for every
pivot p. The largest of these gives an upper bound on the inner product, since ``2 q.x`` equals
``|q|^2 + |x|^2 - d(q, x)^2``. Candidates are scored in descending order of upper bound, until no
bound reaches the k-th best score. See Micó et al. on LAESA (Pattern Recognition Letters, 1994).

Queries and candidates are hash-partitioned into blocks by id, and each task processes one block of
each. Neither side has to fit in memory, and identical vectors do not create a hot key.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

N_PIVOTS = 32
BLOCK_ROWS = 8192

# The inner product of two integer vectors fits in a long if the product of their norms is below this.
_MAX_SAFE_PRODUCT = 2.0**62
# Bounds are widened by this relative tolerance, which far exceeds their floating-point error.
_PRUNING_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = N_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Both inputs
    need ``vec_id`` and an ``embedding`` array; other columns are ignored. Scores are exact longs if
    both embeddings have integer types, and doubles otherwise. A query never matches its own id,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.

    Rows are skipped if their id or vector is null, or a component is null or non-finite. All other
    vectors are searched regardless of magnitude; a top score that overflows its type raises an
    error. Shorter vectors are zero-padded. Duplicate candidates get consecutive ranks, and queries
    with the same id share one result list.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def group_by_tile(df: DataFrame, query_block: str, candidate_block: str):
        block_exprs = (
            f"{query_block} AS query_block",
            f"{candidate_block} AS candidate_block",
        )
        return df.selectExpr("*", *block_exprs).groupBy(
            "query_block", "candidate_block"
        )

    hash_block_sql = "pmod(xxhash64(id), {})"
    all_blocks_sql = "explode(sequence(0L, {} - 1))"
    tile_results = (
        group_by_tile(
            queries,
            hash_block_sql.format(n_query_blocks),
            all_blocks_sql.format(n_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                candidates,
                all_blocks_sql.format(n_query_blocks),
                hash_block_sql.format(n_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k, n_pivots
            ),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class PivotTable:
    """An index of vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(np.float64)
        self._squares = np.einsum("ij,ij->i", points, points)
        self._slack = _PRUNING_TOLERANCE * self._squares.max()
        pivot_indices = []
        pivot_distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(n_pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            pivot_distances.append(
                _euclidean_distances(points, points[pivot_indices[-1]])
            )
            min_distances = np.minimum(min_distances, pivot_distances[-1])
        self._pivots = points[pivot_indices]
        self._table = np.array(pivot_distances)
        self.n_scored = 0

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with the query."""
        point = query.astype(np.float64)
        distance_bounds = np.zeros(len(self._ids))
        abs_diff = np.empty(len(self._ids))
        with np.errstate(over="ignore", invalid="ignore"):
            for pivot_distances, query_distance in zip(
                self._table, _euclidean_distances(self._pivots, point)
            ):
                np.abs(
                    np.subtract(pivot_distances, query_distance, out=abs_diff),
                    out=abs_diff,
                )
                np.maximum(distance_bounds, abs_diff, out=distance_bounds)
            squared_norm = point @ point
            bounds = (self._squares + squared_norm - distance_bounds**2) / 2 + (
                self._slack + _PRUNING_TOLERANCE * squared_norm
            )
        return np.where(np.isfinite(bounds), bounds, np.inf)

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, best first, excluding ``query_id``."""
        bounds = self.upper_bounds(query)
        remaining = np.argsort(-bounds)
        remaining = remaining[self._ids[remaining] != query_id]
        ids, scores, batch_size = (
            self._ids[:0],
            np.empty(0, self._vectors.dtype),
            16 * k,
        )
        while len(remaining):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = 2 * batch_size
            self.n_scored += len(batch)
            ids = np.concatenate([ids, self._ids[batch]])
            scores = np.concatenate([scores, self._scores(batch, query)])
            if len(scores) >= k:
                # Keep candidates whose bound equals the k-th score: they may tie and have a smaller id.
                kth_score = np.partition(scores, -k)[-k]
                ids, scores = ids[scores >= kth_score], scores[scores >= kth_score]
                remaining = remaining[bounds[remaining] >= float(kth_score)]
        top_indices = np.lexsort((ids, -scores))[:k]
        if scores.dtype == object and not all(
            -(2**63) <= x < 2**63 for x in scores[top_indices]
        ):
            raise OverflowError(f"a score of vector {query_id} does not fit a long")
        return ids[top_indices], scores[top_indices].astype(self._vectors.dtype)

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products for ``indices``, using Python ints if a long might overflow."""
        vectors = self._vectors[indices]
        scores = np.einsum("ij,j->i", vectors, query)
        if scores.dtype.kind == "f":
            if not np.isfinite(scores).all():
                raise OverflowError("a score does not fit a double")
        elif (
            np.sqrt(self._squares[indices].max()) * np.linalg.norm(query)
            >= _MAX_SAFE_PRODUCT
        ):
            return vectors.astype(object) @ query.astype(object)
        return scores


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Cast embeddings to ``numeric_type`` and keep rows with a non-null id and a finite vector.

    Null, infinite and NaN components all fail the comparison with infinity.
    """
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    vectors = df.selectExpr(
        "bigint(vec_id) AS id", f"cast(embedding AS array<{numeric_type}>) AS vector"
    )
    return vectors.filter(F.col("id").isNotNull() & is_finite)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_pivots: int
) -> pa.Table:
    vectors = _to_padded_matrix(queries["vector"], candidates["vector"])
    query_ids = queries["id"].to_numpy()
    columns = {
        "query_id": [query_ids[:0]],
        "vec_id": [query_ids[:0]],
        "score": [vectors.flat[:0]],
    }
    if len(queries) and len(candidates) and k > 0:
        pivot_table = PivotTable(
            candidates["id"].to_numpy(), vectors[len(queries) :], n_pivots
        )
        for query_id, query in zip(query_ids, vectors):
            ids, scores = pivot_table.search(query, k, query_id)
            columns["query_id"].append(np.full(len(ids), query_id))
            columns["vec_id"].append(ids)
            columns["score"].append(scores)
    return pa.table({name: np.concatenate(chunks) for name, chunks in columns.items()})


def _to_padded_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors from all columns into a matrix, zero-padding them to the same length."""
    lengths = np.concatenate(
        [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    )
    values = np.concatenate(
        [pc.list_flatten(vectors).to_numpy() for vectors in columns]
    )
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
