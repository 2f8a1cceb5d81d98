"""Gram matrix aggregation, providing the sufficient statistics for a linear fit."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def product_sums(terms: Sequence[str], weight: str = "1D") -> Column:
    """Aggregate the weighted sums of all pairwise products of SQL ``terms`` into one array."""
    pairs = combinations_with_replacement(terms, 2)
    sums = (f"coalesce(sum({weight} * {a} * {b}), 0)" for a, b in pairs)
    return F.expr(f"array({', '.join(sums)})")


def to_symmetric_matrix(sums: Sequence[float]) -> np.ndarray:
    """Expand the upper triangle returned by ``product_sums`` into a symmetric matrix."""
    size = math.isqrt(2 * len(sums))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums
    return upper + np.triu(upper, 1).T
