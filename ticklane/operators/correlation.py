"""Pairwise correlations between symbols, based on hourly log returns.

A self-join would produce a row per symbol pair per hour. Instead, each symbol's returns are
collected into a vector, vectors are hash-partitioned into blocks, and each task computes one tile
of the correlation matrix from two blocks. Only the final correlations are emitted as rows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.numbers import log_return
from ticklane.operators import ticks
from ticklane.operators.components import find_connected_components
from ticklane.sources import scratch

MIN_SHARED_HOURS = 12
LINK_CORRELATION = 0.6
BLOCK_SYMBOLS = 128

_PAIR_SCHEMA = "symbol_a STRING, symbol_b STRING, n_hours BIGINT, correlation DOUBLE"


def build_return_vectors(ticks_df: DataFrame) -> DataFrame:
    """Collect each symbol's non-null hour-over-hour log returns and their hours into arrays.

    A vector has one entry per hour, so its length does not grow with tick volume.
    """
    hour = F.floor(F.unix_seconds("ts") / times.HOUR.total_seconds()).alias("hour")
    prev_hour_window = Window.partitionBy("symbol").orderBy("hour").rangeBetween(-1, -1)
    return (
        ticks.filter_priced(ticks_df)
        .groupBy("symbol", hour)
        .agg(F.expr("max(struct(ts, close_24h)).close_24h AS close"))
        .withColumn("value", log_return(F.max("close").over(prev_hour_window), "close"))
        .groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(hour, value)) FILTER (WHERE value IS NOT NULL) AS points"
            )
        )
        .selectExpr("symbol", "points.hour AS hours", "points.value AS returns")
    )


def compute_correlations(
    ticks_df: DataFrame,
    min_hours: int = MIN_SHARED_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute each pair's Pearson correlation over shared hours; null if either side is constant."""
    return _correlate_pairs(
        scratch.pin(build_return_vectors(ticks_df)), min_hours, None, block_symbols
    )


def find_comoving_groups(
    ticks_df: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Group symbols into connected components linked by correlations of at least ``threshold``."""
    vectors = scratch.pin(build_return_vectors(ticks_df))
    edges = scratch.pin(
        _correlate_pairs(vectors, min_hours, threshold, BLOCK_SYMBOLS).select(
            "symbol_a", "symbol_b"
        )
    )
    degrees = edges.selectExpr("explode(array(symbol_a, symbol_b)) AS symbol").groupBy(
        "symbol"
    )
    members = (
        vectors.select("symbol")
        .join(
            find_connected_components(edges).toDF("symbol", "group_symbol"),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return (
        members.join(degrees.count(), "symbol", "left")
        .join(group_sizes, "group_symbol")
        .selectExpr(
            "symbol", "group_symbol", "group_size", "coalesce(count, 0) AS n_links"
        )
    )


def _correlate_pairs(
    vectors: DataFrame, min_hours: int, threshold: float | None, block_symbols: int
) -> DataFrame:
    eligible = vectors.where(F.size("hours") >= min_hours)
    n_blocks = max(1, math.ceil(eligible.count() / block_symbols))
    n_tiles = n_blocks * (n_blocks + 1) // 2
    tiles = (
        eligible.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS partner")
        .withColumn("tile_row", F.least("block", "partner"))
        .withColumn("tile_col", F.greatest("block", "partner"))
        # Tiles are small but CPU-heavy, so set the partition count to prevent AQE coalescing.
        .repartition(
            min(n_tiles, 4 * vectors.sparkSession.sparkContext.defaultParallelism),
            "tile_row",
            "tile_col",
        )
        .groupBy("tile_row", "tile_col")
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_hours, threshold)

    return tiles.applyInPandas(correlate, _PAIR_SCHEMA)


def _correlate_tile(
    tile: pd.DataFrame, min_hours: int, threshold: float | None
) -> pd.DataFrame:
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    blocks = tile["block"].to_numpy()
    hours = np.unique(np.concatenate(tile["hours"].to_list()))
    returns = np.full((len(tile), len(hours)), np.nan)
    for row, symbol_hours, values in zip(returns, tile["hours"], tile["returns"]):
        row[np.searchsorted(hours, symbol_hours)] = values
    observed = ~np.isnan(returns)
    n_shared = observed.astype(float) @ observed.T.astype(float)
    on_diagonal = tile["tile_row"].iloc[0] == tile["tile_col"].iloc[0]
    pair_mask = np.triu(
        (n_shared >= min_hours) & (on_diagonal | (blocks[:, None] != blocks)), k=1
    )
    corr_matrix = np.full(pair_mask.shape, np.nan)
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        corr_matrix[i, pair_mask[i]] = _pearson(returns[i], returns[pair_mask[i]])
    a, b = np.nonzero(pair_mask if threshold is None else corr_matrix >= threshold)
    return pd.DataFrame(
        {
            "symbol_a": symbols[a],
            "symbol_b": symbols[b],
            "n_hours": n_shared[a, b].astype(np.int64),
            "correlation": corr_matrix[a, b],
        }
    )


def _pearson(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Correlate a vector with each row of a matrix, using pairwise-complete observations."""
    mask = ~np.isnan(vector + matrix)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract an observed value first so that a constant row becomes exactly zero.
        values = np.broadcast_to(values, mask.shape)
        values = values - np.take_along_axis(
            values, mask.argmax(axis=1)[:, None], axis=1
        )
        return np.where(
            mask, values - values.mean(axis=1, where=mask, keepdims=True), 0
        )

    x, y = demean(vector), demean(matrix)
    norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.clip(
        (x * y).sum(axis=1) / np.where(norm_product > 0, norm_product, np.nan), -1, 1
    )
