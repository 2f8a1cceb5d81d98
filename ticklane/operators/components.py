"""Connected components using alternating large-star and small-star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.sources import scratch


def find_connected_components(
    pairs: DataFrame, materialize: scratch.MaterializeFn = scratch.pin
) -> DataFrame:
    """Map each node in a two-column edge list to the minimum node of its component.

    The minimum node itself has no row. ``materialize`` checkpoints the edges between iterations.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    ).filter("high != low")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours.

    Most edges of a large component soon share a ``low`` key, so the join is salted to avoid skew.
    """
    n_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("high"), n_salts))
    min_neighbours = (
        salted.select("low", "salt")
        .distinct()
        .join(_find_min_neighbours(edges, "low"), "low")
    )
    joined = salted.join(min_neighbours, ["low", "salt"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS busy")
    )
    return node_flags.filter("busy").isEmpty()
