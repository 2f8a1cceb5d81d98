"""Link matching members within groups of any size without enumerating all pairs.

Only connectivity matters, so each task emits one link per member it connects. Groups too large for
a single task are partitioned into blocks and processed in three steps:

1. Link each block independently. The member with the most matches becomes the group's hub.
2. Link each block together with the hub. In a large group of near-duplicates this attaches almost
   every member to the hub, and attached members never need to be compared with each other.
3. Compare each block of unattached members with every block in the group, two blocks per task.

After these steps, every pair has been compared or is known to be connected, for any block size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.llm.joins import lookup_join
from ticklane.sources.scratch import MaterializeFn

# Takes a member index and candidate indices, and returns a boolean mask of matching candidates.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.Array], MatchFn]

_LINK_SCHEMA = "group long, id long, root long, via long"


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: MatcherFactory,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return (id, root) links with the same connected components as all within-group matches.

    ``members`` is a materialized table of ``group``, ``id``, ``share`` (the fraction of a block the
    member occupies) and the group's ``n_blocks``. ``payloads`` maps each id to its ``payload``, and
    ``matcher_factory`` builds a match function for a task's payloads.
    """

    def link_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.select("group", "tile", "id", "attached").join(
            payloads, "id"
        )
        by_tile = tiles.groupBy("group", "tile")
        return materialize(
            by_tile.applyInArrow(
                lambda tile: _link_tile(tile, matcher_factory), _LINK_SCHEMA
            )
        )

    block_expr = "pmod(xxhash64(id), n_blocks)"
    block_links = link_tiles(
        members.selectExpr("*", "false AS attached", f"{block_expr} AS tile")
    )
    large_groups = members.filter("n_blocks > 1")
    if large_groups.isEmpty():
        return block_links.select("id", "root")

    hub_candidates = (
        block_links.select("group", "via")
        .union(large_groups.select("group", "id"))
        .groupBy("group", "via")
    )
    hub = F.max_by("via", F.struct("count", "via")).alias("hub")
    large_groups = lookup_join(
        large_groups,
        materialize(hub_candidates.count().groupBy("group").agg(hub)),
        "group",
    )
    tiles_expr = f"if(id = hub, sequence(0, n_blocks - 1), array({block_expr}))"
    hub_links = link_tiles(
        large_groups.selectExpr(
            "*", "id = hub AS attached", f"explode({tiles_expr}) AS tile"
        )
    )

    is_attached = F.expr("coalesce(root, id) = hub")
    large_groups = materialize(
        large_groups.join(hub_links, ["group", "id"], "left").withColumn(
            "attached", is_attached
        )
    )
    remaining_links = link_tiles(
        _assign_unattached_blocks_to_tiles(large_groups, materialize)
    )
    return block_links.union(hub_links).union(remaining_links).select("id", "root")


def _assign_unattached_blocks_to_tiles(
    members: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Number unattached blocks first, then pair each with itself and every later block as tiles."""
    block_counts = members.groupBy("group").agg(
        F.expr("ceil(sum(if(attached, 0, share))) AS n_loose"),
        F.expr("ceil(sum(if(attached, share, 0))) AS n_attached"),
    )
    block_expr = "if(attached, n_loose + pmod(xxhash64(id), n_attached), pmod(xxhash64(id), n_loose))"
    partners_expr = "sequence(0, n_loose + if(attached, 0, n_attached) - 1)"
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return (
        lookup_join(
            members, materialize(block_counts.filter("n_loose > 0")), "group", "inner"
        )
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr("group", "id", "attached", f"{tile_expr} AS tile")
    )


def _link_tile(tile: pa.Table, matcher_factory: MatcherFactory) -> pa.Table:
    tile = tile.sort_by([("attached", "descending"), ("id", "ascending")])
    n_attached = int(tile["attached"].to_numpy().sum())
    ids = tile["id"].to_numpy()
    roots, parents = ids[
        _find_components(
            len(ids), n_attached, matcher_factory(tile["payload"].combine_chunks())
        )
    ]
    links = pa.table({"group": tile["group"], "id": ids, "root": roots, "via": parents})
    return links.filter(roots != ids)


def _find_components(n_members: int, n_attached: int, match_fn: MatchFn) -> np.ndarray:
    """Find connected components and return each member's root and parent in the traversal.

    The first ``n_attached`` members are treated as already connected.
    """
    forest = np.tile(np.arange(n_members), (2, 1))
    unvisited = np.arange(n_members)
    (roots, parents), n_seeds = forest, max(1, n_attached)
    while len(unvisited):
        frontier = unvisited[:n_seeds].tolist()
        unvisited = unvisited[n_seeds:]
        roots[frontier] = root = frontier[0]
        while frontier and len(unvisited):
            node = frontier.pop()
            is_match = match_fn(node, unvisited)
            matched = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[matched], parents[matched] = root, node
            frontier += matched.tolist()
        n_seeds = 1
    return forest
