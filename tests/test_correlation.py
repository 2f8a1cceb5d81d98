import random
from itertools import pairwise

from tests.support import (
    assert_same_rows,
    make_df,
    capture_dir,
    collect_rows,
    run_sql,
    tick,
)
from ticklane import plans, schemas
from ticklane.operators import correlation
from ticklane.operators.components import find_connected_components
from ticklane.sources.capture import Capture


def test_tiled_correlation_emits_each_pair_once(spark):
    data_dir = capture_dir("sf0.001")
    actual = correlation.compute_correlations(
        Capture(spark, data_dir).ticks(), block_symbols=4
    )
    assert_same_rows(
        actual, run_sql(data_dir, plans.get_sql_statements()["symbol_correlations"])
    )


def test_correlation_is_null_for_constant_returns_in_overlapping_hours(spark):
    doubling = [tick("A", hour * 3600, 2**hour) for hour in range(14)] + [
        tick("A", 14 * 3600, 1)
    ]
    oscillating = [tick("B", hour * 3600, 5 + hour % 3) for hour in range(14)]
    ticks_df = make_df(spark, doubling + oscillating, schemas.FLAT_TICK_SCHEMA)
    assert collect_rows(correlation.compute_correlations(ticks_df)) == [
        ("A", "B", 13, None)
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    star = [(777, leaf) for leaf in range(700, 800)]
    edges = make_df(
        spark, [*pairwise(chain), *star, (901, 900), (900, 901)], "a INT, b INT"
    )
    components = {0: range(1, 200), 700: range(701, 800), 900: [901]}
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert_same_rows(find_connected_components(edges), expected)
