import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from gleanery.operators import load_order
from gleanery.operators.hierarchy import (
    resolve_roots,
    resolve_lineage,
    aggregate_subtrees,
    with_ancestors,
)
from gleanery.operators.load_order import compute_load_levels
from gleanery.operators.skew import SaltedRows
from tests.support import assert_same_rows, collect_as_dicts, create_dataframe


def create_links_df(spark, parents):
    return create_dataframe(spark, list(parents.items()), "node int, parent int")


def trace_ancestors(node, parents):
    """Return the path from a node (inclusive) up through its ancestors, and the parent where traversal stops."""
    visited = {}
    while node in parents and node not in visited:
        visited[node] = node = parents[node]
    return list(visited), node


def expected_ancestry(parents):
    for node in parents:
        path, last_parent = trace_ancestors(node, parents)
        if last_parent in parents:
            yield node, "cycle", None, None, None
        else:
            yield node, "rooted" if last_parent is None else "detached", path[-1], len(
                path
            ) - 1, path[::-1]


def generate_random_hierarchy(seed):
    """Generate random parent links with roots, missing parents, cycles and a long chain.

    About a third of the randomly linked nodes share one parent to simulate skew.
    """
    rng = random.Random(seed)
    parents = {
        node: rng.choice([0, 0, None, *rng.choices(range(420), k=3)])
        for node in range(400)
    }
    parents |= {node: node - 1 for node in range(1001, 1250)} | {1000: 5}
    return (
        parents
        | {node: node + 1 for node in range(2000, 2060)}
        | {2060: 2010, 3000: 3000}
    )


@pytest.mark.parametrize("length", [5, 6, 7, 35, 36, 37])
@pytest.mark.parametrize("top_parent", [None, -1])
def test_chains_ending_at_iteration_boundary_are_not_flagged_as_cycles(
    spark, length, top_parent
):
    parents = {0: top_parent, 99: 99} | {node: node - 1 for node in range(1, length)}
    assert_same_rows(
        resolve_roots(create_links_df(spark, parents), line=col("node")),
        expected_ancestry(parents),
    )


def test_resolve_roots_matches_reference(spark, many_partitions):
    parents = generate_random_hierarchy(1)
    assert_same_rows(
        resolve_roots(create_links_df(spark, parents), line=col("node")),
        expected_ancestry(parents),
    )


def test_resolve_roots_handles_long_chain_and_long_cycle(spark):
    size = 50_000
    chain_df = spark.range(size).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    cycle_df = spark.range(size).selectExpr(
        f"id + {size} AS node", f"(id + 1) % {size} + {size} AS parent"
    )
    result_df = (
        resolve_roots(chain_df.union(cycle_df))
        .groupBy("chain", "top", expr("depth = node"))
        .count()
    )
    assert_same_rows(
        result_df, [("rooted", 0, True, size), ("cycle", None, None, size)]
    )


@pytest.fixture
def rows_per_task(spark, many_partitions, monkeypatch):
    """Record the output row count per task for every salted join, with adaptive query execution disabled."""
    counts, original_join = [], SaltedRows.join

    def recording_join(*args):
        joined_df = original_join(*args)
        counts.extend(
            row["count"]
            for row in collect_as_dicts(joined_df.groupBy(spark_partition_id()).count())
        )
        return joined_df

    monkeypatch.setattr(SaltedRows, "join", recording_join)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield counts
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_skewed_parent_and_grandparent_keys_are_spread_across_tasks(
    spark, rows_per_task
):
    parent_expr = "CASE WHEN id = 0 THEN NULL WHEN id < 30000 THEN 0 ELSE id % 500 + 1 END AS parent"
    links_df = spark.range(60_000).selectExpr("id AS node", parent_expr, "1 AS amount")
    assert_same_rows(
        resolve_roots(links_df).groupBy("top", "depth").count(),
        [(0, 0, 1), (0, 1, 29_999), (0, 2, 30_000)],
    )
    totals_df = aggregate_subtrees(links_df, ["amount"]).groupBy("amount").count()
    assert_same_rows(totals_df, [(60_000, 1), (61, 500), (1, 59_499)])
    assert max(rows_per_task) < 15_000


def test_resolve_lineage_traverses_cycles_once(spark, many_partitions):
    parents = generate_random_hierarchy(2)
    paths = {node: trace_ancestors(node, parents)[0][::-1] for node in parents}
    expected = [
        (node, path, [ancestor % 2 for ancestor in path])
        for node, path in paths.items()
    ]
    assert_same_rows(
        resolve_lineage(create_links_df(spark, parents), parity=expr("node % 2")),
        expected,
    )


@pytest.mark.parametrize(
    "height",
    [None, 4, 5, 6],
    ids=lambda height: f"chain {height}" if height else "tangle",
)
def test_aggregate_subtrees_counts_each_descendant_once(spark, height):
    parents = (
        {node: node - 1 for node in range(height + 1)} | {8: 9, 9: 8}
        if height
        else generate_random_hierarchy(5)
    )
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(trace_ancestors(node, parents)[0], node + 1))
    links_df = create_links_df(spark, parents).withColumn("amount", expr("node + 1"))
    assert_same_rows(aggregate_subtrees(links_df, ["amount"]), expected.items())


@pytest.mark.parametrize("seeds", [[], [1249, 1249, None], [2000, 7, 1003, 9999]])
def test_with_ancestors_returns_seeds_and_their_ancestors(spark, seeds):
    parents = generate_random_hierarchy(3)
    traversals = [trace_ancestors(seed, parents) for seed in seeds]
    expected = {
        (node,)
        for path, last_parent in traversals
        for node in (*path, last_parent)
        if node is not None
    }
    assert_same_rows(
        with_ancestors(
            create_links_df(spark, parents),
            create_dataframe(spark, [(s,) for s in seeds], "node int"),
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [10**6, 50], ids=["one block", "three blocks"])
def test_load_level_equals_longest_dependency_path(spark, block_size):
    rng = random.Random(4)
    dependencies = {node: {node - 1, rng.randrange(node)} for node in range(1, 60)} | {
        0: set()
    }
    dependencies |= {
        node: set(rng.choices(range(node), k=2)) for node in range(60, 120)
    }
    dependencies |= {200: {201, 99}, 201: {202, 98}, 202: {200, 97}, 203: {9, 201}}

    @cache
    def expected_level(node):
        return (
            None
            if node >= 200
            else max((expected_level(dep) + 1 for dep in dependencies[node]), default=0)
        )

    rows = [
        ("big", str(node), str(dep))
        for node, deps in dependencies.items()
        for dep in (*deps, node, "absent")
    ]
    columns_df = create_dataframe(
        spark,
        [*rows, ("small", "5", "4"), ("small", "6", "5")],
        "source_id string, collection_name string, target_collection string",
    )
    expected = [
        ("big", str(node), len(deps), expected_level(node))
        for node, deps in dependencies.items()
    ]
    assert_same_rows(
        compute_load_levels(columns_df, block_size),
        [*expected, ("small", "5", 0, 0), ("small", "6", 1, 1)],
    )


def test_load_levels_split_dense_graph_into_multiple_blocks(spark, monkeypatch):
    choice_dfs = []
    original_choices = load_order._choices

    def recording_choices(*args):
        choice_dfs.append(original_choices(*args))
        return choice_dfs[-1]

    monkeypatch.setattr(load_order, "_choices", recording_choices)
    previous_layer_expr = (
        "explode(sequence(id div 400 * 400 - 400, id div 400 * 400 - 1)) AS target"
    )
    columns_df = (
        spark.range(1_200)
        .selectExpr("id", previous_layer_expr)
        .selectExpr(
            "'dense' AS source_id",
            "string(id) AS collection_name",
            "string(target) AS target_collection",
        )
    )
    expected = [
        ("dense", str(node), 400 if node >= 400 else 0, node // 400)
        for node in range(1_200)
    ]
    assert_same_rows(compute_load_levels(columns_df), expected)
    assert not choice_dfs[0].filter("leaves_block").isEmpty()


def test_load_levels_handle_long_chain_with_transitive_edges(spark):
    targets_expr = "explode(array(id - 1, pmod(xxhash64(id), id + 1))) AS target"
    columns_df = (
        spark.range(120_000)
        .selectExpr("id", targets_expr)
        .selectExpr(
            "'big' AS source_id",
            "reverse(string(id)) AS collection_name",
            "reverse(string(target)) AS target_collection",
        )
    )
    assert (
        compute_load_levels(columns_df)
        .filter("load_level = int(reverse(collection_name))")
        .count()
        == 120_000
    )
