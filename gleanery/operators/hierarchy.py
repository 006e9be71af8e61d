"""Traverse parent-child hierarchies of any depth, such as folder trees and reporting lines.

The operators use pointer jumping. Each pass self-joins the walks found so far, multiplying their length by
``JUMP_GROWTH_FACTOR``, so two passes reach a depth of 35 and eight passes a depth of over a million.
Rows are keyed by node, never by tree, so one huge tree partitions as evenly as many small ones. Walks grow at the
descendant end, so all joins in a pass share the same join keys; hot keys are counted once and salted.

``edges`` always has one row per ``node``, with a nullable ``parent``. A parent and its child must have equal
values in ``scope_cols``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    lit,
)

from gleanery.operators.sieve import BloomFilter
from gleanery.operators.skew import SaltedRows, salted_join_lookup
from gleanery.storage import materialize, materialize_with_metrics

JUMP_GROWTH_FACTOR = 6
_PASSES_PER_JUMP_LENGTH = 3 * JUMP_GROWTH_FACTOR

ROOTED = "rooted"
DETACHED = "detached"
CYCLE = "cycle"


def _init_walks(
    edges: DataFrame, scope_cols: Sequence[str], path_exprs: dict[str, Column]
) -> DataFrame:
    """Create a single-node walk for each node. A completed walk has a ``chain`` status and no ``next`` node."""
    return edges.select(
        *scope_cols,
        "node",
        expr("parent AS next"),
        expr(f"IF(parent IS NULL, '{ROOTED}', NULL) AS chain"),
        expr("node AS top"),
        expr("0 AS depth"),
        *(array(value).alias(name) for name, value in path_exprs.items()),
    )


def _extend_walks(
    walks: DataFrame,
    completed: Sequence[DataFrame],
    scope_cols: Sequence[str],
    path_cols: Sequence[str],
) -> DataFrame:
    """Extend each walk with the longest known walk from its ``next`` node, ``JUMP_GROWTH_FACTOR - 1`` times."""
    salted = SaltedRows.counting(walks, [*scope_cols, "next"], spread_by="node")
    extended = walks
    for _ in range(JUMP_GROWTH_FACTOR - 1):
        known_walks = reduce(DataFrame.union, completed, extended).selectExpr(
            *scope_cols,
            "node AS next",
            f"struct({', '.join(['next', 'chain', 'top', 'depth', *path_cols])}) AS above",
        )
        extended = salted.join(known_walks, "left").selectExpr(
            *scope_cols,
            "node",
            "above.next",
            f"coalesce(chain, IF(above IS NULL, '{DETACHED}', above.chain)) AS chain",
            "coalesce(above.top, top) AS top",
            "depth + coalesce(above.depth + 1, 0) AS depth",
            *(
                f"IF(above IS NULL, {name}, concat(above.{name}, {name})) AS {name}"
                for name in path_cols
            ),
        )
    return extended


def resolve_roots(
    edges: DataFrame, scope_cols: Sequence[str] = (), **path_exprs: Column
) -> DataFrame:
    """Resolve each node's topmost ancestor.

    ``chain`` is 'rooted' if the parent chain ends at a node with no parent, 'detached' if it ends at a node whose
    parent is missing, and 'cycle' if it never ends. ``top`` is that last node and ``depth`` is the distance to it.
    Each of ``path_exprs`` becomes an array of the expression's values from ``top`` down to the node. For
    'cycle' all of these are null, and a cycle of any length requires no extra pass.
    """
    walks = _init_walks(edges, scope_cols, path_exprs)
    completed: list[DataFrame] = []
    max_length = 1
    while True:
        max_length *= JUMP_GROWTH_FACTOR
        walks, metrics = materialize_with_metrics(
            _extend_walks(walks, completed, scope_cols, list(path_exprs)),
            open=expr("count_if(chain IS NULL)"),
            deepest=expr("max(IF(chain IS NULL, -1, depth))"),
        )
        completed.append(walks.filter("chain IS NOT NULL"))
        walks = walks.filter("chain IS NULL")
        # An incomplete acyclic walk would pass through one that completed at this pass's depth limit.
        if not metrics["open"] or metrics["deepest"] < max_length - 2:
            break
    cyclic_walks = walks.select(*scope_cols, "node", lit(CYCLE).alias("chain"))
    return (
        reduce(DataFrame.union, completed)
        .drop("next")
        .unionByName(cyclic_walks, allowMissingColumns=True)
    )


def resolve_lineage(
    edges: DataFrame, scope_cols: Sequence[str] = (), **path_exprs: Column
) -> DataFrame:
    """Return each node with ``line``, the path of distinct nodes from the last ancestor reached down to itself.

    Unlike ``resolve_roots``, this follows a cycle and stops just before revisiting a node. The ``path_exprs``
    arrays are aligned with ``line``.
    """
    path_exprs = {"line": col("node"), **path_exprs}
    walks = _init_walks(edges, scope_cols, path_exprs)
    cycle_trim_exprs = {name: expr(f"slice({name}, -met, met)") for name in path_exprs}
    cycle_trim_exprs["chain"] = expr(f"IF(met < size(line), '{CYCLE}', chain)")
    completed: list[DataFrame] = []
    while True:
        extended = _extend_walks(
            walks, completed, scope_cols, list(path_exprs)
        ).withColumn("met", expr("size(array_distinct(line))"))
        walks, metrics = materialize_with_metrics(
            extended.withColumns(cycle_trim_exprs).drop("met"),
            open=expr("count_if(chain IS NULL)"),
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, completed, walks).select(
                *scope_cols, "node", *path_exprs
            )
        completed.append(walks.filter("chain IS NOT NULL"))
        walks = walks.filter("chain IS NULL")


def _with_jump_targets(jumps: DataFrame) -> DataFrame:
    """Add ``stops``, an array of the ``node`` and the nodes it reaches in up to ``JUMP_GROWTH_FACTOR`` jumps."""
    salted = SaltedRows.counting(jumps, ["jump"], spread_by="node")
    extended = jumps.withColumn("stops", _initial_jump_targets())
    for _ in range(JUMP_GROWTH_FACTOR - 1):
        joined = salted.join(extended.selectExpr("node AS jump", "stops"), "left")
        extended = joined.withColumn(
            "stops",
            coalesce(array_prepend("stops", col("node")), _initial_jump_targets()),
        )
    return extended


def _initial_jump_targets() -> Column:
    return expr("IF(jump IS NULL, array(node), array(node, jump))")


def with_ancestors(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct ``node`` values of ``seeds`` and all their ancestors, including nonexistent nodes.

    Each pass shuffles only the edges of the frontier. The jump length grows periodically to handle deep chains.
    """
    jumps = edges.selectExpr("node", "parent AS jump")
    seed_node = col("node").cast(edges.schema["node"].dataType)
    visited = frontier = materialize(seeds.select(seed_node).dropna().distinct())
    for pass_number in count(1):
        frontier_jumps = (
            BloomFilter(frontier, "node")
            .passing(jumps, "node")
            .join(frontier, "node", "semi")
        )
        candidates = (
            frontier_jumps.selectExpr("jump AS node", "true AS is_new")
            .union(visited.selectExpr("node", "false"))
            .dropna()
        )
        visited, metrics = materialize_with_metrics(
            candidates.groupBy("node").agg(bool_and("is_new").alias("is_new")),
            new=count_if("is_new"),
        )
        if not metrics["new"]:
            return visited.select("node")
        frontier = visited.filter("is_new")
        if pass_number % _PASSES_PER_JUMP_LENGTH == 0:
            extended = _with_jump_targets(jumps).selectExpr(
                "node", f"get(stops, {JUMP_GROWTH_FACTOR}) AS jump"
            )
            jumps, frontier = materialize(extended), visited


def _find_cycle_leaders(cycle_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its cycle as ``leader``. All edges must lie on cycles."""
    walks = cycle_edges.selectExpr(
        "node", "parent AS jump", "node AS leader", "false AS around"
    )
    while True:
        known_walks = walks.selectExpr(
            "node AS jump", "jump AS further", "leader AS rival"
        )
        for _ in range(JUMP_GROWTH_FACTOR - 1):
            # A walk that revisits its minimum node has traversed the whole cycle.
            walks = walks.join(known_walks, "jump").selectExpr(
                "node",
                "further AS jump",
                "least(leader, rival) AS leader",
                "around OR leader = rival AS around",
            )
        walks, metrics = materialize_with_metrics(
            walks, open=expr("count_if(NOT around)")
        )
        if not metrics["open"]:
            return walks.select("node", "leader")


def aggregate_subtrees(edges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each ``node`` and all its descendants, counting each node once.

    Each pass propagates partial sums up along the jumps. A node stays one row, however many ancestors it has.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    totals = edges.selectExpr("node", "parent AS jump", "0L AS height", *value_cols)
    stride = 1
    while True:
        walks = _with_jump_targets(totals)
        contributions = walks.selectExpr(
            "* EXCEPT (node)",
            f"posexplode(slice(stops, 1, {JUMP_GROWTH_FACTOR})) AS (jumps, node)",
        )
        aggregated = contributions.groupBy("node").agg(
            expr("bool_or(jumps = 0) AS present"),
            expr(f"max(IF(jumps = 0, get(stops, {JUMP_GROWTH_FACTOR}), NULL)) AS jump"),
            expr(f"max(height + jumps * {stride}L) AS height"),
            *sum_exprs,
        )
        stride *= JUMP_GROWTH_FACTOR
        # Unless it is on a cycle, a node at this pass's height limit has a descendant one short of the limit.
        at_limit = col("height") == stride - 1
        one_below_limit = col("height") == stride - 2
        totals, metrics = materialize_with_metrics(
            aggregated.filter("present").drop("present"),
            at_limit=count_if(at_limit),
            just_short=count_if(one_below_limit),
        )
        if not metrics["at_limit"]:
            return totals.select("node", *value_cols)
        if not metrics["just_short"]:
            return _with_cycle_totals(
                edges, totals.filter(~at_limit).select("node", *value_cols), value_cols
            )


def _with_cycle_totals(
    edges: DataFrame, acyclic_totals: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Append the cycle nodes to ``acyclic_totals``. Each gets the total of its cycle and all attached subtrees."""
    cycle_edges = edges.join(acyclic_totals, "node", "anti")
    leaders = _find_cycle_leaders(cycle_edges)
    child_totals = (
        edges.select("node", "parent")
        .join(acyclic_totals, "node")
        .selectExpr("parent AS node", *value_cols)
    )
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    node_totals = (
        cycle_edges.select("node", *value_cols)
        .union(child_totals)
        .groupBy("node")
        .agg(*sum_exprs)
    )
    cycle_totals = node_totals.join(leaders, "node").groupBy("leader").agg(*sum_exprs)
    return acyclic_totals.union(
        salted_join_lookup(leaders, cycle_totals, "leader", spread_by="node").select(
            "node", *value_cols
        )
    )
