"""Derive the load order of each source's collections from their foreign keys.

A collection's level is the length of its longest dependency chain, and chains never cross sources. Each pass
sorts a source by its current levels and splits it into blocks, bounded by both collection and reference count.
Within a block, a task picks the dependency that gives each collection its longest chain; those chains are then
measured across blocks by pointer jumping. Levels never decrease, and a source has converged once no chain crosses a
block boundary or no level increases.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, count_if, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.operators.frames import union_all
from gleanery.operators.hierarchy import resolve_roots
from gleanery.operators.numbering import add_prefix_sums
from gleanery.operators.skew import salted_join_lookup
from gleanery.session import register_pickle_by_value
from gleanery.storage import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

COLLECTIONS_PER_BLOCK = 2**17
REFERENCES_PER_BLOCK = 2**18

_ROWS_PER_BATCH = 10_000
_INFINITE_LEVEL = 2**31 - 1
_COLLECTION_KEY = ["source_id", "node"]
_LEVELS_SCHEMA = pa.schema(
    {
        "source_id": pa.string(),
        "node": pa.string(),
        "depends_on": pa.int32(),
        "level": pa.int32(),
        "parent": pa.string(),
        "rose": pa.bool_(),
        "leaves_block": pa.bool_(),
    }
)


def _compute_block_levels(block: Iterable[dict]) -> Iterator[tuple]:
    """Compute a block's levels in topological order, treating the levels of collections outside it as fixed."""
    rows = {row["node"]: row for row in block}
    dependents = defaultdict(list)
    pending_deps = {}
    longest_chain = {}
    for node, row in rows.items():
        pending_deps[node] = {
            dep["parent"] for dep in row["needs"] if dep["parent"] in rows
        }
        for parent in pending_deps[node]:
            dependents[parent].append(node)
        longest_chain[node] = max(
            ((dep["level"] + 1, dep["parent"]) for dep in row["needs"]),
            default=(0, None),
        )
    ready = [node for node in rows if not pending_deps[node]]
    for parent in ready:
        for node in dependents[parent]:
            longest_chain[node] = max(
                longest_chain[node], (longest_chain[parent][0] + 1, parent)
            )
            pending_deps[node].remove(parent)
            if not pending_deps[node]:
                ready.append(node)
    for node, row in rows.items():
        level, parent = (
            (_INFINITE_LEVEL, min(pending_deps[node]))
            if pending_deps[node]
            else longest_chain[node]
        )
        level = min(level, _INFINITE_LEVEL)
        has_external_dep = any(dep["parent"] not in rows for dep in row["needs"])
        yield row["source_id"], node, len(row["needs"]), level, parent, level > row[
            "level"
        ], has_external_dep


def _compute_level_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("source_id", "block"),
    )
    results = (result for _, block in blocks for result in _compute_block_levels(block))
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*rows)], _LEVELS_SCHEMA)


def _choices(
    levels: DataFrame, references: DataFrame, block_size: int, block_references: int
) -> DataFrame:
    parent_levels = salted_join_lookup(
        references,
        levels.toDF("source_id", "parent", "level"),
        ["source_id", "parent"],
        "node",
    )
    dependencies = parent_levels.groupBy(_COLLECTION_KEY).agg(
        collect_list(struct("parent", "level")).alias("needs")
    )
    with_counts = levels.join(
        references.groupBy(_COLLECTION_KEY).count(), _COLLECTION_KEY, "left"
    )
    with_offsets = add_prefix_sums(
        with_counts,
        ["source_id"],
        ["level", "node"],
        place=lit(1),
        load=coalesce("count", lit(0)),
    )
    # Both quotients are non-decreasing, so their sum changes whenever either limit is reached.
    block_expr = f"place div {block_size} + load div {block_references} AS block"
    with_dependencies = with_offsets.join(dependencies, _COLLECTION_KEY, "left")
    blocks = with_dependencies.selectExpr(
        *levels.columns, block_expr, "coalesce(needs, array()) AS needs"
    )
    partitioned = blocks.repartition("source_id", "block").sortWithinPartitions(
        "source_id", "block"
    )
    return materialize(
        partitioned.mapInArrow(
            _compute_level_batches, from_arrow_schema(_LEVELS_SCHEMA)
        )
    )


def compute_load_levels(
    columns: DataFrame,
    block_size: int = COLLECTIONS_PER_BLOCK,
    block_references: int = REFERENCES_PER_BLOCK,
) -> DataFrame:
    """Return each collection's dependency count (``depends_on``) and ``load_level`` (null if blocked by a cycle).

    Self-references and references to missing collections are ignored. A block has at most ``block_size``
    collections, and fewer than ``block_references`` references before its last collection.
    """
    edges = columns.selectExpr(
        "source_id", "collection_name AS node", "target_collection AS parent"
    )
    edges = materialize(edges.distinct())
    levels = edges.select(_COLLECTION_KEY).distinct().withColumn("level", lit(0))
    converged = []
    while True:
        block_levels = _choices(
            levels, edges.filter("parent != node"), block_size, block_references
        )
        source_status = block_levels.groupBy("source_id").agg(
            expr("bool_or(rose) AND bool_or(leaves_block) AS is_open")
        )
        source_status, metrics = materialize_with_metrics(
            source_status, open=count_if("is_open")
        )
        block_levels = salted_join_lookup(
            block_levels, source_status, "source_id", "node"
        )
        converged.append(block_levels.filter("NOT is_open"))
        if not metrics["open"]:
            level_expr = f"nullif(level, {_INFINITE_LEVEL}) AS load_level"
            return union_all(converged).selectExpr(
                "source_id", "node AS collection_name", "depends_on", level_expr
            )
        chains = resolve_roots(
            materialize(block_levels.filter("is_open")), ["source_id"]
        )
        levels = chains.selectExpr(
            *_COLLECTION_KEY, f"coalesce(depth, {_INFINITE_LEVEL}) AS level"
        )
