"""Compute paths, traversal order and folder sizes for drive listings.

An entry's parent is the folder with the same ``source_id`` whose ``entry_id`` matches its ``parent_id``. Only folders
take part in the hierarchy traversal; files, which make up most entries, are joined to the result once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct

from gleanery.operators.hierarchy import (
    CYCLE,
    DETACHED,
    ROOTED,
    resolve_roots,
    aggregate_subtrees,
)
from gleanery.operators.numbering import add_row_numbers
from gleanery.operators.skew import salted_join_lookup
from gleanery.storage import materialize

DRIVE_KEY = ["source_id"]


def get_folder_edges(entries: DataFrame) -> DataFrame:
    """Return the folders of a listing as the edge list expected by the hierarchy operators."""
    return entries.filter("is_folder").selectExpr(
        "source_id",
        "entry_id AS node",
        "parent_id AS parent",
        "coalesce(entry_name, '') AS name",
        "list_pos",
    )


def sibling_order() -> Column:
    """Return a folder's sort key among its siblings. Root-to-node arrays of these sort in depth-first preorder."""
    return struct("list_pos", "node")


def join_parent(
    entries: DataFrame,
    folders: DataFrame,
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join each entry to its parent in ``folders``, which is keyed by ``source_id`` and ``node``.

    Skewed folders are salted across tasks. ``counted`` is a cheaper version of ``entries`` used to detect the skew.
    """
    parents = folders.withColumnRenamed("node", "parent_id")
    return salted_join_lookup(
        entries, parents, ["source_id", "parent_id"], "entry_id", how, counted
    )


def resolve_paths(entries: DataFrame, condition: Column | str) -> DataFrame:
    """Return the parent ``chain`` status, ``full_path`` and ``depth`` of the entries matching ``condition``."""
    folders = resolve_roots(
        get_folder_edges(entries), DRIVE_KEY, names=col("name")
    ).selectExpr(
        "source_id",
        "node",
        "chain",
        "depth + 1 AS depth",
        "concat(array_join(names, '/'), '/') AS prefix",
    )
    return join_parent(entries.filter(condition), folders).selectExpr(
        "entry_id",
        f"coalesce(chain, IF(parent_id IS NULL, '{ROOTED}', '{DETACHED}')) AS chain",
        "concat(IF(chain IS NULL, '', prefix), coalesce(entry_name, '')) AS full_path",
        "IF(chain IS NULL, 0, depth) AS depth",
    )


def walk_folders(entries: DataFrame) -> DataFrame:
    """Return ``root_id``, ``depth`` and the depth-first ``visit_no`` for every folder not on or below a cycle."""
    folders = resolve_roots(
        get_folder_edges(entries), DRIVE_KEY, place=sibling_order()
    ).filter(f"chain != '{CYCLE}'")
    visits = add_row_numbers(
        folders.select("node", "top", "depth", "place"), ["top"], ["place"], "visit"
    )
    return visits.selectExpr(
        "node AS entry_id", "top AS root_id", "depth", "visit + 1 AS visit_no"
    )


def compute_folder_sizes(entries: DataFrame, condition: Column | str) -> DataFrame:
    """Return the recursive ``file_count`` and ``total_bytes`` of the folders matching ``condition``.

    Files are pre-aggregated by parent folder, and only those subtotals are rolled up to the ancestors.
    """
    # Key files by their parent's ID and folders by their own, so a single aggregation combines them.
    keyed_entries = entries.filter("is_folder OR parent_id IS NOT NULL").selectExpr(
        "struct(source_id, IF(is_folder, entry_id, parent_id) AS id) AS node",
        "IF(is_folder AND parent_id IS NOT NULL, struct(source_id, parent_id AS id), NULL) AS parent",
        "is_folder",
        "size_bytes",
    )
    edges = keyed_entries.groupBy("node").agg(
        F.max("parent").alias("parent"),
        expr("count_if(NOT is_folder) AS file_count"),
        expr("sum(IF(is_folder, 0, coalesce(size_bytes, 0))) AS total_bytes"),
        bool_or("is_folder").alias("is_folder"),
    )
    totals = aggregate_subtrees(
        materialize(edges.filter("is_folder")), ["file_count", "total_bytes"]
    )
    folder_sizes = totals.selectExpr("node.id AS entry_id", "file_count", "total_bytes")
    return folder_sizes.join(
        entries.filter("is_folder").filter(condition), "entry_id", "semi"
    )
