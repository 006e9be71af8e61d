"""Queries for folder and management hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.folders import resolve_paths, compute_folder_sizes, walk_folders
from gleanery.operators.hierarchy import resolve_roots
from gleanery.sources.tables import read_table

# Flat drives store paths instead of parent references.
_HAS_PARENTS = "drive_type != 'flat'"

_WITH_PARENT_SQL = """
    linked AS (
        SELECT e.* EXCLUDE (content), p.entry_id AS parent
        FROM drive_entries e
        LEFT JOIN drive_entries p ON p.is_folder AND p.source_id = e.source_id AND p.entry_id = e.parent_id)"""


def folder_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each root folder and all its subfolders in depth-first order."""
    return walk_folders(read_table(spark, data_dir, "drive_entries"))


FOLDER_WALK_SQL = f"""
    WITH RECURSIVE {_WITH_PARENT_SQL},
    walk AS (
        SELECT entry_id, entry_id AS root_id, 0 AS depth, [struct_pack(list_pos, entry_id)] AS way
        FROM linked WHERE is_folder AND parent IS NULL
        UNION ALL
        SELECT f.entry_id, root_id, depth + 1, list_append(way, struct_pack(f.list_pos, f.entry_id))
        FROM linked f JOIN walk ON f.parent = walk.entry_id WHERE f.is_folder)
    SELECT entry_id, root_id, depth, row_number() OVER (PARTITION BY root_id ORDER BY way) AS visit_no FROM walk"""


def entry_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full path of each file and folder, flagging missing ancestors and cycles."""
    return resolve_paths(read_table(spark, data_dir, "drive_entries"), _HAS_PARENTS)


ENTRY_PATHS_SQL = f"""
    WITH RECURSIVE {_WITH_PARENT_SQL},
    paths AS (
        SELECT entry_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'detached' END AS ending,
               coalesce(entry_name, '') AS full_path, 0 AS depth
        FROM linked WHERE parent IS NULL
        UNION ALL
        SELECT e.entry_id, ending, concat(full_path, '/', e.entry_name), depth + 1
        FROM linked e JOIN paths ON e.parent = paths.entry_id)
    SELECT entry_id, coalesce(ending, 'cycle') AS chain, full_path, depth
    FROM linked LEFT JOIN paths USING (entry_id) WHERE {_HAS_PARENTS}"""


def folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive file count and total bytes of each folder to estimate extraction size."""
    return compute_folder_sizes(
        read_table(spark, data_dir, "drive_entries"), _HAS_PARENTS
    )


FOLDER_TOTALS_SQL = f"""
    WITH RECURSIVE {_WITH_PARENT_SQL},
    below AS (
        SELECT entry_id AS file_id, size_bytes AS bytes, parent AS folder FROM linked WHERE NOT is_folder
        UNION SELECT file_id, bytes, parent FROM below JOIN linked ON entry_id = folder)
    SELECT entry_id, count(file_id) AS file_count, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM linked LEFT JOIN below ON folder = entry_id WHERE is_folder AND {_HAS_PARENTS} GROUP BY entry_id"""


def manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's top-level manager, flagging missing managers and cycles."""
    edges = read_table(spark, data_dir, "employees").selectExpr(
        "id AS node", "manager_id AS parent"
    )
    return resolve_roots(edges).selectExpr(
        "node AS id", "chain", "top AS top_id", "depth"
    )


MANAGER_CHAINS_SQL = """
    WITH RECURSIVE chains AS (
        SELECT id, CASE WHEN manager_id IS NULL THEN 'rooted' ELSE 'detached' END AS ending, id AS top_id, 0 AS depth
        FROM employees WHERE manager_id IS NULL OR manager_id NOT IN (SELECT id FROM employees)
        UNION ALL SELECT e.id, ending, top_id, depth + 1 FROM employees e JOIN chains ON e.manager_id = chains.id)
    SELECT id, coalesce(ending, 'cycle') AS chain, top_id, depth FROM employees LEFT JOIN chains USING (id)"""
