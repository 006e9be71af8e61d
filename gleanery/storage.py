"""Shared storage utilities: the cluster's directory for intermediate data, and scratch tables that truncate lineage.

Paths are strings in any scheme supported by the cluster's Hadoop configuration. The only directories ever
deleted are scratch tables, which this module creates itself with random names.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Raises if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` if the block succeeds."""
    staging_path = f"{path.rpartition('/')[0] or '.'}/_staging-{uuid.uuid4().hex}"
    yield staging_path
    file_system, source_path = resolve_hadoop_path(spark, staging_path)
    if exists(spark, path) or not file_system.rename(
        source_path, resolve_hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"Could not commit {path}; is another run writing it?")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/gleanery/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | list[str] | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    The table survives executor loss, and its exact size is known, so Spark broadcasts it only if it is
    actually small. It is retained until the enclosing ``scratch_scope`` or, without one, the application ends.
    ``split_by`` partitions the table by one or more low-cardinality columns to enable partition pruning.
    """
    return _materialize_in(_scoped_tables.get(), rows, split_by)


def _materialize_in(
    scope: list[str] | None, rows: DataFrame, split_by: str | list[str] | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = generate_temp_path(spark, "scratch")
    if scope is not None:
        scope.append(path)
    rows.write.parquet(path, partitionBy=split_by)
    if scope is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created within the block on exit. They must not be read afterwards.

    Yields a variant of ``materialize`` bound to the parent scope, for results that must outlive the block.
    """
    scratch_paths: list[str] = []
    materialize_in_parent = partial(_materialize_in, _scoped_tables.get())
    token = _scoped_tables.set(scratch_paths)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
