"""Recursively list and read the files in a directory on the executors.

Spark's built-in file sources hold the entire file index on the driver, treat the directory name as a glob, and skip
empty files and names starting with '.' or '_'. Tasks therefore use Arrow file systems: mounted, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substring_index

from gleanery.operators.frames import union_all
from gleanery.session import register_pickle_by_value
from gleanery.sources.files import BYTES_PER_CORE
from gleanery.storage import resolve_hadoop_path, materialize_with_metrics

register_pickle_by_value(__name__)

_FOLDERS_PER_TASK = 100
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_BYTES_PER_OPENED_FILE = 64 * 2**10
_BYTES_PER_BATCH = 16 * 2**20
_CHILDREN_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_size": pa.int64(), "is_folder": pa.bool_()}
)


def _list_children(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for prefix in batch["prefix"].to_pylist():
            children = [
                {
                    "file_path": prefix + child.base_name,
                    "file_size": child.size,
                    "is_folder": not child.is_file,
                }
                for child in file_system.get_file_info(
                    FileSelector(f"{root}/{prefix}", allow_not_found=True)
                )
                if child.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(children, _CHILDREN_SCHEMA)


def _read_contents(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            try:
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                    buffered_bytes += len(contents[-1])
            except (FileNotFoundError, PermissionError):
                contents.append(None)
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


class FolderTree:
    """A recursive directory listing, built once by breadth-first traversal.

    ``listing`` has each file's ``file_name``, relative ``file_path`` and ``file_size``. Building it opens no files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(spark, root)
        if not file_system.isDirectory(hadoop_path):
            raise NotADirectoryError(root)
        self._uri = re.sub(
            "^s3a:",
            "s3:",
            file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
        )
        self._cores = spark.sparkContext.defaultParallelism
        list_children = partial(_list_children, self._uri)
        file_dfs = []
        folders_df = spark.range(1).select(lit("").alias("prefix"))
        metrics = {"folders": 1}
        while count := metrics["folders"]:
            prefixes_df = folders_df.repartition(
                min(count, max(self._cores, count // _FOLDERS_PER_TASK)), "prefix"
            )
            children_df = prefixes_df.mapInArrow(
                list_children, "file_path string, file_size bigint, is_folder boolean"
            )
            level_df, metrics = materialize_with_metrics(
                children_df, folders=count_if("is_folder")
            )
            file_dfs.append(level_df.filter("NOT is_folder"))
            folders_df = level_df.filter("is_folder").selectExpr(
                "concat(file_path, '/') AS prefix"
            )
        file_name = substring_index("file_path", "/", -1).alias("file_name")
        self.listing = union_all(file_dfs).select(file_name, "file_path", "file_size")

    def contents(self, predicate: Column) -> DataFrame:
        """Return the matching listing rows with their ``content``, which is null for missing or inaccessible files."""
        df = self.listing.filter(predicate)
        cost_bytes = (
            df.agg(F.sum(col("file_size") + _BYTES_PER_OPENED_FILE)).first()[0] or 0
        )
        repartitioned_df = df.repartition(
            max(self._cores, cost_bytes // BYTES_PER_CORE), "file_path"
        )
        return repartitioned_df.mapInArrow(
            partial(_read_contents, self._uri), f"{df.schema.toDDL()}, content binary"
        )
