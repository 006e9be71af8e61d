"""Atomic, write-once outputs.

An output is written to a hidden staging path and renamed on completion, so readers never see partial
results. A rerun reuses the outputs it has already committed; nothing is ever overwritten. To produce
newer results, write to a new directory.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from gleanery.sources.files import read_files, get_write_options
from gleanery.storage import exists, read_text, staged, write_text

MANIFEST = "_manifest.json"

# Partition column that routes each row to the main output or a side output (``output=<value>`` directories).
OUTPUT = "output"


@dataclass(frozen=True)
class PublishedOutput:
    """A committed output and the counts observed while writing it."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    counts: dict[str, int]

    @property
    def row_count(self) -> int:
        return self.counts["rows"]

    @cached_property
    def rows(self) -> DataFrame:
        """The rows as read back from storage."""
        return read_files(self.spark, self.path, self.schema, self.file_format)

    def output(self, name: str) -> DataFrame:
        """Return the named main or side output; partition pruning skips the other outputs' files."""
        return self.rows.filter(col(OUTPUT) == name).drop(OUTPUT)


def _compute_fingerprint(schema: StructType, file_format: str, request: object) -> str:
    return hashlib.sha256(
        repr((schema.simpleString(), file_format, request)).encode()
    ).hexdigest()


def find_published_output(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    request: object = None,
) -> PublishedOutput | None:
    """Return the output committed at ``path`` by an earlier run of this job, if any. Raise if other data is there."""
    if not exists(spark, path):
        return None
    manifest_path = f"{path}/{MANIFEST}"
    manifest = (
        json.loads(read_text(spark, manifest_path))
        if exists(spark, manifest_path)
        else {}
    )
    if manifest.get("fingerprint") != _compute_fingerprint(
        schema, file_format, request
    ):
        raise FileExistsError(
            f"{path} exists and is not the output of an earlier run of this job"
        )
    return PublishedOutput(spark, path, file_format, schema, manifest["counts"])


def publish(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    split_by: str | None = None,
    counts: Mapping[str, Column] | None = None,
    unwritten: Sequence[str] = (),
    request: object = None,
) -> PublishedOutput:
    """Write ``rows`` to ``path`` atomically, or reuse the output of an earlier run.

    ``counts`` are integer aggregates observed during the write and saved in the manifest; ``unwritten`` lists
    columns that only they need, which are dropped from the output. ``split_by`` is a low-cardinality partition
    column, used to write the main and side outputs in one pass and commit them together. ``request`` holds the
    job's arguments: an existing output written with different arguments raises ``FileExistsError``.
    """
    spark = rows.sparkSession
    path = path.rstrip("/")
    options = get_write_options(file_format)
    schema = rows.drop(*unwritten).schema
    if existing_output := find_published_output(
        spark, path, schema, file_format, request
    ):
        return existing_output

    observation = Observation()
    metric_exprs = [
        expr.alias(name)
        for name, expr in {"rows": count("*"), **(counts or {})}.items()
    ]
    with staged(spark, path) as staging_path:
        writer = rows.observe(observation, *metric_exprs).drop(*unwritten).write
        writer.save(staging_path, file_format, partitionBy=split_by, **options)
        observed_counts = {name: value or 0 for name, value in observation.get.items()}
        manifest = {
            "fingerprint": _compute_fingerprint(schema, file_format, request),
            "counts": observed_counts,
        }
        write_text(spark, f"{staging_path}/{MANIFEST}", json.dumps(manifest))
    return PublishedOutput(spark, path, file_format, schema, observed_counts)
