"""Shared Spark helpers for document columns, document keys and intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    max_by,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from gleanery.functions.columns import column_named
from gleanery.storage import scratch_scope

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_WORKSPACE_SETTINGS = {
    # Delete shuffle files once their output table is written, so a job only needs enough disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is held off-heap twice, once by the JVM and once by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def document_key() -> Column:
    """Return a null-safe document join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash"))


def collect_per_document(
    df: DataFrame, value_col: Column | str, output_col: str
) -> DataFrame:
    """Collect sorted distinct values per ``document`` into ``output_col``. ``copies`` is the row count per value."""
    distinct_values = sort_array(collect_set(value_col)).alias(output_col)
    row_count = count("*").alias("total")
    grouped_df = df.groupBy("document").agg(distinct_values, row_count)
    return grouped_df.selectExpr(
        "document", output_col, f"total div size({output_col}) AS copies"
    )


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per id, ignoring labels other than 0 or 1 and dropping ids with conflicts."""
    valid_df = labels_df.select(doc_id(), col("label").try_cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter("label = highest").drop("highest")


def top_row_per_group(
    df: DataFrame, columns: list[str], group_key: Column, rank: Column
) -> DataFrame:
    """Return the given columns of the highest-ranked row in each group, using partial aggregation.

    Nulls rank lowest. Ties are broken by a hash of the row's values, so the result is deterministic.
    """
    row = struct(*map(column_named, columns))
    top_row = max_by(row, struct(rank, xxhash64(row.cast("string"))))
    return (
        df.groupBy(group_key.alias("group")).agg(top_row.alias("row")).select("row.*")
    )


def sample_by_hash(
    df: DataFrame, key: Column | str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest hashes of a unique key. A pre-filter keeps the sort small."""
    key_hash = shiftrightunsigned(xxhash64(key, lit(seed)), 1)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / float(2**63) <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` for a multi-step job, with temporary Spark settings that reduce disk and memory use."""
    original_conf = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    try:
        for name, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
