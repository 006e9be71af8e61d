"""Exact-size sampling."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from gleanery.functions.columns import column_named
from gleanery.operators.numbering import add_row_numbers
from gleanery.storage import materialize

SAMPLE_INDEX_COLUMN = "_place"


def take_first_rows_with_index(
    df: DataFrame, size: int, order_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as ``take_first_rows``, with a 0-based sample index in ``SAMPLE_INDEX_COLUMN``.

    Sort keys are hashed into ``size`` buckets. If no bucket is empty, the largest bucket minimum has at least ``size``
    rows at or below it, and about ``size * ln(size)`` in total. Only those candidates are materialized and sorted.
    """
    sort_key = struct(*map(column_named, order_cols))
    group_key = struct(lit(0), *map(column_named, per))
    bucket = pmod(xxhash64(sort_key), lit(max(size, 1)))
    bucket_minima = df.groupBy(group_key.alias("group"), bucket).agg(
        F.min(sort_key).alias("lowest")
    )
    group_stats = bucket_minima.groupBy("group").agg(
        F.max("lowest").alias("bound"), count("*").alias("buckets")
    )
    bounds = group_stats.filter(col("buckets") >= size).agg(
        map_from_entries(collect_list(struct("group", "bound")))
    )
    candidates = materialize(
        df.filter(
            coalesce(sort_key <= try_element_at(bounds.scalar(), group_key), lit(True))
        )
    )
    return add_row_numbers(candidates, per, order_cols, SAMPLE_INDEX_COLUMN).filter(
        col(SAMPLE_INDEX_COLUMN) < size
    )


def take_first_rows(
    df: DataFrame, size: int, order_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``size`` rows by ascending ``order_cols``, optionally grouped by low-cardinality ``per``."""
    return take_first_rows_with_index(df, size, order_cols, per).drop(
        SAMPLE_INDEX_COLUMN
    )


def sample_random_rows(
    df: DataFrame, size: int, key: Sequence[str] = (), seed: int | None = None
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are ranked by a hash of the seed and their ``key`` (or the whole row), so a retried task selects
    the same rows. Without a seed, each call draws a new sample.
    """
    seed = secrets.randbits(63) if seed is None else seed
    row_hash = xxhash64(
        lit(seed), *(column_named(column) for column in key or df.columns)
    )
    return take_first_rows(df.withColumn("_lot", row_hash), size, ["_lot", *key]).drop(
        "_lot"
    )


def sample_by_worker_quota(
    df: DataFrame, size: int, num_workers: int, key: str
) -> DataFrame:
    """Sample each worker's lowest keys up to an equal quota. ``worker`` is the integer key modulo ``num_workers``.

    The quota is rounded down, and neither the remainder nor unused quota is redistributed to other workers.
    """
    assigned = df.withColumn("worker", pmod(key, lit(num_workers)).cast("int"))
    return take_first_rows(assigned, size // num_workers, [key], per=["worker"])
