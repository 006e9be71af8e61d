"""Skew-resistant joins that keep partitions balanced despite hot keys, regardless of session configuration."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gleanery.functions.columns import unique_column_name

ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
# Caps the number of keys collected to the driver. Any key outside the top HOT_KEYS holds under 0.01% of the rows.
HOT_KEYS = 10_000
# A key is hot if this many keys of its size would exceed an average shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
# Caps the size of the sketches, which a single task merges. Any key ranked lower holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# With this many counters per requested key, the sketch's error is at most a third of a hot key's row count.
_COUNTERS_PER_HOT_KEY = 8


class SaltedRows:
    """Rows whose hot keys are salted by a hash of ``spread_by``, reusable across joins on ``key``.

    ``key_counts_df`` has one row per key: the key columns followed by the row count. It is evaluated eagerly. Only
    hashes of the hot keys are embedded in the plan, regardless of key length; a hash collision just salts an extra key.

    Exact duplicate rows differ only in their source partition, so the partition ID is hashed too. A retried task has
    the same partition ID and therefore assigns the same salts.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        key_counts_df: DataFrame,
        spread_by: Column | str,
    ):
        self._key_types = dict(rows.select(*key).dtypes)
        self._salt = unique_column_name("hot_salt", rows)
        hash_counts_df = key_counts_df.select(
            self._key_hash(key_counts_df).alias("hash"),
            col(key_counts_df.columns[-1]).alias("size"),
        )
        hot_keys = (
            hash_counts_df.filter(f"size > {ROWS_PER_SALT}")
            .orderBy(desc("size"), "hash")
            .take(HOT_KEYS)
        )
        self._salts = _get_salt_count(self._salt, hot_keys)
        row_hash = xxhash64(spread_by, spark_partition_id())
        self._dealt = self._with_salt(
            rows, coalesce(pmod(row_hash, self._salts), expr("0L"))
        )

    @classmethod
    def counting(
        cls, rows: DataFrame, key: Sequence[str], spread_by: Column | str
    ) -> "SaltedRows":
        """Create an instance, finding the hot keys with an extra scan of the key columns of ``rows``."""
        return cls(rows, key, rows.groupBy(*key).count(), spread_by)

    def _key_hash(self, df: DataFrame) -> Column:
        # Equal numbers of different widths hash differently, so cast each side to the key types of the salted rows.
        actual_types = dict(df.dtypes)
        target_types = self._key_types.items()
        return xxhash64(
            *(
                name if actual_types[name] == dtype else col(name).try_cast(dtype)
                for name, dtype in target_types
            )
        )

    def _with_salt(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        return df.withColumn(self._salt, self._key_hash(df)).withColumn(
            self._salt, salt_expr
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an 'inner' or 'left' join, replicating each hot key's lookup row once per salt."""
        replicated_df = self._with_salt(
            lookup_df, explode(sequence(expr("0L"), coalesce(self._salts - 1, lit(0))))
        )
        return self._dealt.join(
            replicated_df, [*self._key_types, self._salt], how
        ).drop(self._salt)


def _get_salt_count(column: str, hot_keys: Sequence[tuple[int, int]]) -> Column:
    """Return the salt count for a hot key's hash, or null. Counts are powers of two, so a few IN lists cover all hashes."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in hot_keys:
        hashes_by_salt_count[
            min(2 ** math.ceil(math.log2(row_count / ROWS_PER_SALT)), MAX_SALTS)
        ].append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN {column} IN ({', '.join(hashes)}) THEN {salt_count}L"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {cases} END" if cases else "bigint(NULL)")


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that would skew a shuffle. The list stays small at any data size.

    A single scan of the column builds a fixed-size sketch in each task, and only the sketches are shuffled. The counts
    are approximate, so use the result only to distribute rows; correctness must not depend on it.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(num_partitions * _HOT_KEYS_PER_PARTITION, _MAX_HOT_KEYS)
    top_k_expr = (
        f"approx_top_k(`{key}`, {max_keys}, {max_keys * _COUNTERS_PER_HOT_KEY})"
    )
    total_rows, top_keys = (
        rows.filter(isnotnull(key)).selectExpr("count(*)", top_k_expr).first()
    )
    return [value for value, row_count in top_keys if row_count * max_keys > total_rows]


def salted_join_groups(
    rows: DataFrame,
    groups_df: DataFrame,
    key: str,
    size: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted join to ``groups_df``, which has one row per ``key`` with its row count in column ``size``.

    ``groups_df`` is read twice, so it should be materialized.
    """
    return SaltedRows(rows, [key], groups_df.select(key, size), spread_by).join(
        groups_df, how
    )


def salted_join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str],
    spread_by: Column | str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted join like ``salted_join_groups``, for a lookup table without per-key row counts.

    Counting the keys takes an extra scan of ``rows``. If that is expensive, pass ``counted`` to count its keys instead.
    """
    key_cols = [key] if isinstance(key, str) else key
    return SaltedRows(
        rows, key_cols, (counted or rows).groupBy(*key_cols).count(), spread_by
    ).join(lookup_df, how)


def repartition_and_join(
    rows: DataFrame, right_df: DataFrame, key: list[str], tasks: int
) -> DataFrame:
    """Perform an inner sort-merge join in ``tasks`` partitions, for output that is far larger than the inputs.

    Neither side is broadcast. Spark chooses broadcasts and task counts from the stored size of the inputs, which
    ignores rows produced by an ``explode`` or by the join itself. Each task buffers the rows of ``right_df`` for one
    key at a time.
    """
    return rows.repartition(tasks, *key).join(
        right_df.repartition(tasks, *key).hint("merge"), key
    )
