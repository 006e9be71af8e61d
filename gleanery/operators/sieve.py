"""Bloom filters that prune wide rows at scan time, before a join or aggregation shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from gleanery.functions.columns import unique_column_name
from gleanery.operators.skew import SaltedRows

# Caps the broadcast at this many rows of two longs, regardless of key count. Each word handles about eight keys
# well, so raise the setting for larger key sets if the cluster has memory to spare.
WORDS = 2**19
BLOOM_FILTER_WORDS_SETTING = "spark.gleanery.sieve.words"


class BloomFilter:
    """A blocked Bloom filter over a column's values, built and applied with built-in SQL functions.

    There are no false negatives, but the false positive rate grows as the filter fills up. Callers follow it with an
    exact operation, so it only affects how much data is shuffled.
    """

    def __init__(self, rows: DataFrame, key: Column | str):
        hashed_df = rows.select(xxhash64(key).alias("hash"))
        self._size = int(
            rows.sparkSession.conf.get(BLOOM_FILTER_WORDS_SETTING, str(WORDS))
        )
        self._words = hashed_df.groupBy(self._word("hash")).agg(
            bit_or(_build_bit_mask("hash"))
        )

    def _word(self, hash_col: str) -> Column:
        return pmod(col(hash_col), lit(self._size))

    def mark(self, rows: DataFrame, key: Column | str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the row's key might be in the filter."""
        hash_col, word_col, bits_col = (
            unique_column_name(f"{name}_{suffix}", rows)
            for suffix in ("hash", "word", "bits")
        )
        words_df = broadcast(self._words.toDF(word_col, bits_col))
        probed_df = rows.withColumn(hash_col, xxhash64(key)).join(
            words_df, self._word(hash_col) == col(word_col), "left"
        )
        all_bits_set = (
            col(bits_col)
            .bitwiseAND(_build_bit_mask(hash_col))
            .eqNullSafe(_build_bit_mask(hash_col))
        )
        return probed_df.withColumn(name, all_bits_set).drop(
            hash_col, word_col, bits_col
        )

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key might be in the filter and those whose key definitely is not."""
        flag_col = unique_column_name("passes", rows)
        flagged_df = self.mark(rows, key, flag_col)
        return flagged_df.filter(col(flag_col)).drop(flag_col), flagged_df.filter(
            ~col(flag_col)
        ).drop(flag_col)

    def passing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows, key)[0]


def _build_bit_mask(hash_col: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )


def left_join_with_bloom_filter(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    name: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Perform a salted left join that shuffles only the rows that might have a match.

    ``lookup_df`` is a materialized table with a key, a value and the key's approximate row count, which can be omitted
    if there can be no hot keys. The value is added to ``rows`` as ``name``. ``spread_by`` optionally names a column
    to salt by, which should vary among rows with the same key.
    """
    join_key = unique_column_name(f"{name}_key", rows)
    key_col, value_col, *count_cols = lookup_df.columns
    values_df = lookup_df.select(key_col, value_col).toDF(join_key, name)
    key_counts_df = lookup_df.select(key_col, *count_cols or [lit(1)]).toDF(
        join_key, "size"
    )
    candidates_df, unmatched_df = BloomFilter(values_df, join_key).split(rows, key)
    joined_df = SaltedRows(
        candidates_df.withColumn(join_key, key),
        [join_key],
        key_counts_df,
        spread_by or join_key,
    ).join(values_df, "left")
    return joined_df.drop(join_key).union(
        unmatched_df.withColumn(name, lit(None).cast(values_df.schema[name].dataType))
    )
