"""Exact deduplication in stages: compare text length, then a prefix hash, then a hash of the full text.

Each stage processes only the duplicate candidates left by the previous one. Only built-in SQL functions are used,
all groupings use partial aggregation, and ``find_exact_duplicates`` never shuffles the text column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from gleanery.functions.columns import unique_column_name
from gleanery.llm.corpus import (
    doc_id,
    top_row_per_group,
    text_digest,
    text_or_empty,
    workspace,
)
from gleanery.operators.sieve import BloomFilter
from gleanery.operators.skew import salted_join_groups
from gleanery.storage import materialize

PREFIX_CHARS = 128


def _fingerprint(prefix_chars: int) -> Column:
    prefix_hash = xxhash64(substring(text_or_empty(), 1, prefix_chars))
    return struct(
        octet_length(text_or_empty()).alias("length"), prefix_hash.alias("prefix_hash")
    )


def _find_duplicate_fingerprints(docs_df: DataFrame, prefix_chars: int) -> BloomFilter:
    """Build a Bloom filter of the (length, prefix hash) pairs shared by two or more documents."""
    with workspace(docs_df.sparkSession) as persist_result:
        fingerprints_df = materialize(
            docs_df.select(_fingerprint(prefix_chars).alias("outline")).select(
                "outline.*"
            )
        )
        duplicate_lengths_df = (
            fingerprints_df.groupBy("length").count().filter("count > 1")
        )
        candidates_df = BloomFilter(duplicate_lengths_df, "length").passing(
            fingerprints_df, "length"
        )
        duplicate_fingerprints_df = persist_result(
            candidates_df.groupBy("length", "prefix_hash").count().filter("count > 1")
        )
    return BloomFilter(duplicate_fingerprints_df, struct("length", "prefix_hash"))


def find_exact_duplicates(
    docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS, **extra_cols: Column
) -> DataFrame:
    """Return doc_id, keep_id (the largest id with the same text), group_size and kept for each row.

    Texts are compared without normalization, and null is treated as empty. Exactly one row per group is kept, even if
    rows are fully identical. Null ids rank lowest. ``extra_cols`` specifies additional output columns for each row.
    """
    is_candidate_col = unique_column_name("survives", docs_df)
    flagged_df = _find_duplicate_fingerprints(docs_df, prefix_chars).mark(
        docs_df, _fingerprint(prefix_chars), is_candidate_col
    )
    hashed_df = materialize(
        flagged_df.select(
            struct(doc_id(), monotonically_increasing_id().alias("serial")).alias(
                "row"
            ),
            when(col(is_candidate_col), text_digest()).alias("digest"),
            *(value.alias(f"carried_{name}") for name, value in extra_cols.items()),
        )
    )
    candidates_df = hashed_df.filter("digest IS NOT NULL")
    groups_df = materialize(
        candidates_df.groupBy("digest").agg(
            F.max("row").alias("keeper"), count("*").alias("size")
        )
    )
    unique_df = hashed_df.filter("digest IS NULL").withColumns(
        {"keeper": col("row"), "size": lit(1)}
    )
    result_df = salted_join_groups(
        candidates_df, groups_df, "digest", "size", spread_by="row"
    ).unionByName(unique_df)
    return result_df.selectExpr(
        "row.doc_id",
        "keeper.doc_id AS keep_id",
        "size AS group_size",
        "row = keeper AS kept",
        *(f"carried_{name} AS {name}" for name in extra_cols),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Only duplicate candidates are shuffled."""
    candidates_df, unique_df = _find_duplicate_fingerprints(
        docs_df, prefix_chars
    ).split(docs_df, _fingerprint(prefix_chars))
    return unique_df.union(
        top_row_per_group(candidates_df, docs_df.columns, text_digest(), rank=doc_id())
    )


def distinct_texts(docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Return one row per distinct text, with first_id (its smallest id) and copies (its row count)."""
    texts_df = docs_df.select(text_or_empty(), doc_id())
    candidates_df, unique_df = _find_duplicate_fingerprints(
        docs_df, prefix_chars
    ).split(texts_df, _fingerprint(prefix_chars))
    grouped_df = candidates_df.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return grouped_df.union(unique_df.withColumn("copies", lit(1)))
