"""Per-document reports that run each operator with its production parameters on a directory of corpus tables.

Reports contain digests instead of large outputs, so runs and releases are cheap to compare. The SQL next to a report
is its DuckDB reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gleanery.llm import bpe, packing
from gleanery.llm.chat import format_conversations
from gleanery.llm.corpus import text_or_empty
from gleanery.llm.exact_copies import find_exact_duplicates
from gleanery.llm.jaccard_join import JaccardJoin
from gleanery.llm.line_chunks import remove_repeated_chunks
from gleanery.llm.personal_data import BASE_KINDS, find_personal_data
from gleanery.llm.quality_classifier import QualityClassifier
from gleanery.llm.quality_rules import FEATURE_GROUPS, QualityRules
from gleanery.llm.repeated_spans import remove_repeated_spans
from gleanery.sources.tables import get_table_path

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quality labels as (doc_id, label), where 1 marks a good document."""
    return _read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document retained for each text, the size of its duplicate group and the text's digest."""
    return find_exact_duplicates(
        _read_table(spark, data_dir, "documents"),
        text_sha256=sha2(text_or_empty(), 256),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_spans(
        _read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token IDs and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file("word_bpe_49k.json")
    return bpe.decode(
        bpe.encode(_read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        f"length(ids) div {bpe.TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and report the number removed per document."""
    return remove_repeated_chunks(_read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the role repairs applied."""
    return format_conversations(_read_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.85 over 4-word shingles)."""
    return JaccardJoin(width=4, threshold=0.85).components(
        _read_table(spark, data_dir, "documents")
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))
                                  IF len(w) > 0]) AS shingles FROM words),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, each with its packed token IDs and their checksum."""
    tokenizer = bpe.BpeTokenizer.from_file("byte_bpe_50k.json")
    return packing.split_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return packing.pack_pieces(
        build_token_pieces(_read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 20% holdout, then score every document."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    classifier = QualityClassifier.train(
        docs, load_quality_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, quality filter result and anomaly scores."""
    results = QualityRules().judge(
        _read_table(spark, data_dir, "documents"), load_quality_labels(spark, data_dir)
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id",
        *stat_cols,
        "base_failed",
        "kept",
        *(f"{group}_score" for group in FEATURE_GROUPS),
    )
