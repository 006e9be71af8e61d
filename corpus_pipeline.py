"""Build packed training sequences from raw documents: quality filter, exact and near dedup, PII redaction, packing.

    spark-submit corpus_pipeline.py DATA OUTPUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage writes Parquet under ``OUTPUT`` for the next
stage to read, so an interrupted run resumes after its last completed stage. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from gleanery.llm.exact_copies import drop_exact_duplicates
from gleanery.llm.jaccard_join import JaccardJoin
from gleanery.llm.packing import pack_pieces
from gleanery.llm.personal_data import redact
from gleanery.llm.quality_rules import QualityRules
from gleanery.llm.queries import (
    SEQUENCE_TOKENS,
    load_quality_labels,
    build_token_pieces,
)
from gleanery.session import build_session
from gleanery.sources.tables import get_table_path
from gleanery.storage import exists, generate_temp_path, scratch_scope, staged


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank texts. Duplicates get the same result."""
    return QualityRules().drop_rejected(docs, load_quality_labels(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return JaccardJoin(width=5, threshold=0.8).drop_near_copies(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute n_chars. No rows are dropped, and null text stays null."""
    redacted_df = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each row into pieces of token ids and assign their sequence positions. Null text yields only the end token."""
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. ``output`` defaults to a temporary path in shared storage."""
    output = output or generate_temp_path(spark, "corpus")
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not exists(spark, f"{output}/{name}"):
            with scratch_scope(spark), staged(spark, f"{output}/{name}") as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
