"""Small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql.functions import create_map, lit

from tests.support import create_dataframe

DOCUMENTS_DDL = "doc_id bigint, text string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "length",
    "row",
    "group",
    "digest",
    "document",
    "kept",
    "keep_id",
    "spans",
    "ids",
    "salt",
    "node",
    "component",
    "label",
    "copies",
    "verdict",
    "passes",
    "passes_hash",
    "SURVIVES",
    "score",
    "offset",
    "a.b",
    "c`d",
)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) pairs or from plain texts, which use their index as the id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_dataframe(spark, pairs, DOCUMENTS_DDL).repartition(3)


def with_conflicting_columns(docs):
    extra_columns = [
        lit(i).alias(name) for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    return docs.select(
        create_map(lit("k"), lit(None).cast("int")).alias("tags"), "*", *extra_columns
    )


def generate_words(seed, count, vocabulary=5_000):
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(count))
    return [
        number.translate(str.maketrans("0123456789", "aeionrstlé"))
        for number in numbers
    ]


def generate_prose(seed, count=80):
    """Generate ``count`` random words as capitalized sentences, one sentence per line."""
    words = generate_words(seed, count)
    return "\n".join(
        " ".join(words[k : k + 10]).capitalize() + "." for k in range(0, count, 10)
    )


def build_edge_case_rows():
    """Return rows covering null ids and texts, empty, blank and long texts, a duplicate row and a conflicting id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, None),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
        (4, generate_prose(2)),
        (5, generate_prose(3)),
        (5, generate_prose(3)),
        (6, generate_prose(4)),
        (6, generate_prose(5)),
        (-(2**63), generate_prose(6)),
        (2**63 - 1, generate_prose(6)),
        (7, generate_prose(7, 250_000)),
    ]


def run_reference_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_no_python_udfs(plans):
    assert plans and not [
        plan
        for plan in plans
        if any(node in plan for node in ("Python", "InPandas", "InArrow"))
    ]


def generate_labelled_corpus(size):
    """Generate (id, text, label) rows. Every seventh text is deliberately corrupted and labelled 0."""
    corruptions = (
        lambda word: word.upper() + "!!",
        lambda word: word + "$$$",
        lambda word: word + " |",
    )
    rows = []
    for doc_id in range(size):
        text = generate_prose(f"labelled {doc_id}", 60 + doc_id % 90)
        if doc_id % 7 == 0:
            text = " ".join(map(corruptions[doc_id % 3], text.split()))
        rows.append((doc_id, text, int(doc_id % 7 > 0)))
    return rows


def create_labels_df(spark, pairs):
    return create_dataframe(spark, list(pairs), "doc_id bigint, label int")
