from collections import defaultdict

from pyspark.sql.functions import col, raise_error, when

from gleanery.llm import exact_copies
from gleanery.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_no_python_udfs,
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts, get_physical_plan

SIMILAR_TEXTS = [
    "a" * 200 + "x",
    "a" * 200 + "y",
    "a" * 200 + "x",
    "b" * 201,
    "Text",
    "text",
    "text ",
    "é",
    "é",
    "text",
]


def expected_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0))
        yield from (
            (doc_id, ids[-1], len(ids), rank == len(ids))
            for rank, doc_id in enumerate(ids, 1)
        )


def test_matches_only_identical_texts_without_python_udfs(spark, written_plans):
    rows = [
        *enumerate(SIMILAR_TEXTS, 100),
        *build_edge_case_rows(),
        *((doc_id, "hot") for doc_id in range(1_000, 4_000)),
    ]
    actual = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(actual, expected_rows(rows))
    assert_no_python_udfs([*written_plans, get_physical_plan(actual)])


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    digest = when(
        col("text").startswith("aa") | (col("text") == "text"),
        exact_copies.text_digest(),
    )
    monkeypatch.setattr(
        exact_copies,
        "text_digest",
        lambda: digest.otherwise(raise_error("hashed needlessly")),
    )
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, SIMILAR_TEXTS)),
        expected_rows(enumerate(SIMILAR_TEXTS)),
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = with_conflicting_columns(create_documents_df(spark, build_edge_case_rows()))
    deduplicated_rows = collect_as_dicts(drop_exact_duplicates(docs))
    input_rows = collect_as_dicts(docs)
    assert all(row in input_rows for row in deduplicated_rows)
    assert_same_rows(
        [row["doc_id"] for row in deduplicated_rows],
        [row[0] for row in expected_rows(build_edge_case_rows()) if row[3]],
    )


def test_handles_empty_input(spark):
    assert (
        collect_as_dicts(find_exact_duplicates(create_documents_df(spark, [])))
        == collect_as_dicts(drop_exact_duplicates(create_documents_df(spark, [])))
        == []
    )
