"""Check queries on the sample tables against reference SQL or the operator tests' brute-force implementations."""

from hashlib import sha256
from zlib import crc32

import pytest

from gleanery.llm import queries
from tests.llm import test_bpe, test_line_chunks, test_repeated_spans
from tests.llm.corpora import run_reference_sql
from tests.llm.test_packing import (
    best_fit_decreasing,
    expected_pieces,
    validate_and_group_sequences,
)
from tests.llm.test_personal_data import find_base_spans
from tests.llm.test_quality_rules import base_statistics, fails_base_rules
from tests.support import assert_same_rows, collect_as_dicts


@pytest.fixture
def texts(sample):
    return [(row["doc_id"], row["text"]) for row in sample["documents"]]


@pytest.fixture
def labels(sample):
    return {row["doc_id"]: row["quality"] for row in sample["labels"]}


def get_validated_query_rows(spark, sample, query, schema):
    """Run a query, assert that its leading columns match the schema, and collect those columns."""
    result = query(spark, sample.folder)
    leading_dtypes = result.dtypes[: schema.count(",") + 1]
    assert ", ".join(f"{name} {dtype}" for name, dtype in leading_dtypes) == " ".join(
        schema.split()
    )
    return collect_as_dicts(result.select(*dict(leading_dtypes)))


def test_exact_duplicates(spark, sample):
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    actual = get_validated_query_rows(spark, sample, queries.exact_copies, schema)
    assert_same_rows(actual, run_reference_sql(queries.EXACT_COPIES_SQL, sample.folder))


def test_similar_documents(spark, sample):
    schema = (
        "doc_id bigint, n_shingles bigint, component_id bigint, component_size bigint"
    )
    actual = get_validated_query_rows(spark, sample, queries.similar_documents, schema)
    assert_same_rows(
        actual, run_reference_sql(queries.SIMILAR_DOCUMENTS_SQL, sample.folder)
    )


def test_personal_data_spans(spark, sample, texts):
    schema = """doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string,
        spans string"""
    actual = {
        row["doc_id"]: row
        for row in get_validated_query_rows(
            spark, sample, queries.personal_data_spans, schema
        )
    }
    for doc_id, text in texts:
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_base_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(actual[doc_id].values())[1:6] == [
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(actual[doc_id]["spans"].split(","))


def test_repeated_span_removal(spark, sample, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_repeated_spans.expected_rows(
            texts, 200
        )
    ]
    assert_same_rows(
        get_validated_query_rows(spark, sample, queries.repeated_spans, schema),
        expected,
    )


def test_token_round_trip(spark, sample, texts, load_tokenizer):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in test_bpe.expected_rows(
            texts, load_tokenizer("word_bpe_49k.json")[1]
        )
    ]
    assert_same_rows(
        get_validated_query_rows(spark, sample, queries.token_round_trip, schema),
        expected,
    )


def test_repeated_line_chunks(spark, sample, texts):
    assert_same_rows(
        queries.repeated_line_chunks(spark, sample.folder),
        test_line_chunks.expected_rows(texts),
    )


def test_formatted_chats(spark, sample):
    actual = {
        row["conv_id"]: row
        for row in collect_as_dicts(queries.formatted_chats(spark, sample.folder))
    }
    for message in sample["conversations"]:
        assert (
            f"<|im_start|>{message['role']}\n{message['text']}<|im_end|>\n"
            in actual[message["conv_id"]]["text"]
        )
    assert {row["roles"][-1] for row in actual.values()} == {"assistant"}


def test_packed_pieces(spark, sample, texts, load_tokenizer):
    schema = """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint,
        offset bigint"""
    reference_tokenizer = load_tokenizer("byte_bpe_50k.json")[1]
    actual = get_validated_query_rows(spark, sample, queries.packed_pieces, schema)
    expected = [
        (*piece, crc32(ids))
        for *piece, ids in expected_pieces(texts, reference_tokenizer, 1024)
    ]
    assert_same_rows([list(row.values())[:5] for row in actual], expected)
    assert len(validate_and_group_sequences(actual, 1024)) <= best_fit_decreasing(
        [row["length"] for row in actual], 1024
    )


def test_quality_scores(spark, sample, texts, labels):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = get_validated_query_rows(spark, sample, queries.quality_scores, schema)
    expected = [(doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in texts]
    assert_same_rows([(row["doc_id"], row["held_out"]) for row in actual], expected)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in actual)
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in actual
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.96 * len(correct)


def test_quality_verdicts(spark, sample, texts, labels):
    schema = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean"""
    actual = get_validated_query_rows(spark, sample, queries.quality_verdicts, schema)
    expected = [
        (doc_id, *base_statistics(text), fails_base_rules(text))
        for doc_id, text in texts
    ]
    assert_same_rows([list(row.values())[:-1] for row in actual], expected)
    assert not any(row["kept"] for row in actual if row["base_failed"])
    correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in actual
        if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.98 * len(correct)


@pytest.mark.parametrize(
    "query", [queries.repeated_spans, queries.similar_documents, queries.packed_pieces]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample, load_tokenizer, request, query
):
    baseline_rows = collect_as_dicts(query(spark, sample.folder))
    request.getfixturevalue("losing_shuffles")
    assert_same_rows(query(spark, sample.folder), baseline_rows)
