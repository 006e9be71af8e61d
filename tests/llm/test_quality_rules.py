import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.isolation_forest import IsolationForest
from gleanery.llm.quality_rules import QualityRules
from gleanery.llm.text_statistics import compute_batch_statistics
from tests.llm.corpora import (
    create_documents_df,
    create_labels_df,
    generate_labelled_corpus,
    build_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, collect_as_dicts

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    n_words, *_, n_repeat_words = base_statistics(text)
    return n_words < 50 or 2 * n_repeat_words > n_words


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a#>é😀  \n\r\x0b", "a b ", "a a\n"])).map("".join),
        min_size=1,
    )
)
def test_statistics_match_reference_implementation(texts):
    counts = compute_batch_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_METRIC_COLUMNS))) == list(
        map(base_statistics, texts)
    )


def test_isolation_forest_scores_outliers_high_and_identical_points_neutral():
    points = np.random.default_rng(0).normal(size=(2_000, 3))
    inlier_score, borderline_score, outlier_score = IsolationForest(
        points, 50, 256, seed=0
    ).score(np.array([[0, 0, 0], [0, 3, 0], [6, 6, 6]]))
    assert inlier_score < 0.45 < borderline_score < 0.65 < outlier_score
    assert np.allclose(
        IsolationForest(np.ones((40, 2)), 5, 32, seed=0).score(np.ones((1, 2))), 0.5
    )


def test_rejects_unlabelled_low_quality_documents_even_when_heavily_duplicated(spark):
    corpus = generate_labelled_corpus(1_000)
    rows = [row[:2] for row in corpus] + [
        (doc_id, corpus[700][1]) for doc_id in range(1_000, 1_500)
    ]
    labels = create_labels_df(
        spark, [(doc_id, label) for doc_id, _, label in corpus[:500]]
    )
    retained_ids = {
        row["doc_id"]
        for row in collect_as_dicts(
            QualityRules().drop_rejected(create_documents_df(spark, rows), labels)
        )
    }
    assert (
        sum((doc_id in retained_ids) == label for doc_id, _, label in corpus[500:])
        >= 490
    )
    assert max(retained_ids) < 1_000


def test_only_base_rules_reject_edge_cases_without_negative_labels(spark):
    unique_words = generate_words("edge", 60, vocabulary=10**9)
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:15] + unique_words[:45],
        unique_words[:15] + unique_words[:44],
    ]
    rows = [*build_edge_case_rows(), *enumerate(map(" ".join, boundary_cases), 100)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    labels = create_labels_df(
        spark, [(4, 1), (4, 1), (5, 0), (5, 1), (6, None), (None, 0), (999, 0)]
    )
    expected = [
        (
            doc_id,
            *base_statistics(text),
            fails_base_rules(text),
            not fails_base_rules(text),
        )
        for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]
    assert_same_rows(
        QualityRules()
        .judge(docs, labels)
        .select("doc_id", *BASE_METRIC_COLUMNS, "base_failed", "kept"),
        expected,
    )
    retained_rows = [
        row for row in collect_as_dicts(docs) if not fails_base_rules(row["text"])
    ]
    assert_same_rows(QualityRules().drop_rejected(docs, labels), retained_rows)


def test_empty_input(spark):
    empty_inputs = create_documents_df(spark, []), create_labels_df(spark, [])
    assert (
        collect_as_dicts(QualityRules().judge(*empty_inputs))
        == collect_as_dicts(QualityRules().drop_rejected(*empty_inputs))
        == []
    )
