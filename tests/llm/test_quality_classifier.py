import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm.quality_classifier import (
    QualityClassifier,
    SubwordHasher,
    TrainingConfig,
)
from tests.llm.corpora import (
    create_documents_df,
    create_labels_df,
    generate_labelled_corpus,
    build_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, collect_as_dicts

CORPUS = generate_labelled_corpus(400)
LABELS = [(doc_id, label) for doc_id, _, label in CORPUS[:200]]
SHORT_TRAINING = TrainingConfig(steps=3_000)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, [row[:2] for row in CORPUS])


@pytest.fixture(scope="module")
def classifier(spark, docs):
    return QualityClassifier.train(
        docs, create_labels_df(spark, LABELS), training=SHORT_TRAINING
    )


def test_classifies_held_out_documents_accurately(classifier, docs):
    scores = {
        row["doc_id"]: row["score"] for row in collect_as_dicts(classifier.score(docs))
    }
    assert (
        sum((scores[doc_id] >= 0.5) == label for doc_id, _, label in CORPUS[200:])
        >= 198
    )


def test_detects_repetition_of_unseen_words(spark):
    def generate_text(doc_id):
        words = generate_words(doc_id, 60, vocabulary=10**9)
        return " ".join(words if doc_id % 4 else words[:6] * 10)

    docs = create_documents_df(spark, map(generate_text, range(200)))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    scores = QualityClassifier.train(
        docs, create_labels_df(spark, labels[:120]), training=SHORT_TRAINING
    ).score(docs)
    assert_same_rows(scores.selectExpr("doc_id", "int(score >= 0.5)"), labels)


def test_score_is_softmax_of_averaged_embeddings(spark, classifier):
    texts = [CORPUS[7][1], "a", "", CORPUS[8][1][:90] + CORPUS[7][1][:60]]
    expected = []
    for buckets, feature_weights in classifier.subwords.bags(pa.array(texts)):
        exp_logits = np.exp(
            feature_weights @ classifier.embeddings[buckets] @ classifier.weights
            + classifier.biases
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    actual = collect_as_dicts(
        classifier.score(create_documents_df(spark, texts)).orderBy("doc_id")
    )
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-4)


def test_features_are_unigrams_bigrams_and_character_ngrams():
    # 'été' yields a unigram, an end-of-text bigram, and the n-grams <ét été té> <été été> <été>.
    (buckets, feature_weights), (other_buckets, _) = SubwordHasher(bits=30).bags(
        pa.array(["été", "étés"])
    )
    assert feature_weights.tolist() == [1 / 8] * 8
    assert len(np.intersect1d(buckets, other_buckets)) == len(["<ét", "été", "<été"])


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, classifier, docs
):
    noisy_labels = [
        (None, 1),
        (300, None),
        (301, 7),
        (302, 0),
        (302, 1),
        (10**9, 0),
        *LABELS[:20],
    ]
    noisy_docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id < 50")).repartition(5)
    )
    retrained = QualityClassifier.train(
        noisy_docs,
        create_labels_df(spark, noisy_labels + LABELS[::-1]),
        training=SHORT_TRAINING,
    )
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_features": 1_500}])
def test_training_sample_respects_size_limits(spark, docs, bound):
    model = QualityClassifier.train(
        docs,
        create_labels_df(spark, LABELS),
        training=TrainingConfig(steps=300, **bound),
    )
    assert 0 < model.embeddings.any(axis=1).sum() <= 1_500


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, build_edge_case_rows()))
    labels = create_labels_df(spark, [(1, 0), (2, 0), (3, 0), (5, 1), (6, 1), (7, 1)])
    actual = collect_as_dicts(
        QualityClassifier.train(docs, labels, training=TrainingConfig(steps=200)).score(
            docs
        )
    )
    assert_same_rows(
        [row["doc_id"] for row in actual],
        [doc_id for doc_id, _ in build_edge_case_rows()],
    )
    assert all(0 <= row["score"] < 0.5 for row in actual if row["doc_id"] in (1, 2, 3))
    assert all(0.5 < row["score"] <= 1 for row in actual if row["doc_id"] in (5, 6))


def test_empty_documents_and_labels(spark, docs):
    untrained = QualityClassifier.train(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert {row["score"] for row in collect_as_dicts(untrained.score(docs))} == {0.5}
    assert collect_as_dicts(untrained.score(create_documents_df(spark, []))) == []
