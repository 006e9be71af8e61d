"""A fastText-style quality classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a softmax
layer maps to the probability of label 1. Training uses stochastic gradient descent (SGD) on a bounded sample of the
labelled documents, with features extracted on the executors. Scoring reads each text once and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gleanery.llm import arrays
from gleanery.llm.corpus import (
    get_consistent_labels,
    doc_id,
    sample_by_hash,
    valid_utf8_text,
    workspace,
)
from gleanery.storage import materialize


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes a text's words, word bigrams and the character n-grams of each "<word>" into 2**bits buckets."""

    bits: int = 18
    shortest: int = 3
    longest: int = 5

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * 0x9E3779B97F4A7C15 >> 64 - self.bits).view(np.int64)

    def of_vocabulary(
        self, vocabulary: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, and its feature buckets as a ragged array (values and offsets)."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)),
            np.uint64,
            len(vocabulary),
        )
        lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
        delimited = f"<{'><'.join(vocabulary)}>" + " " * self.longest
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        offsets = arrays.lengths_to_offsets(lengths)
        n_chars = offsets[-1]
        remaining = np.repeat(offsets[1:], lengths) - np.arange(n_chars)
        # One row per character, with the hashes of the word (if any) and the n-grams starting at that position.
        sizes = range(self.shortest, self.longest + 1)
        ngrams = np.zeros((n_chars, 1 + len(sizes)), np.uint64)
        mask = np.zeros((n_chars, 1 + len(sizes)), bool)
        ngrams[offsets[:-1], 0], mask[offsets[:-1], 0] = hashes, True
        rolling_hash = np.zeros(n_chars, np.uint64)
        for n in range(1, self.longest + 1):
            rolling_hash = (
                rolling_hash + code_points[n - 1 : n - 1 + n_chars]
            ) * 0xD6E8FEB86659FD93
            if n in sizes:
                ngrams[:, 1 + n - self.shortest], mask[:, 1 + n - self.shortest] = (
                    rolling_hash,
                    remaining >= n,
                )
        counts = 1 + sum(np.maximum(lengths - n + 1, 0) for n in sizes)
        return hashes, self._bucket(ngrams[mask]), arrays.lengths_to_offsets(counts)

    def of_pairs(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the bucket of the bigram starting at each word, given word hashes and per-text offsets.

        Bigrams already seen in the same text map to bucket 0; a bag of features can't otherwise capture repetition.
        """
        next_hashes = np.roll(hashes, -1)
        next_hashes[offsets[offsets > 0] - 1] = 0
        bigrams = arrays.mix64(hashes) + next_hashes
        codes = arrays.factorize(
            bigrams ^ arrays.offsets_to_row_indices(offsets).view(np.uint64)
        )
        is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        return self._bucket(bigrams) * is_new

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        words = arrays.split_words(texts)
        hashes, buckets, offsets = self.of_vocabulary(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        bigrams = self.of_pairs(hashes[words.codes], words.offsets)
        sizes = np.diff(offsets)
        for start, end in zip(words.offsets, words.offsets[1:]):
            codes, word_counts = np.unique(words.codes[start:end], return_counts=True)
            features = np.concatenate(
                [
                    buckets[arrays.concat_ranges(offsets[codes], sizes[codes])],
                    bigrams[start:end],
                ]
            )
            counts = np.concatenate(
                [np.repeat(word_counts, sizes[codes]), np.ones(end - start)]
            )
            distinct, inverse = np.unique(features, return_inverse=True)
            yield distinct.astype(np.int32), (
                np.bincount(inverse, counts) / max(counts.sum(), 1)
            ).astype(np.float32)

    def means(self, texts: pa.Array, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features, or 0 for a text with no features."""
        words = arrays.split_words(texts)
        hashes, buckets, offsets = self.of_vocabulary(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        word_sums = arrays.row_sums(bucket_values[buckets], offsets, np.float64)[
            words.codes
        ]
        word_sums += bucket_values[self.of_pairs(hashes[words.codes], words.offsets)]
        n_features = arrays.row_sums(np.diff(offsets)[words.codes] + 1, words.offsets)
        return arrays.row_sums(word_sums, words.offsets, np.float64) / np.maximum(
            n_features, 1
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    The sample holds at most ``max_examples`` documents, whose distinct features (8 bytes each) total at most
    ``max_features``.
    """

    max_examples: int = 8_000
    max_features: int = 12_000_000
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with embeddings (buckets x dimensions), softmax weights (dimensions x 2) and biases."""

    subwords: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        hasher: SubwordHasher = SubwordHasher(),
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train a classifier on ``labels`` (doc_id, label). The result is independent of row order.

        Labels other than 0 and 1, unmatched labels and conflicting labels are ignored. Exact duplicate rows count
        once. With no training examples, every text scores 0.5.
        """
        examples = _collect_training_examples(docs, labels, hasher, training)
        rng = np.random.default_rng(training.seed)
        model = cls(
            hasher,
            np.zeros((2**hasher.bits, training.dimensions), np.float32),
            rng.normal(0, training.dimensions**-0.5, (training.dimensions, 2)).astype(
                np.float32
            ),
            np.zeros(2, np.float32),
        )
        if examples:
            # Mean pooling shrinks each embedding's gradient, so rescale it to give the mean a normal step size.
            grad_scale = 1 / max(
                float(np.median([freqs @ freqs for _, _, freqs in examples])), 1e-6
            )
            for step, index in enumerate(
                rng.integers(len(examples), size=training.steps)
            ):
                model._descend(
                    *examples[index],
                    training.learning_rate * (1 - step / training.steps),
                    grad_scale,
                )
        return model

    def _descend(
        self,
        label: int,
        buckets: np.ndarray,
        freqs: np.ndarray,
        lr: float,
        grad_scale: float,
    ) -> None:
        """Take one SGD step on a single example's cross-entropy loss."""
        vectors = self.embeddings.take(buckets, axis=0)
        doc_embedding = freqs @ vectors
        logits = doc_embedding @ self.weights + self.biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        # Cap the scale, or texts with few distinct features would get much larger updates to their mean embedding.
        grad_scale = min(grad_scale, 1 / max(float(freqs @ freqs), 1e-12))
        vectors -= np.outer(freqs, lr * grad_scale * (self.weights @ error))
        self.embeddings[buckets] = vectors
        self.weights[:] -= np.outer(doc_embedding, lr * error) / (
            1 + doc_embedding @ doc_embedding
        )
        self.biases[:] -= lr * error

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and score (probability of label 1) per row. Text with no words is scored on biases alone."""
        # The model is linear up to the softmax, so each task needs only one scalar per bucket.
        contrast = np.array([-1.0, 1.0])
        hasher = self.subwords
        margins = self.embeddings @ (self.weights @ contrast)
        bias = self.biases @ contrast

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches, "text"):
                margin = hasher.means(batch["text"], margins) + bias
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.exp(-np.logaddexp(0, -margin)),
                    }
                )

        return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, hasher: SubwordHasher, training: TrainingConfig
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Collect a bounded training sample to the driver as (label, buckets, relative frequencies) per document."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            buckets, freqs = zip(*hasher.bags(batch["text"]))
            sizes = np.array(list(map(len, buckets)))
            features = {
                "buckets": [arr.tobytes() for arr in buckets],
                "shares": [arr.tobytes() for arr in freqs],
            }
            yield pa.record_batch(
                {"ticket": batch["ticket"], "label": batch["label"], "size": sizes}
                | features
            )

    with workspace(docs.sparkSession):
        matched_labels = materialize(
            get_consistent_labels(labels).join(
                docs.select(doc_id()).distinct(), "doc_id"
            )
        )
        sampled_labels = sample_by_hash(
            matched_labels, "doc_id", training.max_examples, training.seed
        )
        texts = (
            docs.select(doc_id(), valid_utf8_text())
            .join(broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        featurized = materialize(
            texts.withColumn("ticket", xxhash64("doc_id", "text")).mapInArrow(
                extract_features,
                "ticket bigint, label int, size bigint, buckets binary, shares binary",
            )
        )
        sizes = (
            featurized.select("ticket", "size")
            .orderBy("ticket")
            .limit(training.max_examples)
            .toArrow()
        )
        sample_keys = sizes["ticket"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= training.max_features
        ]
        if not len(sample_keys):
            return []
        sample = sorted(
            featurized.filter(col("ticket") <= int(sample_keys[-1])).toLocalIterator()
        )
    return [
        (
            row.label,
            np.frombuffer(row.buckets, np.int32),
            np.frombuffer(row.shares, np.float32),
        )
        for row in sample
    ]
