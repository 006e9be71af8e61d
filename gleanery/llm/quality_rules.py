"""Quality filtering using isolation forests over text statistics, with thresholds calibrated from labels.

Two fixed rules reject very short and highly repetitive texts. The remaining texts get an anomaly score from one
isolation forest per feature group. Each group's threshold is then calibrated on the labelled rows, so anomalies that
the labels don't associate with low quality cause no rejections.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    greatest,
    isnull,
    lit,
    when,
)

from gleanery.functions.columns import unique_column_name
from gleanery.llm.corpus import (
    get_consistent_labels,
    document_key,
    sample_by_hash,
    workspace,
)
from gleanery.llm.isolation_forest import IsolationForest
from gleanery.llm.text_statistics import STATISTICS, text_statistics
from gleanery.operators.sieve import left_join_with_bloom_filter
from gleanery.storage import materialize

# The ratio features of each forest, as (numerator, denominator) column pairs.
FEATURE_GROUPS = {
    "spelling": (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_marks", "word_chars"),
        ("n_marked_words", "n_words"),
        ("n_plain_words", "n_words"),
        ("n_short_words", "n_words"),
    ),
    "repetition": (("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words")),
}

# Thresholds are multiples of 1 / _SCORE_BINS, which bounds the size of the calibration histogram.
_SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityRules:
    """A document quality filter that combines fixed rules with calibrated isolation forests.

    ``cost_of_loss`` is the cost of rejecting a good document relative to keeping a bad one.

    ``labels`` has columns doc_id and label (1 = good). Null, unmatched and conflicting labels are ignored. With no
    negative labels, only the fixed rules reject documents. Each tree is fitted on ``tree_size`` distinct texts sampled
    from the whole corpus, so duplicates don't make a text less anomalous. Calibration uses all labelled rows, and a
    score equal to the threshold passes. Null or blank text fails the fixed rules. Identical texts get the same result.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    # Low-quality texts cluster together, so in a larger subsample they mask each other and stop scoring as outliers.
    tree_size: int = 64
    cost_of_loss: float = 2.0
    seed: int = 0

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return doc_id, text statistics, base_failed, each <group>_score (null if base_failed) and kept per row."""
        return (
            self._verdicts(docs, labels).select("document.doc_id", "*").drop("document")
        )

    def drop_rejected(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all columns. Only candidates for rejection are shuffled."""
        with workspace(docs.sparkSession) as persist:
            rejected = persist(
                self._verdicts(docs, labels)
                .filter("NOT kept")
                .groupBy("document", "kept")
                .count()
            )
        flag_col = unique_column_name("verdict", docs)
        return (
            left_join_with_bloom_filter(docs, document_key(), rejected, flag_col)
            .filter(isnull(flag_col))
            .drop(flag_col)
        )

    def _verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        with workspace(docs.sparkSession) as persist:
            stats = materialize(
                text_statistics(docs).withColumn("base_failed", base_failed)
            )
            distinct_stats = (
                stats.filter("NOT base_failed")
                .select("document.text_hash", *STATISTICS)
                .distinct()
            )
            sample = sample_by_hash(
                materialize(distinct_stats),
                "text_hash",
                self.trees * self.tree_size,
                self.seed,
            )
            features = sample.select(
                *(_features(group).alias(group) for group in FEATURE_GROUPS)
            ).toArrow()
            score_cols = {
                f"{group}_score": self._anomaly(group, features[group].combine_chunks())
                for group in FEATURE_GROUPS
            }
            scored = persist(stats.withColumns(score_cols))
            distinct_scores = (
                scored.filter("NOT base_failed")
                .select("document.*", *score_cols)
                .distinct()
            )
            labelled = materialize(
                distinct_scores.join(get_consistent_labels(labels), "doc_id")
            )
            conditions = [
                _bin_score(score_col) <= self._calibrate(labelled, score_col)
                for score_col in score_cols
            ]
        return scored.withColumn(
            "kept",
            reduce(lambda acc, cond: acc & cond, conditions, ~col("base_failed")),
        )

    def _anomaly(self, group: str, sample: pa.Array) -> Column:
        width = len(FEATURE_GROUPS[group])
        forest = IsolationForest(
            _to_matrix(sample, width), self.trees, self.tree_size, self.seed
        )

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(forest.score(_to_matrix(features, width)))

        return when(~col("base_failed"), score(_features(group)))

    def _calibrate(self, labelled: DataFrame, score_col: str) -> int:
        """Return the highest score bin to keep, chosen to minimize the misclassification cost.

        Ties resolve to the median tied bin, or to the top bin if keeping everything is optimal.
        """
        histogram = np.zeros((2, _SCORE_BINS + 1))
        for label, score_bin, count in (
            labelled.groupBy("label", _bin_score(score_col)).count().collect()
        ):
            histogram[label, score_bin] = count
        false_positives, true_positives = histogram.cumsum(axis=1)
        costs = false_positives + self.cost_of_loss * (
            true_positives[-1] - true_positives
        )
        best_bins = np.flatnonzero(costs == costs.min())
        return (
            _SCORE_BINS
            if best_bins[-1] == _SCORE_BINS
            else int(best_bins[len(best_bins) // 2])
        )


def _features(group: str) -> Column:
    return array(
        *(
            col(num) / greatest(col(denom), lit(1))
            for num, denom in FEATURE_GROUPS[group]
        )
    )


def _to_matrix(features: pa.Array, width: int) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, width)


def _bin_score(score_col: str) -> Column:
    return ceil(col(score_col) * _SCORE_BINS)
