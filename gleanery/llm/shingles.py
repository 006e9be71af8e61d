"""Task-local word shingling, PartEnum signature generation and exact Jaccard verification.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleanery.llm import arrays


class ShingleSets(NamedTuple):
    """Distinct shingles per text as a ragged array, with exact batch-local keys and hashes stable across batches."""

    keys: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def build_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Build the set of word shingles for each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    # Pad each text with word code 0 so that short texts still produce a full-width shingle.
    padded = np.insert(words.codes + 1, np.repeat(words.offsets[1:], width - 1), 0)
    starts = arrays.concat_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(texts)), n_shingles
    )
    keys = arrays.factorize(
        arrays.encode_composite_keys(*(padded[starts + k] for k in range(width)))
    )
    row_ids = np.repeat(np.arange(len(texts)), n_shingles)
    row_and_key = arrays.encode_composite_keys(row_ids, keys)
    order = np.argsort(row_and_key)
    distinct = order[arrays.find_run_offsets(row_and_key[order])[:-1]]
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, vocab_bytes)], np.uint64)[
        padded
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(width):
        hashes = arrays.mix64(hashes + word_hashes[starts + k])
    return ShingleSets(
        keys[distinct],
        hashes[distinct],
        np.searchsorted(row_ids[distinct], np.arange(len(texts) + 1)),
    )


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which sets with a Jaccard similarity of at least ``threshold`` always share signatures.

    Such sets have a bounded Hamming distance. The hash domain is split into enough partitions that the sets differ by
    at most ``left_out`` shingles in one of them. Each partition is split into ``pieces`` subpartitions, and every
    subset that omits ``left_out`` of them yields a signature, so one signature avoids all differences. Partitioning
    depends on the size band, and a set gets signatures for every band that could contain the larger set of a pair.

    Signatures of empty subpartitions would collide across unrelated sets, so they are skipped. A set uses successive
    partitions until the allowed differences cannot change all its non-empty signatures, and falls back to every
    signature only if it runs out of partitions. An extra margin ensures that similar sets share more than
    ``spare(size)`` signatures, so that many of a set's most frequent signatures (boilerplate) can be pruned.
    """

    threshold: Fraction
    pieces: int = 3
    left_out: int = 1
    shingles_per_spare: int = 40

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        return sizes // self.shingles_per_spare + 1

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    @cached_property
    def _band_tops(self) -> np.ndarray:
        return np.unique((1.5 ** np.arange(60)).astype(np.int64))

    def _needed_strength(
        self, sizes: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the maximum Hamming distance to a match in the band, plus one and a margin for prunable signatures."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        max_match_sizes = self._largest_partner(sizes)
        max_distances = (
            (sizes + np.minimum(max_match_sizes, upper_bounds))
            * ratio.numerator
            // ratio.denominator
        )
        return max_distances + 1 + (self.left_out + 1) * self.spare(max_match_sizes)

    def _parts(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return each band's partition count: enough for its largest sets, plus a margin for nearly empty partitions."""
        return (
            self._needed_strength(upper_bounds, upper_bounds)
            * 21
            // (20 * (self.left_out + 1))
            + 2
        )

    def _piece_sums(
        self, hashes: np.ndarray, sizes: np.ndarray, n_partitions: np.ndarray
    ) -> np.ndarray:
        """Sum the hashes in each subpartition (0 if empty), returning one row per partition of each consecutive set."""
        offsets = arrays.lengths_to_offsets(n_partitions * self.pieces)
        subpartition_ids = (hashes >> 33).astype(np.int64) * np.repeat(
            n_partitions * self.pieces, sizes
        ) >> 31
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, subpartition_ids + np.repeat(offsets[:-1], sizes), hashes)
        return sums.reshape(-1, self.pieces)

    def sign(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of each set as a ragged array. Empty sets have no signatures."""
        sizes = np.diff(sets.offsets)
        first_band = np.searchsorted(self._band_tops, sizes)
        n_bands = (
            np.searchsorted(self._band_tops, self._largest_partner(sizes))
            - first_band
            + 1
        ) * (sizes > 0)
        row_ids = np.repeat(np.arange(len(sizes)), n_bands)
        band_ids = arrays.concat_ranges(first_band, n_bands)
        row_sizes = sizes[row_ids]
        upper_bounds = self._band_tops[band_ids]
        n_partitions = self._parts(upper_bounds)
        sums = self._piece_sums(
            sets.hashes[arrays.concat_ranges(sets.offsets[row_ids], row_sizes)],
            row_sizes,
            n_partitions,
        )
        subsets = combinations(range(self.pieces), self.pieces - self.left_out)
        projections = np.stack(
            [
                sum(sums[:, subpartition] for subpartition in subset)
                for subset in subsets
            ],
            1,
        )
        # A partition's strength is the number of differences needed to change all its non-empty signatures.
        cum_strength = arrays.lengths_to_offsets(
            np.minimum(np.count_nonzero(sums, axis=1), self.left_out + 1)
        )
        partition_offsets = arrays.lengths_to_offsets(n_partitions)
        target = cum_strength[partition_offsets[:-1]] + self._needed_strength(
            row_sizes, upper_bounds
        )
        is_needed = cum_strength[:-1] < np.repeat(target, n_partitions)
        is_exhausted = cum_strength[partition_offsets[1:]] < target
        mask = (
            is_needed[:, None] & (projections != 0)
            | np.repeat(is_exhausted, n_partitions)[:, None]
        )
        projection_ids = arrays.concat_ranges(band_ids << 40, n_partitions)[
            :, None
        ] << 16 | np.arange(projections.shape[1])
        signatures = projections[mask] + arrays.mix64(
            projection_ids[mask].view(np.uint64)
        )
        return (
            signatures.view(np.int64),
            arrays.lengths_to_offsets(mask.sum(1))[
                partition_offsets[arrays.lengths_to_offsets(n_bands)]
            ],
        )


class JaccardVerifier:
    """Exact Jaccard similarity checks between the shingle sets of one batch."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self.sets = sets
        self.sizes = np.diff(sets.offsets)
        self.threshold = threshold
        self._marks = np.zeros(len(sets.keys), np.int32)

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        return self.sets.keys[
            arrays.concat_ranges(self.sets.offsets[rows], sizes)
        ], arrays.lengths_to_offsets(sizes)

    def _reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _viable(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows whose overlap with the union of all other rows is large enough for a possible match."""
        keys, offsets = self._pool(rows)
        np.add.at(self._marks, keys, np.int32(1))
        n_shared = arrays.row_sums(self._marks[keys] > 1, offsets)
        self._marks[keys] = 0
        return rows[self._reaches(n_shared, self.sizes[rows])]

    def _compare(self, row: int, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate sets whose similarity to ``row`` meets the threshold."""
        row_keys = self.sets.keys[self.sets.offsets[row] : self.sets.offsets[row + 1]]
        self._marks[row_keys] = 1
        intersection = arrays.row_sums(self._marks[keys], offsets)
        self._marks[row_keys] = 0
        return self._reaches(
            intersection, len(row_keys) + np.diff(offsets) - intersection
        )

    def spanning_links(self, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield edges linking rows to the first row of their connected component, skipping candidates already visited."""
        unvisited = self._viable(rows)
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            candidates = self._pool(unvisited)
            while frontier and len(unvisited):
                is_similar = self._compare(frontier.pop(), *candidates)
                if is_similar.any():
                    frontier.extend(unvisited[is_similar])
                    yield from ((row, root) for row in unvisited[is_similar])
                    unvisited = unvisited[~is_similar]
                    candidates = self._pool(unvisited)

    def all_links(self, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (later row, earlier row) pair that meets the similarity threshold."""
        rows = self._viable(rows)
        for next_index, row in enumerate(rows[:-1], 1):
            later_rows = rows[next_index:]
            yield from (
                (other, row)
                for other in later_rows[self._compare(row, *self._pool(later_rows))]
            )
