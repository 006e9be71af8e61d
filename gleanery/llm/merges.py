"""Apply byte-pair encoding (BPE) merges to batches of words."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Repeatedly scanning for the minimum rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_THRESHOLD = 128

_DELETED = -1


class MergeTable:
    """Ranked BPE merges for a vocabulary. Within a word, the leftmost adjacent pair of lowest rank is merged first."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._unranked = len(pairs)
        self._pairs = pd.Index(list(ranks), dtype=np.int64)
        self._ranks = np.array([*ranks.values(), self._unranked], np.int32)
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a ragged array of byte ids, one row per word, into a ragged array of token ids."""
        tokens = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_THRESHOLD
        self._merge_short(tokens, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            tokens[word_slice] = self._merge_long(tokens[word_slice].tolist())
        boundaries = np.flatnonzero(tokens != _DELETED)
        return tokens[boundaries], np.searchsorted(boundaries, offsets)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each word has a contiguous row of token boundaries and one of pair ranks.

        Words with the same token count form a matrix. Each step finds the minimum rank in every row, deletes that
        boundary and updates the two neighbouring ranks. The rows are then batched with the words one token shorter.
        """
        pair_ranks = np.append(
            self._rank(tokens[:-1], tokens[1:]), np.int32(self._unranked)
        )
        pair_ranks[starts + lengths - 1] = self._unranked
        max_width = int(lengths.max(initial=0))
        boundaries = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_rows = (starts[lengths == width, None] + np.arange(width)).astype(
                np.int32
            )
            boundaries = np.concatenate([boundaries, new_rows])
            ranks = np.concatenate([ranks, pair_ranks[new_rows]])
            merge_pos = ranks.argmin(1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < self._unranked
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            tokens[boundaries[can_merge, merge_pos[can_merge] + 1]] = _DELETED
            boundaries = boundaries[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            rows = np.arange(len(ranks))
            merge_pos = merge_pos[can_merge]
            tokens[boundaries[rows, merge_pos]] = self._results[min_ranks[can_merge]]
            ranks[rows, merge_pos] = self._unranked
            for left in (merge_pos - 1, merge_pos):
                in_bounds = (left >= 0) & (left < width - 2)
                row, left = rows[in_bounds], left[in_bounds]
                ranks[row, left] = self._rank(
                    tokens[boundaries[row, left]], tokens[boundaries[row, left + 1]]
                )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one long word using a heap and a linked list, in the same merge order as ``_merge_short``."""
        end = len(tokens)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int]] = []

        def pair_at(left: int) -> int:
            return (
                tokens[left] << 32 | tokens[next_idx[left]]
                if 0 <= left and next_idx[left] < end
                else _DELETED
            )

        def push_candidate(left: int) -> None:
            if (pair := pair_at(left)) in self._rank_of_pair:
                heapq.heappush(heap, (self._rank_of_pair[pair], left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if pair == pair_at(left):
                right = next_idx[left]
                tokens[left], tokens[right] = self._results.item(rank), _DELETED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return tokens
