"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Kärkkäinen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A text is an integer array terminated by a unique
sentinel, 0.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gleanery.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Marks a suffix array slot that the current pass has yet to fill.
_PENDING = -1
# Below this many slots, a plain loop is faster than vectorized operations.
_SHORT_RUN_THRESHOLD = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    if text.max() == len(text) - 1 and np.bincount(text).all():
        sa = np.empty(len(text), np.int32)
        sa[text] = np.arange(len(text))
        return sa
    is_s_type = _is_s_type(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # Induced sorting orders the leftmost S-type (LMS) substrings regardless of seed order. Their ranks form a reduced
    # text of at most half the length, whose suffix array gives the order of the LMS suffixes.
    sa = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[sa[is_lms[sa]]]
    return _induced_sort(
        text,
        is_s_type,
        lms_positions[
            build_suffix_array(_rank_lms_substrings(text, lms_positions, lms_order))
        ],
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next one). The last suffix is S-type by definition."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_ascending = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    mismatches = (
        text[concat_ranges(starts[same_length], lengths[same_length])]
        != text[concat_ranges(starts[same_length + 1], lengths[same_length])]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length + 1] = row_sums(
        mismatches, lengths_to_offsets(lengths[same_length]), bool
    )
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    tails = np.cumsum(bucket_sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    is_s_slot = np.repeat(
        np.tile([False, True], len(bucket_sizes)),
        np.stack([bucket_sizes - s_counts, s_counts], 1).ravel(),
    )
    prev_symbols = np.roll(text, 1).astype(np.int32)
    prev_is_s_type = np.roll(is_s_type, 1)
    prev_symbols[0] = -1
    # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass leaves empty.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_buckets = text[sorted_lms]
    shifts = tails - np.cumsum(np.bincount(lms_buckets, minlength=len(bucket_sizes)))
    sa[shifts[lms_buckets] + np.arange(len(sorted_lms))] = sorted_lms
    _induce_pass(sa, np.where(prev_is_s_type, -1, prev_symbols), tails - bucket_sizes)
    sa[1:][is_s_slot[1:]] = _PENDING
    reversed_sa = sa[::-1].copy()
    _induce_pass(
        reversed_sa, np.where(prev_is_s_type, prev_symbols, -1), len(text) - tails
    )
    return reversed_sa[::-1]


def _induce_pass(sa: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``sa`` and append each suffix's predecessor to its bucket, skipping negative ``prev_buckets`` entries.

    All slots before the next pending one are final, so they are processed as a single block.
    """
    sa_view = memoryview(sa)
    buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    position, block_size = 0, _SHORT_RUN_THRESHOLD
    while position < len(sa):
        block = sa[position : position + 4 * block_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        block_size = max(len(block), _SHORT_RUN_THRESHOLD)
        if len(block) < _SHORT_RUN_THRESHOLD:
            for suffix in sa_view[position : position + block_size]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    sa_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            buckets = prev_buckets[block]
            inducing = np.flatnonzero(buckets >= 0)
            keys = np.sort(buckets[inducing].astype(np.int64) << 32 | inducing)
            buckets = keys >> 32
            indices = np.arange(len(keys))
            run_starts = indices.copy()
            run_starts[1:] *= buckets[1:] != buckets[:-1]
            sa[heads[buckets] + indices - np.maximum.accumulate(run_starts)] = (
                block[keys & 0xFFFFFFFF] - 1
            )
            np.add.at(heads, buckets, 1)
        position += block_size


def permuted_lcp(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array (phi) and their longest common prefix length, in text order."""
    phi = np.empty_like(sa)
    phi[sa] = np.roll(sa, 1)
    # If both suffixes follow the same symbol, the LCP is reducible: one less than at the previous position.
    prev_symbols = np.roll(text, 1)
    unresolved = np.flatnonzero(prev_symbols != prev_symbols[phi]).astype(np.int32)
    padded = np.concatenate([text, np.zeros(len(text) + 8, text.dtype)])
    positions = np.arange(len(text), dtype=np.int32)
    ends, n_matched, width = positions.copy(), 0, 8
    while len(unresolved):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[unresolved + n_matched] != windows[phi[unresolved] + n_matched]
        )
        ends[unresolved] = unresolved + n_matched + mismatches.argmax(1)
        unresolved = unresolved[~mismatches.any(1)]
        n_matched, width = n_matched + width, 2 * width
    return phi, np.maximum.accumulate(ends) - positions
