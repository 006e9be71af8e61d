"""Exact substring deduplication: remove every occurrence of long repeated substrings using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within a document. Identical windows must be co-located for comparison:

1. Compute each window's minimizer (``anchor``), the minimum hash of its fixed-length substrings. Identical windows and
   most adjacent ones share a minimizer, giving about one per 70 bytes. Windows whose minimizer occurs once are pruned.
2. Assign each remaining minimizer a partition key (``home``), derived from one of the texts containing it. Adjacent
   windows with the same key are merged into a *passage*, and identical passages are pre-aggregated before the shuffle.
3. Map each partition to one shard, or several if it is large. Build a suffix array per shard and detect repeats from
   its longest common prefix (LCP) array.
4. Compare digests of distinct windows across the shards of a split partition, so that no duplicates are missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from gleanery.llm import arrays
from gleanery.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    doc_id,
    document_key,
    collect_per_document,
    text_or_empty,
    workspace,
)
from gleanery.llm.suffix_array import permuted_lcp, build_suffix_array
from gleanery.operators.sieve import BloomFilter, left_join_with_bloom_filter
from gleanery.operators.skew import salted_join_groups
from gleanery.storage import materialize

SHARD_BYTES = 2**20

_WINDOWS_PER_PASSAGE = 2**15
# Minimizers are computed in tiles that fit in a CPU core's cache.
_WINDOWS_PER_TILE = 2**15
_HASH_MULTIPLIERS = arrays.mix64(np.arange(1, 33, dtype=np.uint64)) | 1
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning doc_id, n_bytes, spans and kept for each row.

    ``spans`` holds the maximal removed byte ranges (end exclusive) and ``kept`` holds the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at any other
    position, including in the same document. All occurrences are removed, so no tie-breaking is needed, and exact
    duplicate rows count as repeats of each other. ``kept`` is binary because a span boundary may split a character.
    Null text is treated as empty.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        doc_id(),
        document_key().alias("document"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    with workspace(docs.sparkSession) as persist:
        passages = _find_candidate_passages(texts, min_bytes)
        matches = _search_shards(passages, min_bytes, shard_bytes)
        occurrences = salted_join_groups(
            passages.drop("bytes"),
            matches,
            "passage",
            "copies",
            struct("document", "start"),
        )
        doc_spans = occurrences.selectExpr(
            "document", "start", "explode(spans) AS span"
        ).selectExpr(
            "document",
            "named_struct('start', start + span.start, 'end', start + span.end) AS span",
        )
        spans = persist(collect_per_document(doc_spans, "span", "spans"))
    annotated = left_join_with_bloom_filter(
        texts, col("document"), spans, "spans"
    ).drop("document")
    return annotated.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages that may contain duplicate windows: document, start, home, bytes, length and passage (digest)."""
    with workspace(texts.sparkSession) as persist:
        runs = materialize(
            texts.mapInArrow(
                partial(_find_minimizer_runs, window=window),
                f"document {DOCUMENT_KEY_TYPE}, first int, last int, anchor bigint, uses bigint",
            )
        )
        minimizers = runs.groupBy("anchor").agg(
            F.sum("uses").alias("size"),
            F.min(F.hash("document.text_hash")).alias("home"),
        )
        shared_minimizers = materialize(minimizers.filter("size > 1"))
        candidate_runs = BloomFilter(shared_minimizers, "anchor").passing(
            runs, "anchor"
        )
        keyed_runs = salted_join_groups(
            candidate_runs,
            shared_minimizers,
            "anchor",
            "size",
            struct("document", "first"),
        )
        runs_by_doc = materialize(
            collect_per_document(keyed_runs, struct("first", "last", "home"), "runs")
        )
        candidate_texts = BloomFilter(runs_by_doc, "document").passing(
            texts, "document"
        )
        texts_with_runs = salted_join_groups(
            candidate_texts, runs_by_doc, "document", "copies", spread_by="document"
        )
        passages = texts_with_runs.mapInArrow(
            partial(_extract_passages, window=window),
            f"document {DOCUMENT_KEY_TYPE}, start int, home int, bytes binary",
        )
        return persist(
            passages.selectExpr(
                "*", "length(bytes) AS length", "unhex(sha2(bytes, 256)) AS passage"
            )
        )


def _search_shards(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the distinct passages containing duplicate windows: passage, copies and passage-relative spans."""
    passage_counts = passages.groupBy("home", "passage", "length").count()
    partitions = passage_counts.groupBy("home").agg(
        ceil(F.sum("length") / shard_bytes).alias("shards"), F.sum("count")
    )
    split_partitions = materialize(partitions.filter("shards > 1"))
    sharded_passages = left_join_with_bloom_filter(
        passages, col("home"), split_partitions, "shards", spread_by="document"
    ).selectExpr(
        "xxhash64(home, pmod(xxhash64(passage), shards)) AS shard",
        "shards IS NOT NULL AS is_split",
        "passage",
        "bytes",
    )
    shards = sharded_passages.groupBy(sharded_passages.columns).agg(
        count("*").alias("copies")
    )
    shard_results = materialize(
        shards.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_repeated_windows, window=window),
            f"passage binary, copies bigint, spans {_SPANS_TYPE}, windows array<struct<start: int, digest: binary>>",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    windows = shard_results.select("row", inline("windows"))
    dup_digests = materialize(windows.groupBy("digest").count().filter("count > 1"))
    cross_shard_spans = (
        salted_join_groups(
            BloomFilter(dup_digests, "digest").passing(windows, "digest"),
            dup_digests,
            "digest",
            "count",
            spread_by="row",
        )
        .groupBy("row")
        .agg(
            collect_list(struct("start", (col("start") + window).alias("end"))).alias(
                "more"
            )
        )
    )
    all_spans = shard_results.join(cross_shard_spans, "row", "left").selectExpr(
        "passage", "copies", "coalesce(concat(spans, more), spans) AS spans"
    )
    return materialize(all_spans.filter("size(spans) > 0"))


def _find_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows of ``data`` into runs sharing a minimizer position. Return run offsets and minimizer hashes."""
    hashes, ngram_size = data.astype(np.uint64), 1
    while 4 * ngram_size <= window:
        hashes = (
            hashes[:-ngram_size] * _HASH_MULTIPLIERS[ngram_size.bit_length()]
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    hashes *= _HASH_MULTIPLIERS[0]
    # Pack the position into the low bits so the leftmost hash wins ties and each minimum can be located.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    bounds = arrays.find_run_offsets(minima)
    return bounds, hashes[minima[bounds[:-1]] & 0xFFFFFFFF].view(np.int64)


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing a minimizer, with first and last window starts and its occurrence count."""
    for batch in arrays.slice_batches(batches, "bytes"):
        data, offsets = arrays.to_ragged_bytes(batch["bytes"])
        tiles = range(0, len(data) - window + 1, _WINDOWS_PER_TILE)
        if not tiles:
            continue
        tile_runs = [
            _find_minimizers(data[tile : tile + _WINDOWS_PER_TILE + window - 1], window)
            for tile in tiles
        ]
        starts = np.concatenate(
            [
                *(tile + bounds[:-1] for tile, (bounds, _) in zip(tiles, tile_runs)),
                [len(data)],
            ]
        )
        minimizers = np.concatenate([hashes for _, hashes in tile_runs])
        # Clip the runs to exclude windows that cross a document boundary.
        rows = np.flatnonzero(np.diff(offsets) >= window)
        first_run = np.searchsorted(starts, offsets[rows], "right") - 1
        n_runs = (
            np.searchsorted(starts, offsets[rows + 1] - window, "right") - first_run
        )
        run_idx = arrays.concat_ranges(first_run, n_runs)
        row_idx = np.repeat(rows, n_runs)
        first = np.maximum(starts[run_idx] - offsets[row_idx], 0)
        last = (
            np.minimum(starts[run_idx + 1] - 1, offsets[row_idx + 1] - window)
            - offsets[row_idx]
        )
        # Periodic text produces many consecutive runs with the same minimizer; collapse them into one row.
        bounds = arrays.find_run_offsets(row_idx, minimizers[run_idx])
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx[bounds[:-1]]),
                "first": first[bounds[:-1]].astype(np.int32),
                "last": last[bounds[1:] - 1].astype(np.int32),
                "anchor": minimizers[run_idx[bounds[:-1]]],
                "uses": np.diff(bounds),
            }
        )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same partition key and extract their bytes as passages of bounded length."""
    for batch in arrays.slice_batches(batches, "bytes"):
        first, last, partition_keys = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        row_idx = batch["runs"].value_parent_indices().to_numpy()
        segment_ids = np.cumsum(np.append(False, first[1:] != last[:-1] + 1))
        bounds = arrays.find_run_offsets(row_idx, partition_keys, segment_ids)
        first_run = bounds[:-1]
        stops = last[bounds[1:] - 1] + 1
        n_passages = (stops - first[first_run] - 1) // _WINDOWS_PER_PASSAGE + 1
        run_idx = np.repeat(first_run, n_passages)
        starts = (
            first[run_idx] + arrays.concat_ranges(0, n_passages) * _WINDOWS_PER_PASSAGE
        )
        ends = (
            np.minimum(starts + _WINDOWS_PER_PASSAGE, np.repeat(stops, n_passages))
            + window
            - 1
        )
        texts = batch["bytes"].to_pylist()
        passages = [
            texts[i][start:end]
            for i, start, end in zip(
                row_idx[run_idx].tolist(), starts.tolist(), ends.tolist()
            )
        ]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx[run_idx]),
                "start": starts.astype(np.int32),
                "home": partition_keys[run_idx],
                "bytes": pa.array(passages, pa.binary()),
            }
        )


def _find_repeated_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows within complete shards. Small shards are batched into one suffix array."""
    for batch in arrays.slice_batches_by_key(
        batches, "shard", "bytes", arrays.BLOCK_BYTES // 2
    ):
        data, offsets = arrays.to_ragged_bytes(batch["bytes"])
        # Shift bytes to 2..257, reserving 1 as the passage terminator and 0 as the end-of-text sentinel.
        text = np.append(
            np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), np.uint16(0)
        )
        text_offsets = offsets + np.arange(len(offsets))
        n_windows = np.diff(offsets) - window + 1
        prev_suffix, lcp = permuted_lcp(text, build_suffix_array(text))
        windows = arrays.concat_ranges(text_offsets[:-1], n_windows)
        matches_prev = lcp[windows] >= window
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[windows] = matches_prev | np.repeat(
            batch["copies"].to_numpy() > 1, n_windows
        )
        is_duplicate[prev_suffix[windows[matches_prev]]] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        distinct = windows[
            ~matches_prev
            & np.repeat(batch["is_split"].to_numpy(zero_copy_only=False), n_windows)
        ]
        symbols = memoryview(text)
        hashes = (
            xxhash.xxh3_128_digest(symbols[start : start + window])
            for start in memoryview(distinct)
        )
        digests = arrays.to_binary_array(
            np.fromiter(hashes, "S16", len(distinct)), np.arange(len(distinct) + 1)
        )
        span_offsets = np.searchsorted(starts, text_offsets)
        window_offsets = np.searchsorted(distinct, text_offsets)
        passage_starts = text_offsets[arrays.offsets_to_row_indices(span_offsets)]
        window_starts = (
            distinct - text_offsets[arrays.offsets_to_row_indices(window_offsets)]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "passage": batch["passage"],
                "copies": batch["copies"],
                "spans": _to_span_lists(
                    starts - passage_starts,
                    stops - passage_starts + window - 1,
                    span_offsets,
                ),
                "windows": arrays.to_list_array(
                    arrays.to_struct_array(start=window_starts, digest=digests),
                    window_offsets,
                ),
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or are adjacent, then remove them from the text."""
    for batch in arrays.slice_batches(batches, "bytes"):
        data, offsets = arrays.to_ragged_bytes(batch["bytes"])
        row_idx = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (
            field.to_numpy() + offsets[row_idx]
            for field in batch["spans"].flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        bounds = arrays.find_run_offsets(row_idx, np.cumsum(starts > np.roll(ends, 1)))
        row_idx, starts, ends = (
            row_idx[bounds[:-1]],
            starts[bounds[:-1]],
            ends[bounds[1:] - 1],
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        remaining = np.concatenate(
            [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": _to_span_lists(
                    starts - offsets[row_idx], ends - offsets[row_idx], span_offsets
                ),
                "kept": arrays.to_binary_array(
                    remaining,
                    offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return arrays.to_list_array(
        arrays.to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        ),
        offsets,
    )
