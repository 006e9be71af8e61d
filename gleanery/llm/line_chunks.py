"""Deduplicate runs of lines across the corpus with content-defined chunking, using only Spark SQL functions.

A rolling hash is computed over each document's line hashes, and a chunk ends at every local minimum. Boundaries
therefore depend on a few nearby lines rather than on position, so the interior of a long passage is chunked the same
way in every document that contains it. Where minima tie, as with identical lines, boundaries are spaced at the minimum
chunk length.

Short passages and the ends of long ones share their chunks with other lines. A second pass therefore checks the lines
left after chunk deduplication, using sliding spans of the minimum chunk length. Both passes select candidates by hash
and confirm them by exact byte comparison.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gleanery.functions.columns import bind_once, with_columns_evaluated_once
from gleanery.llm.corpus import doc_id, document_key, collect_per_document, workspace
from gleanery.operators.sieve import BloomFilter, left_join_with_bloom_filter
from gleanery.operators.skew import salted_join_groups
from gleanery.storage import materialize, scratch_scope

# Match only newlines followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def _split_lines() -> Column:
    return split("text", _LINE_BREAK)


def _slice_lines(lines: Column, first: Column, stop: Column) -> Column:
    """Return ``lines[first:stop]``. Avoids ``slice``, which would copy the whole array on each call inside a lambda."""
    return when(
        first < stop, transform(sequence(first, stop - 1), lambda i: lines[i])
    ).otherwise(array())


def _rolling_hash(hashes: Column, last: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` line hashes ending at index ``last``."""

    def rotated_hash(lag: int) -> Column:
        value = coalesce(get(hashes, last - lag), lit(0))
        return (
            shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))
            if lag
            else value
        )

    return reduce(Column.bitwiseXOR, map(rotated_hash, range(window)))


def _is_local_minimum(rolling: Column, last: Column, min_lines: int) -> Column:
    """Check that the rolling hash at this line is no greater than at the ``min_lines - 1`` lines on either side."""
    conditions = [
        get(rolling, last) <= get(rolling, last + offset)
        for offset in range(1 - min_lines, min_lines)
        if offset
    ]
    return reduce(
        lambda acc, cond: acc & cond,
        conditions,
        (last + 1 >= min_lines) & (last + min_lines < size(rolling)),
    )


def _find_chunk_boundaries(minima: Column, min_lines: int) -> Column:
    """Return the index of the first line after each chunk boundary.

    Minima less than ``min_lines`` apart are ties, and a run of ties is split every ``min_lines`` lines.
    """

    def find_run_endpoints(direction: int) -> Column:
        return F.filter(
            minima,
            lambda pos, i: coalesce(
                F.abs(get(minima, i + direction) - pos) >= min_lines, lit(True)
            ),
        )

    run_starts = find_run_endpoints(-1)
    run_ends = find_run_endpoints(1)
    return flatten(
        zip_with(
            run_starts,
            run_ends,
            lambda first, last: sequence(first + 1, last + 1, lit(min_lines)),
        )
    )


def line_chunks(docs: DataFrame, window: int = 2, min_lines: int = 2) -> DataFrame:
    """Split documents into chunks, returning document, first_line (0-based), n_lines, chunk and chunk_hash.

    Chunks have at least ``min_lines`` lines and average about twice that. Shorter documents produce no chunks.
    """
    if not 1 <= window <= 64 or min_lines < 2:
        raise ValueError(
            "The rolling hash covers 1 to 64 lines, and a chunk has two lines at least"
        )
    df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=document_key(), lines=_split_lines()
    )
    df = with_columns_evaluated_once(
        df, hashes=transform("lines", lambda line: xxhash64(line))
    )
    rolling = transform(
        "hashes", lambda _, last: _rolling_hash(col("hashes"), last, window)
    )
    df = with_columns_evaluated_once(
        df.filter(size("hashes") >= min_lines), rolling=rolling
    )
    minima = F.filter(
        sequence(lit(0), size("hashes") - 1),
        lambda i: _is_local_minimum(col("rolling"), i, min_lines),
    )
    df = with_columns_evaluated_once(df, minima=minima)
    boundaries = concat(
        array(lit(0)),
        _find_chunk_boundaries(col("minima"), min_lines),
        array(size("hashes")),
    )

    def build_chunk(first: Column, stop: Column) -> Column:
        text = array_join(_slice_lines(col("lines"), first, stop), "\n")
        return struct(
            first.alias("first_line"),
            (stop - first).alias("n_lines"),
            text.alias("chunk"),
        )

    chunks = bind_once(
        boundaries,
        lambda bounds: transform(
            F.slice(bounds, 2, size(bounds) - 1),
            lambda stop, i: build_chunk(bounds[i], stop),
        ),
    )
    return df.select("document", inline(chunks)).withColumn(
        "chunk_hash", xxhash64("chunk")
    )


def _find_duplicate_chunks(candidates: DataFrame, keep_first: bool) -> DataFrame:
    """Return document, first_line and n_lines of the candidates to remove, comparing ``chunk`` byte for byte."""
    candidates = materialize(
        candidates.select("document", "first_line", "n_lines", "chunk")
    )
    position = struct("document", "first_line")
    duplicate_groups = materialize(
        candidates.groupBy("chunk")
        .agg(F.min(position).alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = salted_join_groups(
        candidates, duplicate_groups, "chunk", "size", spread_by=position
    )
    to_remove = (
        duplicates.filter(position != col("first")) if keep_first else duplicates
    )
    return to_remove.select("document", "first_line", "n_lines")


def _build_line_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return each ``document`` with its ``spans``: sliding windows of ``length`` lines. Skips shorter documents."""
    df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=document_key(), lines=_split_lines()
    )
    lines = col("lines")
    starts = sequence(lit(0), size("lines") - length)
    spans = transform(
        starts,
        lambda first: concat_ws("\n", *(lines[first + i] for i in range(length))),
    )
    return with_columns_evaluated_once(
        df.filter(size(lines) >= length), spans=spans
    ).select("document", "spans")


def _find_candidate_spans(
    docs: DataFrame, chunk_removals: DataFrame, length: int
) -> DataFrame:
    """Return all occurrences of spans whose hash repeats, unless ``chunk_removals`` fully covers every occurrence."""
    spans = _build_line_spans(docs, length)
    span_hashes = materialize(
        spans.select(
            "document", transform("spans", lambda span: xxhash64(span)).alias("hashes")
        )
    )

    def flag_uncovered_spans(removed_lines: Column) -> Column:
        covered = F.filter(
            removed_lines,
            lambda line, i: get(removed_lines, i + length - 1) == line + length - 1,
        )
        uncovered = array_except(sequence(lit(0), size("hashes") - 1), covered)
        return concat(tag_hashes(covered, False), tag_hashes(uncovered, True))

    def tag_hashes(starts: Column, is_uncovered: bool) -> Column:
        return transform(
            starts,
            lambda i: struct(
                col("hashes")[i].alias("hash"), lit(is_uncovered).alias("open")
            ),
        )

    with_removals = left_join_with_bloom_filter(
        span_hashes, col("document"), chunk_removals, "cuts"
    )
    occurrences = with_removals.select(
        inline(
            bind_once(
                _expand_line_numbers(coalesce("cuts", array())), flag_uncovered_spans
            )
        )
    )
    candidate_hashes = (
        occurrences.groupBy("hash")
        .agg(expr("count(*) > 1 AND bool_or(open) AS wanted"))
        .filter("wanted")
    )
    exploded = spans.selectExpr(
        "document", f"{length} AS n_lines", "posexplode(spans) AS (first_line, chunk)"
    )
    return BloomFilter(materialize(candidate_hashes), "hash").passing(
        exploded.withColumn("hash", xxhash64("chunk")), "hash"
    )


def _expand_line_numbers(removals: Column) -> Column:
    """Expand (first_line, n_lines) ranges into a flat array of line numbers, in input order."""
    return flatten(
        transform(
            removals, lambda r: sequence(r.first_line, r.first_line + r.n_lines - 1)
        )
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate runs of lines, returning doc_id, text, n_removed_chunks and n_removed_lines for every row.

    A line is removed if it belongs to a run of ``min_lines`` consecutive lines whose exact bytes also occur starting
    at another line, in the same or a different document. With ``keep_first``, the occurrence with the smallest id
    (nulls first) and line number is not a duplicate, so one copy of every line is retained. Fully duplicated rows
    count as a single occurrence for this purpose and get the same output text.
    n_removed_chunks counts each fully duplicated chunk, plus each contiguous run of additional removed lines.
    Blank lines are compared, removed or kept as part of the preceding line, and are not counted. Null text stays
    null, and text without duplicates is returned unchanged.
    """
    spark = docs.sparkSession
    with workspace(spark) as persist:
        with scratch_scope(spark) as persist_for_spans:
            chunks = line_chunks(docs, window, min_lines)
            repeated_hashes = chunks.groupBy("chunk_hash").count().filter("count > 1")
            candidates = BloomFilter(repeated_hashes, "chunk_hash").passing(
                chunks, "chunk_hash"
            )
            duplicate_chunks = persist_for_spans(
                _find_duplicate_chunks(candidates, keep_first)
            )
        chunk_removals = materialize(
            collect_per_document(
                duplicate_chunks, struct("first_line", "n_lines"), "cuts"
            )
        )
        duplicate_spans = _find_duplicate_chunks(
            _find_candidate_spans(docs, chunk_removals, min_lines), keep_first
        )
        removals = duplicate_chunks.withColumn("is_chunk", lit(True)).union(
            duplicate_spans.withColumn("is_chunk", lit(False))
        )
        removals_by_doc = persist(
            collect_per_document(
                removals, struct("first_line", "n_lines", "is_chunk"), "cuts"
            )
        )
    removed_lines = array_distinct(_expand_line_numbers(col("cuts")))
    return left_join_with_bloom_filter(
        docs.select(doc_id(), "text"), document_key(), removals_by_doc, "cuts"
    ).select(
        "doc_id",
        when(isnull("cuts"), col("text"))
        .otherwise(_remove_lines(removed_lines))
        .alias("text"),
        coalesce(_count_chunks(col("cuts")), lit(0))
        .cast("bigint")
        .alias("n_removed_chunks"),
        coalesce(array_size(removed_lines), lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def _count_chunks(removals: Column) -> Column:
    """Count the whole chunks removed, plus the contiguous runs of additional removed lines."""
    whole_chunks = F.filter(removals, lambda r: r.is_chunk)
    extra_lines = array_except(
        _expand_line_numbers(removals), _expand_line_numbers(whole_chunks)
    )
    run_starts = bind_once(
        extra_lines,
        lambda lines: array_except(lines, transform(lines, lambda line: line + 1)),
    )
    return array_size(whole_chunks) + array_size(run_starts)


def _remove_lines(line_numbers: Column) -> Column:
    """Return the text with the lines at ``line_numbers`` removed."""

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(bind_once(_split_lines(), filter_lines), "\n")
