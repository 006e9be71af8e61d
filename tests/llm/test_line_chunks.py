from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql.functions import lit

from gleanery.llm import line_chunks
from gleanery.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpora import (
    assert_no_python_udfs,
    create_documents_df,
    build_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts, get_physical_plan

NOTICE = generate_prose("notice", 300)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def spark_hash(text):
    return xxhash.xxh64_intdigest(text.encode(), 42)


def split_into_chunks(text):
    """Split lines into chunks after local minima of a two-line rolling hash, with boundaries at least two lines apart."""
    lines = []
    for line in text.split("\n"):
        if line.strip() or not lines:
            lines.append(line)
        else:
            lines[-1] += "\n" + line
    hashes = [0, *map(spark_hash, lines)]
    rolling_hashes = [
        to_signed_int64(curr ^ (prev << 1 | prev >> 63))
        for prev, curr in zip(hashes, hashes[1:])
    ]
    boundaries = []
    for k in range(1, len(lines) - 2):
        if rolling_hashes[k - 1] >= rolling_hashes[k] <= rolling_hashes[
            k + 1
        ] and boundaries[-1:] != [k]:
            boundaries.append(k + 1)
    return [
        tuple(lines[start:stop])
        for start, stop in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def expected_rows(rows, keep_first=True):
    """Yield expected rows by comparing all pairs of adjacent lines. Chunks only affect the removed-chunk count."""

    def extract_segments(doc_id, text):
        doc_key = (
            doc_id is not None,
            doc_id or 0,
            to_signed_int64(spark_hash(text or "")),
        )
        chunks = split_into_chunks(text or "")
        lines = [line for chunk in chunks for line in chunk]
        starts = accumulate(map(len, chunks), initial=0)
        segments = [
            ("chunk", chunk, (doc_key, start))
            for start, chunk in zip(starts, chunks)
            if len(chunk) > 1
        ]
        return lines, segments + [
            ("pair", pair, (doc_key, start))
            for start, pair in enumerate(pairwise(lines))
        ]

    occurrences = defaultdict(list)
    for row in rows:
        for kind, segment, position in extract_segments(*row)[1]:
            occurrences[kind, segment].append(position)
    first_occurrences = {
        key: min(positions)
        for key, positions in occurrences.items()
        if len(positions) > 1
    }
    for doc_id, text in rows:
        (lines, segments), removed_lines, n_full_chunks = (
            extract_segments(doc_id, text),
            defaultdict(set),
            0,
        )
        for kind, segment, position in segments:
            if (kind, segment) in first_occurrences and not (
                keep_first and position == first_occurrences[kind, segment]
            ):
                removed_lines[kind].update(
                    range(position[1], position[1] + len(segment))
                )
                n_full_chunks += kind == "chunk"
        retained_text = "\n".join(
            line for k, line in enumerate(lines) if k not in removed_lines["pair"]
        )
        pair_only = removed_lines["pair"] - removed_lines["chunk"]
        yield doc_id, text and retained_text, n_full_chunks + sum(
            k - 1 not in pair_only for k in pair_only
        ), len(removed_lines["pair"])


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_match_brute_force_without_python_udfs(
    spark, written_plans, keep_first
):
    spaced_notice = NOTICE.replace("\n", "\n \n\r\n")
    texts = [
        NOTICE,
        f"{NOTICE}\n{NOTICE}\n",
        spaced_notice,
        f"\n\n{spaced_notice}",
        "one line",
        "one line",
        "same\n" * 9,
    ]
    rows = [
        *build_edge_case_rows(),
        *enumerate(texts, 100),
        *((doc_id, "hot\ncopy") for doc_id in range(1_000, 3_500)),
    ]
    actual = remove_repeated_chunks(
        with_conflicting_columns(create_documents_df(spark, rows)),
        keep_first=keep_first,
    )
    assert_same_rows(actual, expected_rows(rows, keep_first))
    assert_no_python_udfs([*written_plans, get_physical_plan(actual)])


def test_removes_shifted_duplicate_passage_and_keeps_surrounding_lines(spark):
    unique_parts = [
        (generate_prose(f"head {k}", 10 * k + 10), generate_prose(f"tail {k}", 30))
        for k in range(20)
    ]
    actual = collect_as_dicts(
        remove_repeated_chunks(
            create_documents_df(
                spark, [f"{head}\n{NOTICE}\n{tail}" for head, tail in unique_parts]
            )
        )
    )
    for row in actual:
        head, tail = unique_parts[row["doc_id"]]
        assert row["text"].startswith(head) and row["text"].endswith(tail)
        assert row["n_removed_lines"] >= 22 if row["doc_id"] else NOTICE in row["text"]
    assert (
        Counter(line for row in actual for line in row["text"].split("\n"))[
            NOTICE.split("\n")[15]
        ]
        == 1
    )


def test_deduplicates_identical_lines_within_a_document(spark):
    actual = remove_repeated_chunks(
        create_documents_df(spark, ["\n".join(["more"] * 200)])
    )
    assert_same_rows(actual, [(0, "more", 100, 199)])


def test_deduplicates_identical_lines_across_documents_of_different_lengths(spark):
    actual = remove_repeated_chunks(
        create_documents_df(
            spark, ["\n".join(["more"] * count) for count in (200, 140, 58)]
        )
    )
    assert_same_rows(actual, [(0, "more", 100, 199), (1, "", 70, 140), (2, "", 29, 58)])


@pytest.mark.parametrize(
    "lines", [["same"] * 200, ["tick", "tock"] * 100], ids=["identical", "alternating"]
)
def test_tied_hash_minima_produce_short_chunks_of_at_least_min_lines(spark, lines):
    chunks = line_chunks.line_chunks(
        create_documents_df(spark, ["\n".join(lines)]), window=3, min_lines=3
    )
    lengths = [row["n_lines"] for row in collect_as_dicts(chunks)]
    assert sum(lengths) == 200 and min(lengths) == 3 and max(lengths) <= 6


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_passages_in_different_contexts(spark, min_lines):
    texts, expected = [], []
    for length in range(1, 9):
        for copy_index in range(6):
            head = generate_prose(f"head {length} {copy_index}", 10 * copy_index + 10)
            tail = generate_prose(f"tail {length} {copy_index}", 30)
            texts.append(
                "\n".join(
                    [head, generate_prose(f"passage {length}", 10 * length), tail]
                )
            )
            outcome = (
                (f"{head}\n{tail}", length)
                if copy_index and length >= min_lines
                else (texts[-1], 0)
            )
            expected.append((len(expected), *outcome))
    actual = remove_repeated_chunks(
        create_documents_df(spark, texts), min_lines=min_lines
    )
    assert_same_rows(actual.drop("n_removed_chunks"), expected)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    original_line_chunks = line_chunks.line_chunks
    monkeypatch.setattr(
        line_chunks,
        "line_chunks",
        lambda *args: original_line_chunks(*args).withColumn("chunk_hash", lit(7)),
    )
    rows = list(enumerate([generate_prose(1), generate_prose(2), generate_prose(1)]))
    assert_same_rows(
        remove_repeated_chunks(create_documents_df(spark, rows)), expected_rows(rows)
    )


def test_handles_documents_with_many_lines(spark):
    lines = "\n".join(map(str, range(200_000)))
    rows = [(0, lines), (1, f"first\n{lines}")]
    assert_same_rows(
        remove_repeated_chunks(create_documents_df(spark, rows)), expected_rows(rows)
    )


def test_empty_input(spark):
    assert (
        collect_as_dicts(remove_repeated_chunks(create_documents_df(spark, []))) == []
    )
