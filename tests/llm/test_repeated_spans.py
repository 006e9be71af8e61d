import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.repeated_spans import remove_repeated_spans
from gleanery.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts


def expected_rows(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[k : k + min_bytes]
        for _, data in texts
        for k in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for k in range(len(data) - min_bytes + 1):
            if counts[data[k : k + min_bytes]] > 1:
                removal_mask[k : k + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None)
@given(st.integers(), st.integers(1, 200), st.integers(0, 1_500), st.integers(1, 1_500))
def test_suffix_array_and_lcp_match_brute_force(seed, alphabet_size, length, period):
    data = (
        bytes(random.Random(seed).choices(range(1, alphabet_size + 1), k=period))
        * length
    )[:length] + b"\0"
    text = np.frombuffer(data, np.uint8).astype(np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    predecessors, lcp = permuted_lcp(text, suffix_array)
    for prev_start, start in list(zip(suffix_array, suffix_array[1:]))[
        :: 1 + length // 50
    ]:
        assert (predecessors[start], lcp[start]) == (
            prev_start,
            len(os.path.commonprefix([data[prev_start:], data[start:]])),
        )


def test_handles_edge_cases_and_minimum_length_boundaries(spark):
    shared = generate_prose("shared").replace("é", "u")
    texts = [
        f"1{shared[:200]}2",
        f"3{shared[:200]}4",
        f"5{shared[201:400]}6",
        f"7{shared[201:400]}8",
        "a" * 200,
        "b" * 201,
        "ñandú " * 20_000,
        "é" + "x" * 99 + "y" * 101,
        "©" + "x" * 99 + "y" * 101,
        generate_prose(7, 250_000)[500_000:600_000],
    ]
    rows = [*build_edge_case_rows(), *enumerate(texts, 100)]
    assert_same_rows(
        remove_repeated_spans(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        expected_rows(rows, 200),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_prose("whole").replace("é", "u")[:300]
    actual = collect_as_dicts(
        remove_repeated_spans(
            create_documents_df(
                spark, [full_text[:150], full_text[150:], full_text]
            ).orderBy("doc_id")
        )
    )
    assert [row["spans"] for row in actual] == [[], [], []]


@pytest.mark.parametrize("size", [1, 13])
def test_finds_random_repeats_across_many_small_shards(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, rows), size, shard_bytes=40),
        expected_rows(rows, size),
    )


def test_sharding_a_heavily_duplicated_passage_preserves_all_matches(
    spark, many_partitions
):
    rng = random.Random(0)
    passage = generate_prose("hot", 35)[:150]
    contexts = [generate_prose(k, 12) for k in range(300)]
    rows = [
        (doc_id, rng.choice(contexts) + passage + rng.choice(contexts))
        for doc_id in range(400)
    ]
    rows += [(doc_id, generate_prose("copy")) for doc_id in range(1_000, 2_200)]
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, rows), shard_bytes=2_000),
        expected_rows(rows, 200),
    )


def test_empty_input(spark):
    assert collect_as_dicts(remove_repeated_spans(create_documents_df(spark, []))) == []
