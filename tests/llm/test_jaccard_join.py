import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.components import connected_components
from gleanery.llm.jaccard_join import JaccardJoin
from gleanery.llm.shingles import PartEnum, ShingleSets
from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, collect_as_dicts, create_dataframe


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[k : k + width])
        for k in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(rows, width, percent):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield a, b


def expected_rows(rows, width, percent):
    components = [{index} for index in range(len(rows))]
    for a, b in find_similar_pairs(rows, width, percent):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for index in components[b]:
                components[index] = components[a]
    for (doc_id, text), component in zip(rows, components):
        ids = [rows[index][0] for index in component if rows[index][0] is not None]
        yield doc_id, len(get_shingles(text, width)), min(ids, default=None), len(
            component
        )


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return edited


def generate_near_duplicate_groups():
    """Generate edit chains near the threshold, a large near-duplicate cluster, and texts sharing only a passage."""
    rng, texts = random.Random(0), []
    for size in (1, 3, 4, 5, 9, 12, 20, 35, 60, 90, 140, 400):
        texts.append(generate_words(size, size))
        for _ in range(8):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randrange(2 + size // 20))
            )
    texts += [
        apply_random_edits(rng, generate_words("near", 100), rng.randrange(1, 7))
        for _ in range(120)
    ]
    texts += [
        generate_words("passage", 70) + generate_words(f"own {k}", rng.randrange(3, 25))
        for k in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 900),
    st.integers(30, 100),
    st.floats(0, 1),
    st.sampled_from([(3, 1), (4, 2), (1, 0)]),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(
    union_size, percent, left_fraction, scheme_params
):
    overlap = -(-union_size * percent // 100)
    n_left_only = int((union_size - overlap) * left_fraction)
    hashes = np.random.default_rng(union_size).integers(0, 2**64, union_size, np.uint64)
    combined = np.concatenate([hashes[: n_left_only + overlap], hashes[n_left_only:]])
    shingle_sets = ShingleSets(
        combined, combined, np.array([0, n_left_only + overlap, len(combined)])
    )
    scheme = PartEnum(Fraction(percent, 100), *scheme_params)
    signatures, offsets = scheme.sign(shingle_sets)
    shared = np.intersect1d(signatures[: offsets[1]], signatures[offsets[1] :])
    assert len(shared) > scheme.spare(np.diff(shingle_sets.offsets)).max()


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 2**20), (5, 80, 1_500), (2, 60, 4_000)]
)
def test_components_match_brute_force_for_any_block_size(spark, width, percent, block):
    actual = JaccardJoin(width, percent / 100, block).components(
        create_documents_df(spark, generate_near_duplicate_groups())
    )
    assert_same_rows(
        actual, expected_rows(generate_near_duplicate_groups(), width, percent)
    )


def test_pairs_returns_all_similar_pairs_of_distinct_texts(spark):
    distinct = list(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(generate_near_duplicate_groups())
        }.values()
    )
    expected = [
        sorted([distinct[a][0], distinct[b][0]])
        for a, b in find_similar_pairs(distinct, 5, 80)
    ]
    assert_same_rows(
        JaccardJoin(block_shingles=4_000).pairs(
            create_documents_df(spark, generate_near_duplicate_groups())
        ),
        expected,
    )


def test_link_counts_per_row_handle_duplicates_and_edge_cases(spark):
    rows = [
        *build_edge_case_rows(),
        *enumerate(
            (
                text
                for _, text in generate_near_duplicate_groups()
                + generate_near_duplicate_groups()[::7]
            ),
            100,
        ),
    ]
    degrees = Counter(
        index for pair in find_similar_pairs(rows, 5, 80) for index in pair
    )

    def get_canonical_id(text):
        return min(
            (
                doc_id
                for doc_id, row_text in rows
                if doc_id is not None and (row_text or "") == (text or "")
            ),
            default=None,
        )

    expected = [
        (doc_id, get_canonical_id(text), degrees[index])
        for index, (doc_id, text) in enumerate(rows)
    ]
    assert_same_rows(
        JaccardJoin().link_counts(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        expected,
    )


def test_components_handle_edge_cases_and_similarity_at_threshold(spark):
    words = generate_words("tie", 23, vocabulary=10**9)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "",
        "",
    ]
    rows = [*build_edge_case_rows(), *enumerate(texts, 100)]
    actual = collect_as_dicts(
        JaccardJoin(4, 0.85).components(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    assert_same_rows(actual, expected_rows(rows, 4, 85))
    components = {row["doc_id"]: row["component_id"] for row in actual}
    assert [components[doc_id] for doc_id in range(100, 110)] == [
        100,
        100,
        102,
        103,
        103,
        105,
        106,
        107,
        108,
        109,
    ]


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = with_conflicting_columns(create_documents_df(spark, build_edge_case_rows()))
    deduplicated_rows = collect_as_dicts(JaccardJoin().drop_near_copies(docs))
    input_rows = collect_as_dicts(docs)
    assert all(row in input_rows for row in deduplicated_rows)
    assert_same_rows(
        [row["doc_id"] for row in deduplicated_rows],
        [1, 2, 3, None, None, 4, 5, 6, 6, -(2**63), 7],
    )


def test_connected_components_on_shuffled_chain_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((9_000, leaf) for leaf in range(1_000, 3_500)),
        (70, 70),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 1_000) for node in [9_000, *range(1_001, 3_500)]),
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_as_dicts(JaccardJoin().components(docs))
        == collect_as_dicts(JaccardJoin().drop_near_copies(docs))
        == []
    )
