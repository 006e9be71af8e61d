from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from gleanery.llm.packing_plan import plan_sequences
from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts, create_dataframe


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def expected_pieces(rows, reference_tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_group_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            other["length"] for other in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_packs_all_pieces_in_no_more_sequences_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 30)
    assert sorted(
        length for pattern in plan for length in pattern.lengths * pattern.sequences
    ) == sorted(lengths)
    assert all(sum(pattern.lengths) <= 30 and pattern.sequences > 0 for pattern in plan)
    assert sum(pattern.sequences for pattern in plan) <= best_fit_decreasing(
        lengths, 30
    )


@pytest.mark.parametrize("full", [(45, 30, 25), (30, 27, 22, 21)])
def test_exact_fit_pairs_and_triples_outperform_best_fit_at_any_scale(full):
    assert best_fit_decreasing(full * 60, 100) > 60
    assert [
        pattern.sequences
        for pattern in plan_sequences(dict.fromkeys(full, 10**12), 100)
    ] == [10**12]


def test_splits_packs_and_assembles_edge_case_rows(spark, load_tokenizer):
    tokenizer, reference_tokenizer = load_tokenizer("byte_bpe_50k.json")
    rows = [
        *build_edge_case_rows(),
        *((n_tokens, " a" * n_tokens) for n_tokens in (126, 127, 128, 255, 256)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            with_conflicting_columns(create_documents_df(spark, rows)),
            tokenizer,
            128,
            end_id=2,
        ),
        128,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces(rows, reference_tokenizer, 128),
    )
    expected = [
        (
            sequence_id,
            [p["doc_id"] for p in pieces],
            [p["offset"] for p in pieces],
            b"".join(p["ids"] for p in pieces),
        )
        for sequence_id, pieces in validate_and_group_sequences(
            collect_as_dicts(packed_df), 128
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    pieces = spark.range(9_000).selectExpr(
        "id AS number", "if(id % 3 = 0, 5, id % 40 + 1) AS length", "0 AS offset"
    )
    packed_rows = collect_as_dicts(pack_pieces(pieces, 64))
    assert (
        len(validate_and_group_sequences(packed_rows, 64))
        <= 1.002 * sum(piece["length"] for piece in packed_rows) / 64
    )
    assert_same_rows(pack_pieces(pieces.repartition(5), 64), packed_rows)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(create_dataframe(spark, [(3,), (length,)], "length bigint"), 64)


def test_empty_input(spark, load_tokenizer):
    pieces = split_into_pieces(
        create_documents_df(spark, []),
        load_tokenizer("byte_bpe_50k.json")[0],
        128,
        end_id=2,
    )
    assert collect_as_dicts(assemble_sequences(pack_pieces(pieces, 128))) == []
