import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.bpe import BpeTokenizer, decode, encode
from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, collect_as_dicts, create_dataframe

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　.,'<|>(-09²",
    *[
        "  ",
        "the",
        "It",
        "'s",
        "'LL",
        "é",
        "é",
        "̸",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ÿ",
        "ǅ",
        "日本",
        "😀",
        "\0",
        "aaaaaaa",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, load_tokenizer):
    return load_tokenizer(request.param)


def expected_rows(rows, reference):
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array(ids, "<u4").tobytes(), reference.decode(
            ids, skip_special_tokens=False
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer(both, texts):
    tokenizer, reference = both
    ids, offsets = tokenizer.encode_texts(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 600) | st.integers(49_000, 51_000)))
def test_decoding_matches_reference_tokenizer(both, ids):
    tokenizer, reference = both
    decoded = tokenizer.decode_ids(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_handles_edge_case_rows_and_very_long_words(spark, both):
    tokenizer, reference = both
    long_words = [
        "a" * 128,
        "a" * 129,
        "".join(generate_words(0, 20_000)),
        "=" * 30_001,
        " " * 5_000,
        "語" * 3_000,
    ]
    rows = [*build_edge_case_rows(), *enumerate(long_words, 100)]
    actual = decode(
        encode(with_conflicting_columns(create_documents_df(spark, rows)), tokenizer),
        tokenizer,
    )
    assert_same_rows(actual, expected_rows(rows, reference))


def test_byte_level_round_trip_preserves_text(spark, load_tokenizer):
    tokenizer, _ = load_tokenizer("byte_bpe_50k.json")
    rows = [(0, "".join(FRAGMENTS)), (1, " ".join(FRAGMENTS))]
    assert_same_rows(
        decode(encode(create_documents_df(spark, rows), tokenizer), tokenizer).drop(
            "ids"
        ),
        rows,
    )


def test_handles_null_token_ids_and_empty_input(spark, both):
    assert_same_rows(
        decode(
            create_dataframe(spark, [(1, None)], "doc_id bigint, ids binary"), both[0]
        ),
        [(1, b"", "")],
    )
    assert (
        collect_as_dicts(
            decode(encode(create_documents_df(spark, []), both[0]), both[0])
        )
        == []
    )


def test_rejects_tokenizer_that_does_not_split_on_spaces(load_tokenizer):
    config = json.loads(load_tokenizer("word_bpe_49k.json")[1].to_str())
    config["pre_tokenizer"] = config["pre_tokenizer"]["pretokenizers"][1]
    with pytest.raises(ValueError, match="don't end at spaces"):
        BpeTokenizer(json.dumps(config))
