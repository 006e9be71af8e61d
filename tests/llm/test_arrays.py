import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gleanery.llm import arrays


@given(st.lists(st.text("ab \x1c \t\n\x0b\x0c\r", max_size=8), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    codes, offsets, vocabulary = arrays.split_words(pa.array(texts)[1:])
    actual = [
        vocabulary.take(codes[start:stop]).to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts[1:]
    ]


@given(
    st.lists(st.tuples(st.integers(0, 5), st.binary(max_size=9)), min_size=1),
    st.integers(1, 4),
)
def test_key_groups_are_not_split_across_batches(rows, batch_size):
    table = pa.table(list(zip(*sorted(rows))), ["key", "bytes"])
    batches = list(
        arrays.slice_batches_by_key(
            table.to_batches(batch_size), "key", "bytes", size=10
        )
    )
    assert pa.Table.from_batches(batches) == table
    assert sum(len(batch["key"].unique()) for batch in batches) == len(
        table["key"].unique()
    )


def test_composite_keys_do_not_overflow():
    columns = np.random.default_rng(0).choice([0, 2**30, 2**31 - 1], (5, 2_000))
    assert len(set(arrays.encode_composite_keys(*columns))) == len(set(zip(*columns)))
