"""Text statistics used by the quality rules. Words are split on ASCII whitespace and lines on line feeds."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gleanery.llm import arrays
from gleanery.llm.corpus import DOCUMENT_KEY_TYPE, document_key, valid_utf8_text

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by n-grams that occur more than once in the text
    "n_lines",  # non-blank lines
    "n_capitals",  # A to Z
    "n_digits",
    "n_marks",  # ASCII punctuation, including SYMBOLS
    "n_marked_words",  # words containing ASCII punctuation
    "n_plain_words",  # words with no capitals, digits or punctuation
    "n_short_words",  # plain words of two or three characters
)


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SYMBOL = _build_byte_mask(SYMBOLS)
_IS_CAPITAL = _build_byte_mask(range(ord("A"), ord("Z") + 1))
_IS_DIGIT = _build_byte_mask(range(ord("0"), ord("9") + 1))
_IS_PUNCTUATION = _build_byte_mask(
    byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()
)


def _compute_word_statistics(words: arrays.TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute statistics once per vocabulary entry, then sum them over the words of each text."""
    data, offsets = arrays.to_ragged_bytes(words.vocabulary)
    symbols, capitals, digits, punctuation = (
        arrays.row_sums(byte_mask[data], offsets)
        for byte_mask in (_IS_SYMBOL, _IS_CAPITAL, _IS_DIGIT, _IS_PUNCTUATION)
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_plain = capitals + digits + punctuation == 0
    per_word = {
        "word_chars": lengths,
        "n_symbols": symbols,
        "n_capitals": capitals,
        "n_digits": digits,
        "n_marks": punctuation,
        "n_marked_words": punctuation > 0,
        "n_plain_words": is_plain,
        "n_short_words": is_plain & (lengths >= 2) & (lengths <= 3),
    }
    return {
        name: arrays.row_sums(counts[words.codes], words.offsets)
        for name, counts in per_word.items()
    }


def _count_repeated_words(words: arrays.TokenizedTexts) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    row_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    keys = arrays.encode_composite_keys(
        row_ids, *(words.codes[starts + k] for k in range(REPEAT_WINDOW))
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return arrays.row_sums(is_repeated, words.offsets)


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        arrays.encode_composite_keys(row_ids, codes), return_index=True
    )
    n_lines = np.bincount(row_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(row_ids[first_indices], minlength=len(texts)),
    }


def compute_batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text in a batch."""
    words = arrays.split_words(texts)
    counts = {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": _count_repeated_words(words),
    }
    counts |= _compute_word_statistics(words) | _compute_line_statistics(texts)
    return {name: counts[name] for name in STATISTICS}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key and ``STATISTICS`` for each row. All counts are 0 for null or blank text."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            yield pa.record_batch(
                {"document": batch["document"]}
                | compute_batch_statistics(batch["text"])
            )

    schema = ", ".join(
        [f"document {DOCUMENT_KEY_TYPE}", *(f"{name} bigint" for name in STATISTICS)]
    )
    return docs.select(document_key().alias("document"), valid_utf8_text()).mapInArrow(
        process_partition, schema
    )
