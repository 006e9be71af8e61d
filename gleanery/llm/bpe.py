"""Encode and decode documents with a byte-level BPE tokenizer.

Token ids are *packed* into a single binary value of little-endian unsigned 32-bit integers, the format that training
data loaders memory-map (``numpy.frombuffer(ids, "<u4")``). Neither encoding nor decoding requires a shuffle.
"""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from gleanery.llm import arrays
from gleanery.llm.corpus import doc_id, valid_utf8_text
from gleanery.llm.merges import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**21
# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_CODE_POINT = np.array(
    sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get), np.uint32
)
# During BPE merging, each special token is represented by one placeholder code point, starting at this value.
_FIRST_SPECIAL_CODE_POINT = 0x200
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# A tokenizer is supported only if it encodes this text to the same ids with and without chunking.
_PROBE_TEXT = f"Of the 12 3 it 's, a.b . É\n x\t  y\n\n z! {_LATIN_LETTERS} "


class BpeTokenizer:
    """BPE tokenizer that loads a ``tokenizers`` definition and matches that library's token ids and decoded text.

    The definition's normalizer and pre-tokenizer split text into words, and ``merges.MergeTable`` tokenizes them.
    Special tokens in the input are recognized, but none are added. Truncation and padding are not applied.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for token in added_tokens:
            options = (
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            _require_supported(
                not any(options) and " " not in token["content"],
                f"the added token {token['content']}",
            )
        _require_supported(
            '"ByteLevel"' in json.dumps(config["pre_tokenizer"]),
            "words that are not byte-level",
        )
        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")

        vocabulary = model["vocab"]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merge_pairs)
        self._inner_ids = _build_symbol_id_table(vocabulary, "", special_tokens)
        self._final_ids = _build_symbol_id_table(
            vocabulary, model.get("end_of_word_suffix") or "", special_tokens
        )
        self._special_symbols = {
            content: chr(code_point)
            for code_point, content in enumerate(
                special_tokens, _FIRST_SPECIAL_CODE_POINT
            )
        }
        alternatives = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({alternatives or '(?!)'})")
        self._opens_chunk = np.arange(256) > ord(" ")
        self._opens_chunk[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(content.encode()[0] for content in special_tokens),
            ]
        ] = False
        punctuation = set(string.punctuation) - {"'", *"".join(special_tokens)}
        self._follows_word = np.isin(np.arange(256), list(map(ord, punctuation)))
        self._separator = b"" if decoder else b" "
        self._spellings = _spellings(
            vocabulary | special_tokens,
            byte_level=bool(decoder),
            separator=self._separator,
        )
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        pre_tokenized_probe = "".join(self._words(" A"))
        self._keeps_space = len(pre_tokenized_probe) > 1
        self._keeps_case = pre_tokenized_probe.endswith("A")
        unchunked = self._merge(*self._spell([_PROBE_TEXT]))
        chunked = self.encode_texts(pa.array([_PROBE_TEXT]))
        _require_supported(
            unchunked[0].as_py() == chunked[0].tobytes(),
            "words that don't end at spaces and punctuation",
        )

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def _words(self, chunk: str) -> list[str]:
        words = []
        for index, segment in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                words.append(self._special_symbols[segment])
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _spell(
        self, chunks: Iterable[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize chunks into a ragged array of byte-level code points per word, plus each chunk's word offsets."""
        words, word_offsets = [], [0]
        for chunk in chunks:
            words += self._words(chunk)
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        return (
            code_points,
            arrays.lengths_to_offsets(list(map(len, words))),
            np.array(word_offsets),
        )

    def _spell_plain(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorized version of ``_spell`` for chunks that consist of a single word of Latin letters."""
        words = chunks if self._keeps_space else pc.ascii_ltrim(chunks, " ")
        data, offsets = arrays.to_ragged_bytes(
            words if self._keeps_case else pc.utf8_lower(words)
        )
        return _BYTE_TO_CODE_POINT[data], offsets, np.arange(len(offsets))

    def _merge(
        self, code_points: np.ndarray, offsets: np.ndarray, word_offsets: np.ndarray
    ) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each pre-tokenized chunk."""
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        token_ids, offsets = self._merges.apply(symbols, offsets)
        return arrays.to_binary_array(
            token_ids.astype(TOKEN_ID_DTYPE), offsets[word_offsets]
        )

    def _chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries that no token can span: before a word's leading space or trailing punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        non_letter_idx = np.flatnonzero(~_IS_ASCII_LETTER[data[1:-1]]) + 1
        starts_word = (data[non_letter_idx] == ord(" ")) & self._opens_chunk[
            data[non_letter_idx + 1]
        ]
        is_boundary[non_letter_idx] = (
            starts_word
            | self._follows_word[data[non_letter_idx]]
            & _IS_ASCII_LETTER[data[non_letter_idx - 1]]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to a ragged array of token ids. Texts are chunked, and each distinct chunk is encoded once."""
        data, offsets = arrays.to_ragged_bytes(texts)
        chunk_offsets = self._chunk_offsets(data, offsets)
        chunks = (
            arrays.to_binary_array(data, chunk_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        is_latin_word = pc.match_substring_regex(
            chunks.dictionary, f"^ ?[{_LATIN_LETTERS}]+$"
        ).to_numpy(False)
        latin_ids = self._merge(
            *self._spell_plain(chunks.dictionary.filter(is_latin_word))
        )
        other_ids = self._merge(
            *self._spell(chunks.dictionary.filter(~is_latin_word).to_numpy(False))
        )
        positions = (
            np.where(
                is_latin_word,
                np.cumsum(is_latin_word),
                len(latin_ids) + np.cumsum(~is_latin_word),
            )
            - 1
        )
        packed_ids, packed_offsets = arrays.to_ragged_bytes(
            pa.concat_arrays([latin_ids, other_ids]).take(
                positions[chunks.indices.to_numpy()]
            )
        )
        return (
            packed_ids.view(TOKEN_ID_DTYPE),
            packed_offsets[np.searchsorted(chunk_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc_ids and a ragged array of token ids for each block of documents in a partition."""
        for block in arrays.slice_batches(batches, "text", _BLOCK_BYTES):
            yield block["doc_id"], *self.encode_texts(block["text"])

    def decode_ids(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = arrays.to_ragged_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("Packed ids take four bytes each")
        tokens = self._spellings.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        )
        token_bytes, token_offsets = arrays.to_ragged_bytes(tokens)
        texts = arrays.to_binary_array(
            token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array(
            [
                text.removesuffix(self._separator).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"Tokenizers with {feature} are not supported")


def _build_symbol_id_table(
    vocabulary: dict[str, int], suffix: str, special_tokens: dict[str, int]
) -> np.ndarray:
    """Build a lookup table from code point to token id for single-character symbols."""
    _require_supported(
        all(
            chr(code_point) + suffix in vocabulary for code_point in _CODE_POINT_TO_BYTE
        ),
        "fewer than 256 single bytes",
    )
    token_ids = np.zeros(_FIRST_SPECIAL_CODE_POINT + len(special_tokens), np.int32)
    token_ids[list(_CODE_POINT_TO_BYTE)] = [
        vocabulary[chr(code_point) + suffix] for code_point in _CODE_POINT_TO_BYTE
    ]
    token_ids[_FIRST_SPECIAL_CODE_POINT:] = list(special_tokens.values())
    return token_ids


def _spellings(
    token_to_id: dict[str, int], byte_level: bool, separator: bytes
) -> pa.Array:
    """Build a lookup table from token id to decoded bytes, with a trailing empty entry for unknown ids."""
    token_bytes = [b""] * (max(token_to_id.values()) + 2)
    for token, token_id in token_to_id.items():
        is_byte_encoded = byte_level and all(
            ord(character) in _CODE_POINT_TO_BYTE for character in token
        )
        token_bytes[token_id] = (
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            if is_byte_encoded
            else token.encode()
        ) + separator
    return pa.array(token_bytes, pa.large_binary())


def encode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return doc_id and packed token ids for each row. Null or empty text produces no tokens."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode_batches(batches):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": arrays.to_binary_array(token_ids, offsets)}
            )

    return docs_df.select(doc_id(), valid_utf8_text()).mapInArrow(
        encode_partition, "doc_id bigint, ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return doc_id, packed token ids and decoded text for each row. Null ``ids`` are treated as empty."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.slice_batches(batches, "ids"):
            yield block.append_column("text", tokenizer.decode_ids(block["ids"]))

    ids_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return ids_df.mapInArrow(decode_partition, "doc_id bigint, ids binary, text string")
