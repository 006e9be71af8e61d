"""Pack tokenized documents into as few fixed-size training sequences as possible, splitting only oversized documents.

A single plan is built for the whole corpus from its histogram of piece lengths (``packing_plan``). Pieces are then
numbered within each length, and that row number determines each piece's slot in the plan. The pieces are never
collected into a single task or machine.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gleanery.functions.columns import column_named
from gleanery.llm import arrays
from gleanery.llm.bpe import BpeTokenizer
from gleanery.llm.corpus import doc_id, valid_utf8_text, workspace
from gleanery.llm.packing_plan import PackingPattern, plan_sequences
from gleanery.operators.numbering import add_row_numbers


def split_into_pieces(
    docs: DataFrame, tokenizer: BpeTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row and split it into pieces: doc_id, piece (0-based), start (in the document), length, packed ids.

    ``end_id`` is appended to every document, so a null or empty text yields one single-token piece. Only documents
    longer than ``capacity`` are split: the first piece may be shorter, and the rest are full-length.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode_batches(batches):
            doc_lengths = np.diff(offsets) + 1
            n_pieces = (doc_lengths - 1) // capacity + 1
            row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            ends = doc_lengths[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        np.insert(token_ids, offsets[1:], end_id),
                        arrays.lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(split_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the sequence_id and offset columns. Each row's ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own slot, including
    duplicate rows. Rows of equal length are assigned slots in row-hash order, which mixes the documents
    deterministically.
    """
    columns = [
        column_named(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    row = struct(*columns)
    row_id = monotonically_increasing_id().alias("serial")
    with workspace(pieces.sparkSession) as persist:
        persisted = persist(
            pieces.select(
                "length", xxhash64(row).alias("ticket"), row_id, row.alias("row")
            )
        )
    # Map all out-of-range lengths to 0 so the histogram has at most capacity + 1 rows.
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = dict(persisted.groupBy(length_bucket).count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    slot_index = _SlotIndex(plan_sequences(counts, capacity), capacity)

    @arrow_udf("sequence_id bigint, offset bigint")
    def find_slot(length: pa.Array, row_number: pa.Array) -> pa.Array:
        return slot_index.find(length.to_numpy(), row_number.to_numpy())

    # Keep the payload columns, including token ids, out of the sort so they are shuffled only once.
    numbered = add_row_numbers(
        persisted.drop("row"), ["length"], ["ticket", "serial"], "number"
    )
    assignments = numbered.select("serial", find_slot("length", "number").alias("seat"))
    return persisted.join(assignments, "serial").select("row.*", "seat.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, its pieces' doc_ids and offsets, and packed ids."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


class _SlotIndex:
    """Index of a plan's slots, ordered by piece length. A *group* holds the slots of one length in one pattern."""

    def __init__(self, plan: list[PackingPattern], capacity: int):
        groups_by_length = defaultdict(list)
        first_sequence = 0
        for pattern in plan:
            offset = 0
            for length, count in Counter(pattern.lengths).items():
                groups_by_length[length].append(
                    (length, count, pattern.sequences, first_sequence, offset)
                )
                offset += length * count
            first_sequence += pattern.sequences
        groups = np.array(
            [
                group
                for length in sorted(groups_by_length)
                for group in groups_by_length[length]
            ],
            np.int64,
        )
        lengths, self._times, n_sequences, self._first_sequence, self._offset = (
            groups.reshape(-1, 5).T
        )
        self._first_seat = arrays.lengths_to_offsets(self._times * n_sequences)
        self._first_seat_of_length = self._first_seat[
            np.searchsorted(lengths, np.arange(capacity + 1))
        ]

    def find(self, length: np.ndarray, row_number: np.ndarray) -> pa.Array:
        slot = self._first_seat_of_length[length] + row_number
        group = np.searchsorted(self._first_seat, slot, "right") - 1
        sequence_idx, piece_idx = np.divmod(
            slot - self._first_seat[group], self._times[group]
        )
        return arrays.to_struct_array(
            sequence_id=self._first_sequence[group] + sequence_idx,
            offset=self._offset[group] + piece_idx * length,
        )
