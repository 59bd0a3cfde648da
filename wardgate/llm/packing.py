"""Harmonic bin packing of tokenized documents into training sequences.

A chunk is in size class k if k such chunks fit in a sequence but k + 1 do not, and a class k sequence holds exactly k
chunks. Only one open bin per class is needed, so each task packs its own partition in a streaming pass with no
shuffle. Documents are split into chunks that nearly fill their slots.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardgate.errors import ConfigurationError
from wardgate.llm.arrays import slice_text_batches
from wardgate.llm.tokens import Encoder, Vocabulary

# Number of low bits in a sequence ID used for the per-partition counter. The high bits hold the partition ID.
SEQUENCE_BITS = 32

_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
CHUNKS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _CHUNK_FIELDS)}>>"

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class SequenceFormat:
    """Layout for sequences of up to `capacity` token IDs, each a little-endian unsigned integer of `id_bytes` bytes.

    `end_id` is appended to every document. A chunk is split further if its slot would need more than `max_padding`
    padding tokens. With `max_padding` at half the capacity, only documents longer than a sequence are split.
    """

    capacity: int = 1024
    id_bytes: int = 4
    end_id: int = 0
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_padding < 0 or self.id_bytes not in (2, 4):
            raise ConfigurationError(f"Unsupported {self}")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, layout: SequenceFormat = SequenceFormat()
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: `sequence_id`, unpadded binary `ids`, and `pieces`.

    Each entry in `pieces` describes a chunk: its `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, and its `offset` in the sequence. Null or empty text yields only the EOS token, invalid UTF-8
    is replaced with U+FFFD, null document IDs are preserved, and duplicate rows are each packed.

    Packing depends on input partitioning and row order. These are deterministic across task retries for a stored
    table; materialize any other input first.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.suffix, vocabulary.content)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_chunks(
            _tokenize_into_chunks(
                batches, Vocabulary(*vocab_bc.value).encoder(), layout
            ),
            layout.capacity,
        )
        sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
        while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _to_record_batch(sequence_batch, sequence_ids)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(
        pack_partition, f"sequence_id bigint, ids binary, pieces {CHUNKS_TYPE}"
    )


def explode_chunks(
    sequences: DataFrame, layout: SequenceFormat = SequenceFormat()
) -> DataFrame:
    """Explode sequences into one row per chunk, with its `sequence_id` and its slice of `ids`."""
    chunks = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    ids_expr = f"substring(ids, int(offset) * {layout.id_bytes} + 1, int(length) * {layout.id_bytes}) AS ids"
    return chunks.selectExpr(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids_expr
    )


def chunk_lengths(num_tokens: int, layout: SequenceFormat) -> Iterator[int]:
    """Yield a document's chunk lengths, starting with full sequences.

    While the remainder would need too much padding, split off exactly one slot of the next smaller size class.
    """
    while num_tokens:
        size_class = layout.capacity // num_tokens
        fits = (
            size_class
            and layout.capacity // size_class - num_tokens <= layout.max_padding
        )
        length = num_tokens if fits else layout.capacity // (size_class + 1)
        yield length
        num_tokens -= length


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], encode: Encoder, layout: SequenceFormat
) -> Iterator[_Chunk]:
    width = layout.id_bytes
    eos_bytes = layout.end_id.to_bytes(width, "little")
    for batch in slice_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, offsets = encode(batch["text"])
        if ids.max(initial=0) > np.iinfo(layout.dtype).max:
            raise ConfigurationError(f"Id {ids.max()} does not fit in {width} bytes")
        ids = ids.astype(layout.dtype, copy=False)
        offsets = offsets.tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:], strict=False
        ):
            content = ids[doc_start:doc_end].tobytes() + eos_bytes
            num_tokens = doc_end - doc_start + 1
            start = 0
            for length in chunk_lengths(num_tokens, layout):
                yield _Chunk(
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    content[start * width : (start + length) * width],
                )
                start += length


def _pack_chunks(chunks: Iterable[_Chunk], capacity: int) -> Iterator[list[_Chunk]]:
    open_bins: dict[int, list[_Chunk]] = {}
    for chunk in chunks:
        size_class = capacity // chunk.length
        sequence = open_bins.setdefault(size_class, [])
        sequence.append(chunk)
        if len(sequence) == size_class:
            yield open_bins.pop(size_class)
    yield from _pack_first_fit(
        [chunk for _, sequence in sorted(open_bins.items()) for chunk in sequence],
        capacity,
    )


def _pack_first_fit(chunks: list[_Chunk], capacity: int) -> Iterator[list[_Chunk]]:
    """Pack a partition's leftover chunks using first-fit, combining size classes to reduce padding."""
    while chunks:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for chunk in chunks:
            if chunk.length <= remaining_capacity:
                sequence.append(chunk)
                remaining_capacity -= chunk.length
            else:
                deferred.append(chunk)
        yield sequence
        chunks = deferred


def _to_record_batch(
    sequences: list[list[_Chunk]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    chunks_type = pa.list_(pa.struct([(name, pa.int64()) for name in _CHUNK_FIELDS]))
    return pa.record_batch(
        {
            "sequence_id": pa.array(islice(sequence_ids, len(sequences)), pa.int64()),
            "ids": pa.array(
                [b"".join([chunk.ids for chunk in sequence]) for sequence in sequences],
                pa.binary(),
            ),
            "pieces": pa.array(
                [list(_chunks_with_offsets(sequence)) for sequence in sequences],
                chunks_type,
            ),
        }
    )


def _chunks_with_offsets(sequence: list[_Chunk]) -> Iterator[tuple]:
    offset = 0
    for chunk in sequence:
        yield chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset
        offset += chunk.length
