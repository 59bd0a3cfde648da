"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from wardgate.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    utf8_buffers,
)

WHITE_SPACE = string.whitespace.encode()
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, with ASCII letters lowercased.

    Word i is `content[starts[i]:ends[i]]`. Text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive) and
    starts at byte offset `text_starts[t]`.
    """

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Split texts on `separators`, which must include the newline character. Null texts have no words."""
        utf8, byte_bounds = utf8_buffers(texts)
        # Prefix each text with a newline as a delimiter, and pad with eight more so 64-bit reads stay in bounds.
        content = (
            np.insert(utf8, byte_bounds[:-1], ord("\n")).tobytes().lower() + b"\n" * 8
        )
        in_word = np.frombuffer(
            content.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        text_starts = byte_bounds + np.arange(1, len(byte_bounds) + 1)
        return cls(
            content,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            text_starts[:-1],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_byte_ranges(self.content, self.starts, self.ends)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes (at most eight) of each word."""
        stems = _read_uint64(
            self.content, self.starts, np.minimum(self.ends - self.starts, length)
        )
        return mix64(mix64(stems) + np.uint64(length))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, in order, and the offsets that delimit each text.

        A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
        """
        counts = self.counts
        padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
        padded_bounds = lengths_to_offsets(padded_counts)
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], counts)] = self.hashes()
        shingle_counts = np.maximum(padded_counts - width + 1, 0)
        starts = concat_ranges(padded_bounds[:-1], shingle_counts)
        return hash_spans(padded_hashes, starts, starts + width), lengths_to_offsets(
            shingle_counts
        )

    def split_at(self, delimiters: bytes) -> np.ndarray:
        """Return segment boundaries as word indices, splitting at `delimiters` and at text boundaries."""
        is_delimiter = np.frombuffer(
            self.content.translate(bytes(byte in delimiters for byte in range(256))),
            bool,
        )
        return np.union1d(
            np.searchsorted(self.starts, np.flatnonzero(is_delimiter)), self.bounds
        )


def hash_byte_ranges(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each `content[start:end]`. `content` must end with eight padding bytes."""
    lengths = ends - starts
    hashes = mix64(
        _read_uint64(content, starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        n_blocks = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, n_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_ranges), n_blocks)
        tail_blocks = _read_uint64(
            content, starts[range_ids] + offsets, lengths[range_ids] - offsets
        )
        tail_blocks = mix64(tail_blocks ^ mix64(offsets.view(np.uint64)))
        hashes[long_ranges] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(n_blocks)[:-1]
        )
    return hashes


def _read_uint64(
    content: bytes, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each position as a little-endian uint64."""
    strided_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    return strided_view[positions] & _BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a polynomial hash of each `hashes[start:end]`. Prefix sums make the cost independent of span length."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
