"""Array helpers for executor-side code. Lists are stored as one flat array plus the offsets that delimit them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices at row boundaries.

    Each slice holds at most `slice_bytes` bytes of `text`, excluding its last row.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        total_bytes = int(offsets[-1]) + 1
        slice_ids = offsets[:-1] * -(-total_bytes // slice_bytes) // total_bytes
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


class HashIndex:
    """Looks up hashes in a sorted array. A prefilter rejects most misses with a single table lookup."""

    _SHIFT = 44

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._known = sorted_hashes
        self._possible = np.zeros(2 ** (64 - self._SHIFT), bool)
        self._possible[sorted_hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as ascending positions in `hashes` and the corresponding positions in the index."""
        candidates = np.flatnonzero(
            self._possible[(hashes >> self._SHIFT).view(np.int64)]
        )
        match_starts = np.searchsorted(self._known, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self._known, hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(
            match_starts, match_counts
        )
