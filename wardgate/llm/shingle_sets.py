"""Build document shingle sets and measure their overlap with other documents.

Both shingles and shingle sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardgate.llm.arrays import (
    lengths_to_offsets,
    list_array,
    parent_indices,
    run_starts,
    mix64,
    slice_text_batches,
)
from wardgate.llm.words import Words
from wardgate.operators.rows import aggregate

# The length of a set's parity bitmap, in 64-bit words.
PARITY_WORDS = 8

_SHINGLES_PER_BUCKET = 2**21
_MIN_BUCKETS = 64
_TEXT_BYTES_PER_SALT = 16 * 2**20


def shingle_sets(
    texts: DataFrame, shingle_words: int, with_shingles: bool = True
) -> DataFrame:
    """Replace `text` with its shingle set's hash (`set_key`), `size` and, optionally, sorted distinct `shingles`.

    `with_shingles` also adds `parities`, a bitmap in which each shingle flips one bit. The Hamming distance between
    two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys, sizes, shingles = _compute_shingle_sets(batch["text"], shingle_words)
            batch = batch.drop_columns("text").append_column("set_key", pa.array(keys))
            batch = batch.append_column("size", pa.array(sizes))
            if with_shingles:
                batch = batch.append_column(
                    "shingles",
                    list_array(lengths_to_offsets(sizes), shingles.view(np.int64)),
                )
                batch = batch.append_column(
                    "parities", _parity_bitmaps(sizes, shingles)
                )
            yield batch

    columns = [f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes] + [
        "set_key bigint",
        "size bigint",
    ]
    if with_shingles:
        columns += ["shingles array<bigint>", "parities array<bigint>"]
    return texts.mapInArrow(shingle_partition, ", ".join(columns))


def shared_shingle_counts(
    texts: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return `shared` for each overlapping `set_key`: an upper bound on how many of its shingles occur in other sets.

    This is the only step that shuffles every shingle in the corpus, so shingles are packed into arrays of 32-bit
    fingerprints (`tags`) within buckets of bounded size. Hash collisions can only increase a count.
    """
    num_buckets = max(_MIN_BUCKETS, -(-total_shingles // _SHINGLES_PER_BUCKET))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TEXT_BYTES_PER_SALT):
            parts = [
                _compute_shingle_sets(part["text"], shingle_words)
                for part in slice_text_batches([batch])
            ]
            keys, sizes, shingles = map(np.concatenate, zip(*parts, strict=True))
            is_first = np.zeros(len(keys), bool)
            is_first[np.unique(keys, return_index=True)[1]] = True
            shingles = _salt_hot_shingles(shingles[np.repeat(is_first, sizes)])
            yield _group_by_bucket(
                shingles, np.repeat(keys, sizes * is_first), num_buckets
            )

    bucketed = texts.select("text").mapInArrow(
        bucket_shingles, "bucket bigint, tags array<int>, owners array<bigint>"
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        _count_shared, "set_key bigint, shared bigint"
    )
    return aggregate(counts, ["set_key"], shared="sum(shared)")


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set keys, set sizes and flattened shingles, sorted and deduplicated within each set."""
    shingles, offsets = Words.of(texts).shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    shingles = shingles[is_first]
    offsets = lengths_to_offsets(is_first)[offsets]
    return (
        np.diff(lengths_to_offsets(shingles.view(np.int64))[offsets]),
        np.diff(offsets),
        shingles,
    )


def _parity_bitmaps(sizes: np.ndarray, shingles: np.ndarray) -> pa.ListArray:
    num_bits = 64 * PARITY_WORDS
    bit_indices = (
        parent_indices(lengths_to_offsets(sizes)) * num_bits
        + shingles.view(np.int64) % num_bits
    )
    bits = np.packbits(np.bincount(bit_indices, minlength=len(sizes) * num_bits) & 1)
    return list_array(np.arange(len(sizes) + 1) * PARITY_WORDS, bits.view(np.int64))


def _salt_hot_shingles(shingles: np.ndarray) -> np.ndarray:
    """Salt all but two occurrences of each shingle that appears at least four times in the batch.

    Salted occurrences still match each other but hash to another bucket, so frequent shingles do not cause skew.
    """
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    hot_window_ends = np.flatnonzero(sorted_shingles[3:] == sorted_shingles[:-3]) + 3
    # Restore input order: the sort above is unstable, and a retried task must salt the same occurrences.
    hot_indices = np.sort(order[np.unique(hot_window_ends[:, None] - np.arange(4))])
    hot_indices = hot_indices[np.argsort(shingles[hot_indices], kind="stable")]
    indices_to_salt = hot_indices[2:][
        shingles[hot_indices[2:]] == shingles[hot_indices[:-2]]
    ]
    shingles[indices_to_salt] = mix64(shingles[indices_to_salt] + shingles.sum())
    return shingles


def _group_by_bucket(
    shingles: np.ndarray, set_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket = ((shingles >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(bucket[order]))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket[order[bucket_starts]].astype(np.int64),
            "tags": list_array(offsets, shingles.astype(np.int32)[order]),
            "owners": list_array(offsets, set_keys[order]),
        }
    )


def _count_shared(bucket: pa.Table) -> pa.Table:
    tags, set_keys = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("tags", "owners")
    )
    tagged_positions = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    is_run_start = run_starts(tagged_positions >> 32)
    is_singleton = is_run_start & np.append(is_run_start[1:], True)
    keys, counts = np.unique(
        set_keys[tagged_positions[~is_singleton] & 0xFFFFFFFF], return_counts=True
    )
    return pa.table({"set_key": keys, "shared": counts})
