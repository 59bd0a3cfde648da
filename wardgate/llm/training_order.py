"""Write packed sequences as binary shards in training order.

A keyed Feistel permutation assigns each of n sequences a unique slot from 0 to n - 1. Slots are computed locally,
without a lookup table or global sort. Each shard stores a range of slots as fixed-size rows, so a reader can scan
the files sequentially and resume from any slot by computing its offset.

The output folder contains `shard-NNNNNNNN.bin` files, the Parquet table `index`, and `manifest.json` (written last).
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate import storage
from wardgate.errors import ConfigurationError, MissingInputError, WardgateError
from wardgate.functions.sql import literals
from wardgate.llm.frames import fixed_splits
from wardgate.llm.packing import CHUNKS_TYPE, SEQUENCE_BITS, SequenceFormat
from wardgate.operators.rows import aggregate

_FEISTEL_ROUNDS = 8

# Cycle-walking limit. Where more passes are possible, the probability of needing them is below 2 ** -250.
_MAX_PASSES = 64

_ROWS_PER_BATCH = 2048
_INDEX_SCHEMA = f"slot bigint, sequence_id bigint, pieces {CHUNKS_TYPE}, n_tokens bigint, row_crc32 bigint"


@dataclass(frozen=True)
class Manifest:
    """Shard metadata that a reader needs to locate a slot. Rows are padded with `padding_id`."""

    sequence_count: int
    sequences_per_shard: int
    sequence_length: int
    id_bytes: int
    padding_id: int
    order_key: str

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def slots_of(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.sequence_count)
        )


def permutation_expr(position: str, size: int, key: str) -> str:
    """Build a SQL expression that maps `position` through a permutation of 0 to `size` - 1 determined by `key`.

    The Feistel network permutes a domain rounded up to a perfect square, treating each value as two digits (Black and
    Rogaway, CT-RSA 2002). Out-of-range values are permuted again until they are in range (cycle walking). Only about
    2 in sqrt(`size`) values need an extra pass.
    """
    radix = math.isqrt(max(size - 1, 0)) + 1
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<i8"
    ).tolist()
    high = f"(digits DIV {radix})"
    low = f"(digits % {radix})"
    round_expr = f"{low} * {radix} + ({high} + pmod(xxhash64(step_key, {low}), {radix})) % {radix}"
    feistel_expr = f"aggregate(array({literals(round_keys)}), value, (digits, step_key) -> {round_expr})"
    max_passes = min(radix**2 - size + 1, _MAX_PASSES)
    return (
        f"aggregate(sequence(1, {max_passes}), bigint({position}), "
        f"(value, pass) -> IF(pass > 1 AND value < {size}, value, {feistel_expr}), "
        f"value -> IF(value < {size}, value, raise_error('The permutation found no slot')))"
    )


def write_training_shards(
    sequences: DataFrame,
    layout: SequenceFormat,
    folder: str,
    order_key: str,
    sequences_per_shard: int = 2**15,
) -> Manifest:
    """Write the output of `pack_sequences` to a `folder` accessible to both Spark and PyArrow on every executor.

    The sequences are computed twice, once to count and once to write, to avoid a third copy on disk; materialize them
    first to trade disk for compute. Both passes use the same input splits, even if executors are added or removed,
    and the job fails if their counts differ. A shard becomes visible only once complete, and task retries write
    identical bytes. An interrupted run can be rerun; a completed folder is rejected. Empty input produces no shards.
    """
    spark = sequences.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/manifest.json"):
        raise ConfigurationError(f"{folder} already holds finished shards")
    with fixed_splits(spark):
        starts = _first_positions(sequences)
        manifest = Manifest(
            starts[-1],
            sequences_per_shard,
            layout.capacity,
            layout.id_bytes,
            layout.end_id,
            order_key,
        )
        sharded = _assign_training_slots(sequences, starts, manifest)
        index = sharded.mapInArrow(
            lambda batches: _write_shard(batches, folder, manifest), _INDEX_SCHEMA
        )
        index.write.mode("overwrite").parquet(f"{folder}/index")
    if read_index(spark, folder).count() != manifest.sequence_count:
        raise WardgateError(
            "The sequences changed between counting and writing; store them first"
        )
    storage.replace_document(spark, f"{folder}/manifest.json", asdict(manifest))
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    document = storage.read_json_document(spark, f"{folder}/manifest.json")
    if document is None:
        raise MissingInputError(f"{folder} holds no finished shards")
    return Manifest(**document)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `sequence_id`, `pieces`, `n_tokens` (before padding) and `row_crc32` checksum for each `slot`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_training_shards(
    spark: SparkSession, folder: str, from_slot: int = 0
) -> DataFrame:
    """Read the padded `ids` of each `slot` from `from_slot` onwards, with its `shard` and in-shard `byte_offset`."""
    folder, manifest = storage.qualify_path(spark, folder), read_manifest(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from _read_shard(folder, manifest, shard, from_slot)

    shards = range(from_slot // manifest.sequences_per_shard, manifest.shard_count)
    df = spark.range(shards.start, shards.stop, 1, max(1, len(shards))).mapInArrow(
        read_shards, "slot bigint, ids binary"
    )
    return df.selectExpr(
        "slot",
        f"int(slot DIV {manifest.sequences_per_shard}) AS shard",
        f"slot % {manifest.sequences_per_shard} * {manifest.stride} AS byte_offset",
        "ids",
    )


def _first_positions(sequences: DataFrame) -> list[int]:
    """Return the global start offset of each packing task's sequences, followed by the total sequence count."""
    counts = dict(
        aggregate(
            sequences, [f"shiftright(sequence_id, {SEQUENCE_BITS})"], count="count(*)"
        ).collect()
    )
    return list(
        accumulate(
            (counts.get(task, 0) for task in range(max(counts, default=0) + 1)),
            initial=0,
        )
    )


def _assign_training_slots(
    sequences: DataFrame, starts: list[int], manifest: Manifest
) -> DataFrame:
    """Assign each sequence a `slot` and repartition into one sorted partition per shard."""
    start = f"from_json('{starts}', 'array<bigint>')[int(shiftright(sequence_id, {SEQUENCE_BITS}))]"
    slot = permutation_expr(
        f"{start} + sequence_id % {2**SEQUENCE_BITS}",
        manifest.sequence_count,
        manifest.order_key,
    )
    with_slots = sequences.selectExpr(f"{slot} AS slot", "sequence_id", "pieces", "ids")
    shard = F.expr(f"int(slot DIV {manifest.sequences_per_shard})")
    return with_slots.repartitionById(
        max(1, manifest.shard_count), shard
    ).sortWithinPartitions("slot")


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    uri = quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(f"{uri}/shard-{shard:08d}.bin")


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task_context = TaskContext.get()
    expected_slots = manifest.slots_of(task_context.partitionId())
    padding = (
        manifest.padding_id.to_bytes(manifest.id_bytes, "little")
        * manifest.sequence_length
    )
    file_system, path = _resolve_shard_path(folder, task_context.partitionId())
    temp_path = f"{path}.draft-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            if batch["slot"].to_pylist() != list(expected_slots[: len(batch)]):
                raise WardgateError(
                    "The sequences changed between counting and writing; store them first"
                )
            expected_slots = expected_slots[len(batch) :]
            rows = [ids + padding[len(ids) :] for ids in batch["ids"].to_pylist()]
            if max(map(len, rows)) > manifest.stride:
                raise ConfigurationError("The sequences were packed in another format")
            file.write(b"".join(rows))
            n_tokens = pc.divide(
                pc.binary_length(batch["ids"]), manifest.id_bytes
            ).cast(pa.int64())
            checksums = pa.array(map(zlib.crc32, rows), pa.int64())
            yield batch.drop_columns("ids").append_column(
                "n_tokens", n_tokens
            ).append_column("row_crc32", checksums)
    file_system.move(temp_path, path)


def _read_shard(
    folder: str, manifest: Manifest, shard: int, from_slot: int
) -> Iterator[pa.RecordBatch]:
    shard_slots = manifest.slots_of(shard)
    file_system, path = _resolve_shard_path(folder, shard)
    with file_system.open_input_file(path) as file:
        if file.size() != len(shard_slots) * manifest.stride:
            raise WardgateError(
                f"Shard {path} does not have the size that its manifest gives"
            )
        for start_row in range(
            max(0, from_slot - shard_slots.start), len(shard_slots), _ROWS_PER_BATCH
        ):
            slots = shard_slots[start_row : start_row + _ROWS_PER_BATCH]
            buffer = pa.py_buffer(
                file.read_at(len(slots) * manifest.stride, start_row * manifest.stride)
            )
            ids = pa.Array.from_buffers(
                pa.binary(manifest.stride), len(slots), [None, buffer]
            )
            yield pa.record_batch(
                {"slot": pa.array(slots, pa.int64()), "ids": ids.cast(pa.binary())}
            )
