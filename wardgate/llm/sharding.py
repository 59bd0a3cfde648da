"""Hash sharding with a fixed number of virtual slots.

Each document's text hashes to one of a few thousand slots, and a small map assigns slots to shards. Only the map is
updated when the corpus drifts or the shard count changes, so rebalancing moves whole slots and little data.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate import storage
from wardgate.errors import ConfigurationError
from wardgate.execution import materialize, summarize
from wardgate.functions.sql import is_in
from wardgate.llm.frames import workspace
from wardgate.operators.rows import aggregate

# Record size is the UTF-8 byte length of the text plus eight bytes for the ID.
RECORD_BYTES = "coalesce(octet_length(text), 0) + 8L"

_TEXT_KEY = "xxhash64(text)"


@dataclass(frozen=True)
class ShardMap:
    """Versioned slot-to-shard map. Duplicate texts share a slot, except for the salted hot keys in `spread_keys`."""

    version: int
    shard_count: int
    shard_of_slot: list[int]
    spread_keys: list[int]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `virtual_slot` and `shard` columns without a shuffle."""
        slotted = docs.withColumn(
            "virtual_slot",
            F.expr(_slot(_TEXT_KEY, self.spread_keys, len(self.shard_of_slot))),
        )
        return slotted.withColumn(
            "shard",
            F.expr(f"array({', '.join(map(str, self.shard_of_slot))})[virtual_slot]"),
        )

    def moved_slots(self, previous: "ShardMap") -> list[int]:
        return [
            slot
            for slot, shard in enumerate(self.shard_of_slot)
            if shard != previous.shard_of_slot[slot]
        ]


def balance_shards(
    docs: DataFrame, map_dir: str, shard_count: int, slot_count: int = 4096
) -> ShardMap:
    """Balance shards by byte size, then save the new shard map version to `map_dir` and return it.

    The first version fixes `slot_count`, which should be 100 times the maximum expected shard count. A text whose
    duplicates would overflow a shard is salted by document ID. Null texts share one key, duplicate rows are
    counted individually, and slots are assigned round-robin for an empty table.
    """
    spark = docs.sparkSession
    previous = load_shard_map(spark, map_dir)
    current = previous.shard_of_slot if previous else [None] * slot_count
    if not 0 < shard_count <= len(current):
        raise ConfigurationError(
            f"{len(current)} slots cannot fill {shard_count} shards"
        )
    slot_bytes, hot_keys = _measure_slots(docs, shard_count, len(current))
    version = previous.version + 1 if previous else 1
    shard_map = ShardMap(
        version,
        shard_count,
        _rebalance_slots(current, slot_bytes, shard_count),
        hot_keys,
    )
    storage.replace_document(
        spark, f"{map_dir}/version-{version:06d}.json", asdict(shard_map)
    )
    return shard_map


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load the given shard map version (the latest by default), or return None if it does not exist."""
    paths = storage.glob(
        spark,
        f"{map_dir}/version-{'*' if version is None else format(version, '06d')}.json",
    )
    if not paths:
        return None
    document = storage.read_json_document(spark, paths[-1])
    if document is None:
        raise ConfigurationError(f"Shard map {paths[-1]} is damaged")
    return ShardMap(**document)


def write_shards(docs: DataFrame, shard_map: ShardMap, output_dir: str) -> None:
    """Write a new Parquet table partitioned by `shard`. Large shards are written by multiple tasks."""
    sharded_docs = (
        shard_map.assign(docs)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "virtual_slot")
    )
    sharded_docs.write.partitionBy("shard").parquet(output_dir)


def _slot(key: str, hot_keys: Sequence[int], slot_count: int) -> str:
    return f"int(pmod(IF({is_in(key, hot_keys)}, xxhash64({key}, bigint(doc_id)), {key}), {slot_count}))"


def _measure_slots(
    docs: DataFrame, shard_count: int, slot_count: int
) -> tuple[list[int], list[int]]:
    """Return each slot's byte size and the hot keys to salt. There are always fewer hot keys than shards."""
    with workspace(docs.sparkSession):
        records = materialize(
            docs.selectExpr("doc_id", f"{_TEXT_KEY} AS key", f"{RECORD_BYTES} AS size"),
            "records",
        )
        total_bytes = summarize(records, size="coalesce(sum(size), 0)")["size"]
        hot_key_sizes = aggregate(records, ["key"], size="sum(size)").where(
            f"size > {total_bytes // shard_count}"
        )
        hot_keys = sorted(row.key for row in hot_key_sizes.collect())
        sizes = dict(
            aggregate(
                records, [_slot("key", hot_keys, slot_count)], size="sum(size)"
            ).collect()
        )
    return [sizes.get(slot, 0) for slot in range(slot_count)], hot_keys


def _rebalance_slots(
    current: Sequence[int | None], slot_bytes: Sequence[int], shard_count: int
) -> list[int]:
    """Keep each shard's slots, largest first, up to its target size; reassign the rest to the least-loaded shards."""
    target_bytes = -(-sum(slot_bytes) // shard_count)
    assignments = [slot % shard_count for slot in range(len(current))]
    loads = [0] * shard_count
    unassigned_slots = []
    for slot in sorted(range(len(current)), key=lambda slot: -slot_bytes[slot]):
        shard, size = current[slot], slot_bytes[slot]
        if (
            shard is not None
            and shard < shard_count
            and (not size or loads[shard] + size / 2 <= target_bytes)
        ):
            assignments[slot] = shard
            loads[shard] += size
        elif size:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignments[slot]))
    return assignments
