import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records, sorted_tuples
from wardgate.errors import ConfigurationError
from wardgate.llm.queries import balanced_shards
from wardgate.llm.sharding import balance_shards, load_shard_map, write_shards


def shard_sizes(sharded_df) -> list[int]:
    sizes = Counter()
    for row in records(sharded_df):
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 8
    return [sizes[shard] for shard in range(len(sizes))]


def test_splits_corpus_into_24_balanced_shards_with_contiguous_slots(
    spark, medium_data, many_partitions
):
    docs_by_id = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    assignments = collect_by_id(balanced_shards(spark, medium_data))
    assert assignments.keys() == docs_by_id.keys()
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, row in assignments.items():
        text_bytes = docs_by_id[doc_id]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[text_bytes].add(row["shard"])
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_rebalancing_persists_new_versions_and_limits_data_movement(spark, out):
    docs = documents(spark, [generate_text(n, 5 + n % 40) for n in range(2000)])
    initial_map = balance_shards(docs, out, 4, slot_count=512)
    scaled_up_map = balance_shards(docs, out, 5)
    before = collect_by_id(initial_map.assign(docs))
    after = collect_by_id(scaled_up_map.assign(docs))
    moved_chars = sum(
        len(row["text"])
        for doc_id, row in after.items()
        if row["shard"] != before[doc_id]["shard"]
    )
    assert moved_chars < 0.22 * sum(len(row["text"]) for row in after.values())
    assert all(
        row["virtual_slot"] == before[doc_id]["virtual_slot"]
        for doc_id, row in after.items()
    )
    assert len(balance_shards(docs, out, 5).moved_slots(scaled_up_map)) <= 5
    scaled_down_map = balance_shards(docs, out, 2)
    for shard_map in (scaled_up_map, scaled_down_map):
        sizes = shard_sizes(shard_map.assign(docs))
        assert len(sizes) == shard_map.shard_count and max(sizes) < 1.02 * min(sizes)
    assert (
        load_shard_map(spark, out, 1),
        load_shard_map(spark, out),
        scaled_down_map.version,
    ) == (initial_map, scaled_down_map, 4)


@pytest.mark.parametrize("hot_text", [None, "one text many times"])
def test_hot_key_duplicates_are_spread_across_shards(spark, out, hot_text):
    docs = documents(
        spark, [hot_text if n % 2 else generate_text(n, 2) for n in range(3000)]
    )
    sizes = shard_sizes(balance_shards(docs, out, 8).assign(docs))
    assert max(sizes) < 1.02 * min(sizes)


def test_write_shards_round_trips_edge_case_rows(spark, out):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "web"),
        (3, "one", None),
    ]
    docs = with_clashing_columns(table(spark, rows), "key", "shard")
    write_shards(docs, balance_shards(docs, f"{out}/maps", 3), f"{out}/shards")
    stored_df = spark.read.parquet(f"{out}/shards")
    assert sorted_tuples(stored_df.drop("shard", "virtual_slot")) == sorted_tuples(
        docs.drop("shard")
    )
    assert {row.shard for row in stored_df.collect()} == {0, 1, 2}


def test_empty_input_assigns_slots_round_robin(spark, out):
    assert balance_shards(table(spark, []), out, 2, slot_count=4).shard_of_slot == [
        0,
        1,
        0,
        1,
    ]
    with pytest.raises(ConfigurationError):
        balance_shards(table(spark, []), out, 5)
