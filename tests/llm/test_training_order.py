from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import failing, records
from wardgate import storage
from wardgate.errors import ConfigurationError, MissingInputError
from wardgate.llm import training_order
from wardgate.llm.packing import SequenceFormat, pack_sequences
from wardgate.llm.queries import VOCABULARY_FILE, packed_pieces, training_shards
from wardgate.llm.tokens import Vocabulary
from wardgate.llm.training_order import (
    permutation_expr,
    read_index,
    read_training_shards,
    write_training_shards,
)

LAYOUT = SequenceFormat(capacity=32, id_bytes=2, end_id=9)


@pytest.fixture(scope="module")
def sequences(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]
    )
    edge_case_docs = table(spark, [(None, "no id", None), (3, "one", "web")])
    docs = with_clashing_columns(docs.union(edge_case_docs), "slot")
    return pack_sequences(docs, Vocabulary.load(VOCABULARY_FILE), LAYOUT)


def read_shard_bytes(folder: str) -> bytes:
    return b"".join(
        file.read_bytes() for file in sorted(Path(folder).glob("shard-*.bin"))
    )


def slots_of(spark, count: int, size: int, key: str) -> list[int]:
    return [
        row.slot
        for row in spark.range(count)
        .selectExpr(f"{permutation_expr('id', size, key)} AS slot")
        .collect()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(spark, size):
    assert sorted(slots_of(spark, size, size, "key")) == list(range(size))


def test_permutation_is_uncorrelated_depends_on_key_and_scales_to_large_ranges(spark):
    slots, other_slots = (slots_of(spark, 9900, 9900, key) for key in ("one", "other"))
    assert (
        max(
            abs(np.corrcoef(a, b)[0, 1])
            for a, b in [
                (range(9900), slots),
                (slots, other_slots),
                (slots[1:], slots[:-1]),
            ]
        )
        < 0.05
    )
    large_range_slots = slots_of(spark, 1000, 10**13, "one")
    assert (
        len(set(large_range_slots)) == 1000
        and 0.99 * 10**13 < max(large_range_slots) < 10**13
    )


def test_shards_store_sequences_in_slot_order_and_reads_resume_from_any_slot(
    spark, sequences, tmp_path
):
    folder = str(tmp_path / "with space")
    manifest = write_training_shards(
        sequences, LAYOUT, folder, "key", sequences_per_shard=50
    )
    packed = sorted(records(sequences), key=lambda row: row["sequence_id"])
    sorted_by_slot = [
        packed[position]
        for position in np.argsort(slots_of(spark, len(packed), len(packed), "key"))
    ]
    padded_rows = [(row["ids"] + b"\x09\x00" * 32)[:64] for row in sorted_by_slot]
    assert manifest.shard_count > 2
    assert read_shard_bytes(folder) == b"".join(padded_rows)
    index = collect_by_id(read_index(spark, folder), "slot")
    assert [
        (index[slot]["pieces"], index[slot]["n_tokens"])
        for slot in range(len(padded_rows))
    ] == [(row["pieces"], len(row["ids"]) // 2) for row in sorted_by_slot]
    for start_slot in (0, 50, 73, len(padded_rows), len(padded_rows) + 500):
        resumed = collect_by_id(read_training_shards(spark, folder, start_slot), "slot")
        assert {slot: row["ids"] for slot, row in resumed.items()} == dict(
            list(enumerate(padded_rows))[start_slot:]
        )


def test_interrupted_write_is_unreadable_until_retried(spark, sequences, out):
    with failing(storage, "replace_document"):
        write_training_shards(sequences, LAYOUT, out, "key", sequences_per_shard=100)
    bytes_before_retry = read_shard_bytes(out)
    with pytest.raises(MissingInputError):
        read_training_shards(spark, out)
    write_training_shards(sequences, LAYOUT, out, "key", sequences_per_shard=100)
    assert read_shard_bytes(out) == bytes_before_retry
    with pytest.raises(ConfigurationError):
        write_training_shards(sequences, LAYOUT, out, "other key")


def test_shards_are_unchanged_when_parallelism_drops_between_count_and_write(
    spark, setting, monkeypatch, out
):
    documents(spark, [generate_text(n, n) for n in range(80)]).repartition(
        8
    ).write.parquet(f"{out}/documents")
    sequences = pack_sequences(
        spark.read.parquet(f"{out}/documents"), Vocabulary.load(VOCABULARY_FILE), LAYOUT
    )
    original_first_positions = training_order._first_positions

    def count_and_reduce_parallelism(packed):
        first_positions = original_first_positions(packed)
        setting("spark.sql.leafNodeDefaultParallelism", "4")
        return first_positions

    setting("spark.sql.leafNodeDefaultParallelism", "8")
    write_training_shards(sequences, LAYOUT, f"{out}/calm", "key")
    monkeypatch.setattr(
        training_order, "_first_positions", count_and_reduce_parallelism
    )
    write_training_shards(sequences, LAYOUT, f"{out}/disturbed", "key")
    assert read_shard_bytes(f"{out}/disturbed") == read_shard_bytes(f"{out}/calm")
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_empty_input_writes_no_shards(spark, out):
    sequences = pack_sequences(
        table(spark, []), Vocabulary.load(VOCABULARY_FILE), LAYOUT
    )
    assert write_training_shards(sequences, LAYOUT, out, "key").shard_count == 0
    assert read_training_shards(spark, out).isEmpty()


def test_corpus_round_trips_through_shards(spark, small_data):
    slots = collect_by_id(training_shards(spark, small_data), "slot")
    pieces = records(packed_pieces(spark, small_data))
    assert sorted(slots) == list(range(len(slots)))
    assert all(row["intact"] for row in slots.values())
    assert sum(row["n_tokens"] for row in slots.values()) == sum(
        piece["length"] for piece in pieces
    )
    assert {doc_id for row in slots.values() for doc_id in row["doc_ids"]} == {
        piece["doc_id"] for piece in pieces
    }
