"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate.execution import materialize, create_scratch_folder
from wardgate.llm.embeddings import near_duplicate_vectors
from wardgate.llm.jaccard import near_duplicate_clusters
from wardgate.llm.licenses import scan_licenses
from wardgate.llm.mixing import cyclic_weights, plan_mix
from wardgate.llm.packing import SequenceFormat, pack_sequences, explode_chunks
from wardgate.llm.quality import assess_quality
from wardgate.llm.sharding import RECORD_BYTES, balance_shards
from wardgate.llm.substrings import deduplicate_substrings
from wardgate.llm.tokens import Vocabulary
from wardgate.llm.toxicity import score_toxicity, train_toxicity
from wardgate.llm.training_order import (
    read_index,
    read_training_shards,
    write_training_shards,
)
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.sources.tables import read_table

SHARD_COUNT = 24
SOURCE_WEIGHT_CYCLE = (1.0, 2.0, 3.0)
TOXIC_SCORE = 0.7
VOCABULARY_FILE = "byte_bpe_50k.json"

_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, numbered consecutively within each shard by `slot`."""
    docs = read_table(spark, sf_dir, "documents")
    shard_map = balance_shards(
        docs, create_scratch_folder(spark, "shard-maps"), SHARD_COUNT
    )
    sharded_docs = shard_map.assign(docs).selectExpr(
        "doc_id",
        f"{RECORD_BYTES} AS size",
        "crc32(text) AS text_crc32",
        "shard",
        "virtual_slot",
    )
    ordered_rows = OrderedRows.of(
        materialize(sharded_docs, "shards"), ["shard"], ["virtual_slot", "doc_id"]
    )
    return ordered_rows.with_running(
        slot=RunningAggregate("sum", "1L")
    ).rows.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, sf_dir, "documents")
    planned = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match offsets."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    sequences = pack_sequences(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(VOCABULARY_FILE)
    )
    return explode_chunks(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed lines and pass/fail result."""
    return assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lost_words",
        "removed_lines",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_clusters(read_table(spark, sf_dir, "documents"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and return the cleaned text and removed spans."""
    return deduplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "size(removed_spans) > 0 AS has_repeats",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
        "removed_spans",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at cosine similarity 0.98 or higher."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shuffled 16-bit token shards, then read back each slot with its document IDs."""
    layout = SequenceFormat(id_bytes=2)
    output_dir = create_scratch_folder(spark, "training-shards")
    sequences = pack_sequences(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(VOCABULARY_FILE), layout
    )
    write_training_shards(sequences, layout, output_dir, order_key="epoch-0")
    stored = (
        read_training_shards(spark, output_dir)
        .withColumn("stored_crc32", F.crc32("ids"))
        .drop("ids")
    )
    # Force a sort-merge join: Spark has no size statistics for the shard files and would broadcast their rows.
    return stored.join(read_index(spark, output_dir).hint("merge"), "slot").selectExpr(
        "slot",
        "shard",
        "byte_offset",
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "row_crc32",
        "stored_crc32 = row_crc32 AS intact",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(f"NOT {_HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_SCORE}D) AS predicted",
        "toxic_sentences",
    )
