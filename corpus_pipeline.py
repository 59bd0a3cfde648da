"""Convert raw documents into packed training sequences using five `wardgate.llm` stages.

Each stage consumes the full output of the previous one. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate.execution import materialize, short_lived_scratch
from wardgate.llm.frames import WORD, flatten_document, wrapped
from wardgate.llm.jaccard import drop_near_duplicates
from wardgate.llm.mixing import cyclic_weights, mix_sources
from wardgate.llm.packing import pack_sequences, explode_chunks
from wardgate.llm.quality import filter_by_quality
from wardgate.llm.queries import SOURCE_WEIGHT_CYCLE, VOCABULARY_FILE
from wardgate.llm.substrings import deduplicate_substrings
from wardgate.llm.tokens import Vocabulary
from wardgate.operators.rows import filter_without_pushdown
from wardgate.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are short, repetitive or mostly low quality."""
    return _refresh_char_counts(filter_by_quality(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents this leaves with no words."""
    deduped_df = deduplicate_substrings(wrapped(docs, "doc_id", "text"))
    return _refresh_char_counts(
        flatten_document(
            filter_without_pushdown(
                deduped_df, f"size(removed_spans) = 0 OR text RLIKE {WORD}"
            ),
            text="text",
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its position in a packed sequence."""
    chunks_df = explode_chunks(pack_sequences(docs, Vocabulary.load(VOCABULARY_FILE)))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized in the shared directory; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_scratch(spark):
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            docs = materialize(
                stage(spark, docs, sf_dir), name, lasting=stage_number == len(STAGES)
            )
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
