"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardgate.execution import short_lived_scratch
from wardgate.functions.sql import alias_columns, flatten_struct, literal

# A word is a sequence of characters other than ASCII whitespace.
WORD = literal(r"[^\x20\x09-\x0D]+")

# Identifies a document even if its id is null or duplicated. Rows with the same id and text are one document.
DOCUMENT_KEY = "xxhash64(doc_id, text)"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SCAN_PARALLELISM_CONF = "spark.sql.leafNodeDefaultParallelism"


def word_count(text: str) -> str:
    return f"bigint(coalesce(regexp_count({text}, {WORD}), 0))"


def wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given expressions and nest the original row in a `document` struct to avoid name collisions."""
    return docs.selectExpr(*columns, "struct(*) AS document")


def flatten_document(rows: DataFrame, **columns: str) -> DataFrame:
    """Flatten the `document` struct and add the given expressions, replacing any columns with the same name."""
    field_names = rows.schema["document"].dataType.names
    names_by_lowercase = {name.lower(): name for name in field_names}
    select_exprs = dict(
        zip(field_names, flatten_struct("document", field_names), strict=True)
    )
    select_exprs.update(
        zip(
            (names_by_lowercase.get(name, name) for name in columns),
            alias_columns(columns),
            strict=True,
        )
    )
    return rows.selectExpr(*select_exprs.values())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each materialized step, and scratch tables on exit.

    Otherwise shuffle files remain until their plans are garbage collected, and disk usage accumulates across steps.
    """
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"), short_lived_scratch(
        spark
    ):
        yield


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Pin scan parallelism so that every job in the block reads a stored table with the same input splits.

    Otherwise Spark sizes splits by the current core count, which changes as executors are added and removed.
    """
    configured = spark.conf.get(_MIN_PARTITIONS_CONF, None) or spark.conf.get(
        _SCAN_PARALLELISM_CONF, None
    )
    with _temporary_conf(
        spark,
        _MIN_PARTITIONS_CONF,
        configured or str(spark.sparkContext.defaultParallelism),
    ):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
