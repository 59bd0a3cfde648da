"""Queries that generate load test data from the real tables and measure its fidelity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate.catalog import LogicalType
from wardgate.execution import materialize, create_scratch_folder, summary_table
from wardgate.functions.parsing import as_time
from wardgate.jobs.profiling import (
    SIMILARITY_SCHEMA,
    profile_and_synthesize,
    write_synthetic,
)
from wardgate.operators.batching import assign_batches, first_rows, resample
from wardgate.operators.clinical import VITAL_SIGNS
from wardgate.operators.detectability import evaluate_detectability
from wardgate.operators.rows import with_missing_as_null
from wardgate.operators.synthesis import (
    DEFAULT_SEED,
    KeyFormat,
    synthesize_like,
    synthetic_changes,
)
from wardgate.operators.validation import clean
from wardgate.plans.hospital import (
    ENCOUNTERS,
    READINGS,
    SOURCES,
    accepted,
    current,
    create_scratch_outputs,
)
from wardgate.sources.formats import PARQUET
from wardgate.sources.tables import read_source, read_sources, row_id_exprs

# Rows per batch for a steady producer, and rows per burst.
STEADY_BATCH_SIZE = 10
BURST_SIZE = 5000

# Amount that a synthetic update adds to each of these columns.
UPDATE_INCREMENTS = {"heart_rate": 3.0, "respiratory_rate": 1.0}

READING_KEYS = KeyFormat("EVT", 11)


def profile_synthesize_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source, write a synthetic table twice its size, and return per-column similarity."""
    report = profile_and_synthesize(
        spark,
        read_sources(spark, data_dir, SOURCES),
        create_scratch_folder(spark, "twins"),
    )
    return summary_table(spark, report, SIMILARITY_SCHEMA)


def synthesize_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic stays with new keys, at twice the row count of the extract."""
    stays = clean(read_source(spark, data_dir, ENCOUNTERS), ENCOUNTERS.contract)
    return write_synthetic(
        synthesize_like(stays, ENCOUNTERS),
        ENCOUNTERS.source_id,
        create_scratch_folder(spark, "twins"),
    )


def synthesize_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic readings that all satisfy the contract, at twice the accepted row count."""
    readings = synthesize_like(
        accepted(spark, data_dir, READINGS), READINGS, key_shape=READING_KEYS
    )
    return write_synthetic(
        readings, READINGS.source_id, create_scratch_folder(spark, "twins")
    )


def synthetic_detectability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how distinguishable held-out real and synthetic readings are, per column and across columns."""
    real_df = materialize(accepted(spark, data_dir, READINGS), "readings")
    synthetic_df = synthesize_like(
        real_df, READINGS, multiplier=1, key_shape=READING_KEYS
    )
    timestamp_columns = READINGS.contract.columns_of_type(LogicalType.DATETIME)
    return evaluate_detectability(
        real_df, synthetic_df, VITAL_SIGNS, timestamp_columns, DEFAULT_SEED
    )


def assign_change_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed with a random insert, update or delete per reading, and return selected columns."""
    change_feed = synthetic_changes(
        current(spark, data_dir, READINGS), READINGS.key, UPDATE_INCREMENTS
    )
    path = create_scratch_outputs(spark, "synthetic_changes").events
    PARQUET.write(change_feed, path)
    return PARQUET.read(spark, path, change_feed.schema).selectExpr(
        "record_id AS event_id",
        "operation AS operation_type",
        *(f"before.{name} AS before_{name}" for name in UPDATE_INCREMENTS),
        *(f"after.{name}" for name in UPDATE_INCREMENTS),
    )


def microbatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all readings in arrival order and assign them to a steady producer's micro-batches."""
    readings = clean(read_source(spark, data_dir, READINGS), READINGS.contract)
    arrivals = materialize(readings.select("event_id", "last_updated_at"), "arrivals")
    sort_keys = [F.asc_nulls_last("last_updated_at"), F.asc_nulls_last("event_id")]
    return assign_batches(arrivals, sort_keys, STEADY_BATCH_SIZE).select(
        "row_no", "batch_no", *arrivals.columns
    )


def first_n_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `BURST_SIZE` raw readings by arrival time."""
    readings = with_missing_as_null(read_source(spark, data_dir, READINGS))
    arrival_expr = f"unix_micros({as_time('last_updated_at')})"
    earliest_df = first_rows(
        readings,
        arrival_expr,
        [F.asc_nulls_last(name) for name in readings.columns],
        BURST_SIZE,
    )
    return earliest_df.select("row_no", *readings.columns)


def resample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample `BURST_SIZE` readings with replacement, so that even a small table can fill a burst."""
    readings = read_source(spark, data_dir, READINGS)
    return resample(readings, BURST_SIZE, DEFAULT_SEED, row_id_exprs(readings))
