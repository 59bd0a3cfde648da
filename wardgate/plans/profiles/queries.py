"""Column profiling and distribution drift queries for the sources."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.execution import materialize, create_scratch_folder, summary_table
from wardgate.jobs.monthly_profiles import MonthlyProfiles
from wardgate.jobs.profiling import propose_contracts
from wardgate.operators import distributions, profiling
from wardgate.operators.clinical import VITAL_SIGNS
from wardgate.operators.rows import with_missing_as_null
from wardgate.operators.validation import clean
from wardgate.plans.hospital import (
    ENCOUNTERS,
    READINGS,
    SOURCES,
    accepted,
    read_encounter_extracts,
    create_scratch_outputs,
)
from wardgate.sources.tables import read_source, read_sources


def _read_raw_tables(spark: SparkSession, data_dir: str) -> profiling.Tables:
    return {
        source.source_id: with_missing_as_null(raw)
        for source, raw in read_sources(spark, data_dir, SOURCES)
    }


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every source: null and distinct counts, kind and numeric statistics."""
    tables = _read_raw_tables(spark, data_dir)
    return profiling.build_column_profiles(profiling.value_counts(tables), tables).drop(
        "number_count", "all_whole"
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent values of every non-numeric column."""
    tables = _read_raw_tables(spark, data_dir)
    counts = materialize(profiling.value_counts(tables), "value-counts")
    return profiling.top_values(counts, profiling.build_column_profiles(counts, tables))


def profile_key_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's key formats by prefix and digit count, and flag the dominant format."""
    tables = _read_raw_tables(spark, data_dir)
    keys = {
        source.source_id: tables[source.source_id].select(source.key)
        for source in SOURCES
    }
    return profiling.with_dominant_format_flag(
        profiling.key_shapes(profiling.value_counts(keys))
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count in a single pass that shuffles only sketches."""
    return profiling.estimate_distinct_counts(_read_raw_tables(spark, data_dir))


def profile_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of their column, such as hot keys, defaults and placeholders."""
    return profiling.find_heavy_hitters(_read_raw_tables(spark, data_dir))


def contract_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and write a contract from each source's data, and return one row per proposed column."""
    contracts = propose_contracts(
        spark,
        read_sources(spark, data_dir, SOURCES),
        create_scratch_folder(spark, "contracts"),
    )
    column_specs = [
        {
            "source_id": source_id,
            "column_name": field.name,
            "logical_type": field.type,
            "is_required": field.required,
            "allowed_values": "|".join(field.allowed) if field.allowed else None,
        }
        for source_id, contract in contracts.items()
        for field in contract.fields
    ]
    schema = "source_id string, column_name string, logical_type string, is_required boolean, allowed_values string"
    return summary_table(spark, column_specs, schema)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of each vital sign over all readings, including invalid ones."""
    counts = profiling.value_counts(
        {
            READINGS.source_id: read_source(spark, data_dir, READINGS).select(
                *VITAL_SIGNS
            )
        }
    )
    return distributions.compute_histograms(
        distributions.get_numeric_value_counts(counts), ["column_name"]
    )


def extract_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric column between the two encounter extracts."""
    return distributions.compare_tables(*read_encounter_extracts(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category shares of the coded columns between the two encounter extracts."""
    coded_columns = [field.name for field in ENCOUNTERS.contract.fields if field.upper]
    extract, refresh = (
        clean(raw, ENCOUNTERS.contract).select(*coded_columns)
        for raw in read_encounter_extracts(spark, data_dir)
    )
    return distributions.compare_category_shares(extract, refresh)


def monthly_vitals_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month drift of each vital sign's distribution."""
    return distributions.compute_monthly_drift(
        accepted(spark, data_dir, READINGS), VITAL_SIGNS, "event_timestamp"
    )


def incremental_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of each month's readings, and derive the cumulative profile from those profiles alone."""
    profiles = MonthlyProfiles(
        spark, create_scratch_outputs(spark, "monthly_profiles").table
    )
    profiles.update(
        accepted(spark, data_dir, READINGS),
        VITAL_SIGNS,
        "last_updated_at",
        "encounter_id",
    )
    return profiles.running().withColumnRenamed("entity_estimate", "encounter_estimate")
