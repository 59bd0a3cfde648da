"""Queries for initial loads, quarantine handling and the full ingestion run."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Job, Policy
from wardgate.execution import create_scratch_folder, summary_table
from wardgate.full_run import PHASE_COUNTS_SCHEMA, FullRun
from wardgate.functions.times import format_iso_timestamp
from wardgate.jobs.initial_load import InitialLoad, load_all_sources
from wardgate.jobs.quarantine import Quarantine
from wardgate.operators.envelopes import payload_json
from wardgate.plans.hospital import AS_OF, CATALOG, ENCOUNTERS, LABS, accepted
from wardgate.sources.tables import read_extract, read_source


def _run_initial_load(spark: SparkSession, data_dir: str, job: Job) -> InitialLoad:
    load = InitialLoad(spark, job, create_scratch_folder(spark, job.job_id))
    load.run(read_extract(spark, data_dir, job.source), AS_OF)
    return load


def _load_envelopes(spark: SparkSession, data_dir: str, job_id: str) -> DataFrame:
    envelopes = _run_initial_load(spark, data_dir, CATALOG.job(job_id)).envelopes()
    return envelopes.selectExpr(
        "trace_id",
        "source_id",
        "dataset_id",
        "schema_version",
        "operation_type",
        "source_timestamp",
        "payload.*",
    )


def initial_load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the encounters and return the envelopes written, one per accepted row."""
    return _load_envelopes(spark, data_dir, "job_initial_load_encounter")


def initial_load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coded diagnoses and return the envelopes written, one per accepted row."""
    return _load_envelopes(spark, data_dir, "job_initial_load_diagnosis")


def initial_load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab results, which are validated but never coerced, and return the envelopes written."""
    return _load_envelopes(spark, data_dir, "job_initial_load_labs")


def initial_load_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the death records and return the envelopes written, one per accepted row."""
    return _load_envelopes(spark, data_dir, "job_initial_load_mortality")


def initial_load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every initial load in the catalog and return each one's record counts, latency and lag."""
    summaries = load_all_sources(
        spark, CATALOG, data_dir, create_scratch_folder(spark, "initial-loads"), AS_OF
    )
    schema = """
        source_id string, dataset_id string, records_total_input bigint, records_ingested bigint,
        records_quarantined bigint, records_rejected bigint, error_count bigint,
        ingestion_latency_seconds double, processing_lag_seconds double"""
    return summary_table(spark, summaries, schema)


def reject_policy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the encounters under the reject policy (no coercion) and return the rejected rows with reasons."""
    job = replace(
        CATALOG.job("job_initial_load_encounter"),
        source=ENCOUNTERS.under(Policy.REJECT),
    )
    return _run_initial_load(spark, data_dir, job).rejected()


def _build_lab_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine(
        spark,
        CATALOG.job("job_initial_load_labs"),
        create_scratch_folder(spark, "quarantine"),
    )
    quarantine.export(read_source(spark, data_dir, LABS))
    return quarantine


def quarantine_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invalid lab rows as CSV for the labs to inspect, then read back and return the export."""
    return _build_lab_quarantine(spark, data_dir).read()


def quarantine_reprocess_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the quarantined lab rows, release those that then pass validation, and return each row's outcome."""
    outcomes = _build_lab_quarantine(spark, data_dir).reprocess(AS_OF)
    return outcomes.selectExpr(
        "cleaned.*", "first_errors", "remaining_errors", "outcome"
    )


def payload_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each accepted encounter as one line of typed JSON, for consumers outside Spark."""
    encounters = accepted(spark, data_dir, ENCOUNTERS)
    return encounters.selectExpr(
        "encounter_id",
        f"{format_iso_timestamp('last_updated_at')} AS source_timestamp",
        f"{payload_json(encounters, encounters.columns)} AS payload",
    )


def ingestion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all phases from empty outputs and return read, written and failed counts by phase and source."""
    phase_counts = FullRun(
        spark, CATALOG, data_dir, create_scratch_folder(spark, "full-run")
    ).run()
    return summary_table(spark, map(asdict, phase_counts), PHASE_COUNTS_SCHEMA)
