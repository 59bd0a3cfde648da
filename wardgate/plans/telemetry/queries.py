"""Health and performance queries for the fleet of ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.execution import create_scratch_folder, summary_table
from wardgate.functions.times import month_start, seconds_between
from wardgate.jobs.telemetry import FLEET_SUMMARY_SCHEMA, consolidate_telemetry
from wardgate.operators import telemetry
from wardgate.operators.quantiles import estimate_delay_quantiles
from wardgate.plans.hospital import NEW_YEAR, READINGS, SOURCES, accepted
from wardgate.sources.tables import resolve_input_path
from wardgate.sources.telemetry import read_telemetry

REAL_TIME_SECONDS = 60


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_telemetry(spark, resolve_input_path(spark, data_dir, "job_telemetry"))


def telemetry_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the telemetry of all runs to one table, and return a single-row fleet summary."""
    summary = consolidate_telemetry(
        _runs(spark, data_dir), create_scratch_folder(spark, "telemetry")
    )
    return summary_table(spark, [summary], FLEET_SUMMARY_SCHEMA)


def telemetry_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard table with each run's reported metrics and measured throughput."""
    return telemetry.build_run_table(_runs(spark, data_dir))


def telemetry_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's volume, failure rate and throughput across all its runs."""
    return telemetry.summarize_by_job(_runs(spark, data_dir))


def telemetry_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and failures per dataset, to help spot days with no activity."""
    return telemetry.compute_daily_trend(_runs(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each source missed its declared frequency, and whether it was stale as of `NEW_YEAR`."""
    max_gap_by_source = {
        source.source_id: source.allowed_gap_seconds(REAL_TIME_SECONDS)
        for source in SOURCES
    }
    return telemetry.compute_freshness(
        _runs(spark, data_dir), max_gap_by_source, NEW_YEAR
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each job's fixed overhead and per-record cost from its runs, for capacity planning."""
    return telemetry.fit_duration_models(_runs(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail event-to-arrival latency of readings, by month and device status."""
    group_exprs = [f"{month_start('event_timestamp')} AS month_start", "device_status"]
    delay_expr = seconds_between("event_timestamp", "last_updated_at")
    quantiles = estimate_delay_quantiles(
        accepted(spark, data_dir, READINGS), group_exprs, delay_expr
    )
    return quantiles.withColumnRenamed("row_count", "reading_count")
