"""Telemetry consolidation across all job runs."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from wardgate import storage
from wardgate.execution import cached, run_concurrently
from wardgate.operators.telemetry import summarize_fleet
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, JSON_LINES
from wardgate.sources.telemetry import unreadable_documents

FLEET_SUMMARY_SCHEMA = """
    job_count bigint, total_records_ingested bigint, total_records_failed bigint,
    avg_ingestion_latency_seconds double, avg_processing_lag_seconds double, avg_throughput_rps double,
    max_latency_job string, max_latency_seconds double, max_failure_job string, max_failure_records bigint"""


def consolidate_telemetry(runs_df: DataFrame, output_root: str) -> dict[str, Any]:
    """Write all runs as one table in both CSV and JSON, then write and return a summary across all jobs.

    Unreadable documents are counted and their names are written to the dead-letter output.
    """
    spark = runs_df.sparkSession
    folders = JobFolders(output_root, "fleet_telemetry")
    unreadable_df = unreadable_documents(runs_df)
    with cached(runs_df):
        summary = {
            "generated_at": datetime.now(UTC),
            **summarize_fleet(runs_df).first().asDict(),
        }
        actions = [
            lambda: CSV.write(runs_df, f"{folders.table}.csv", "overwrite"),
            lambda: JSON_LINES.write(runs_df, f"{folders.table}.json", "overwrite"),
            lambda: CSV.write(unreadable_df, folders.set_aside, "overwrite"),
            unreadable_df.count,
        ]
        summary["unreadable_documents"] = run_concurrently(spark, actions)[-1]
    storage.write_document(spark, folders.summary, summary)
    return summary
