import json
from bisect import bisect_left, bisect_right
from datetime import timedelta
from pathlib import Path

import pytest

from tests.samples import utc_datetime, table
from tests.support import run_duckdb_query, records, sorted_tuples
from wardgate.jobs.telemetry import consolidate_telemetry
from wardgate.operators.telemetry import fit_duration_models
from wardgate.plans.telemetry import queries
from wardgate.sources.telemetry import read_telemetry


def test_missing_folder_returns_empty_summary(spark, tmp_path, out):
    summary = consolidate_telemetry(
        read_telemetry(spark, str(tmp_path / "absent")), out
    )
    assert (
        summary["job_count"],
        summary["avg_throughput_rps"],
        summary["max_latency_job"],
    ) == (0, 0, None)


def test_consolidates_documents_with_source_file_names(spark, tmp_path, out):
    folder = tmp_path / "runs"
    folder.mkdir()
    runs = {
        "1.json": {
            "job_id": "z",
            "records_failed": 4,
            "ingestion_latency_seconds": float("nan"),
            "throughput_rps": 9,
        },
        "2.json": {
            "job_id": "a",
            "records_failed": 4,
            "ingestion_latency_seconds": -1.0,
        },
    }
    for name, run in runs.items():
        (folder / name).write_text(json.dumps(run, indent=2))
    # Simulate a truncated JSON document.
    (folder / "3.json").write_text('{"job_')
    summary = consolidate_telemetry(read_telemetry(spark, str(folder)), out)
    assert (summary["job_count"], summary["avg_throughput_rps"]) == (2, 4.5)
    assert (summary["max_failure_job"], summary["max_latency_job"]) == ("z", "a")
    assert "generated_at" in json.loads(
        Path(f"{out}/summaries/fleet_telemetry.json").read_text()
    )
    for file_format in ("csv", "json"):
        detail_df = spark.read.load(
            f"{out}/tables/fleet_telemetry.{file_format}", file_format, header=True
        )
        assert [
            Path(file).name
            for (file,) in sorted_tuples(detail_df.select("telemetry_file"))
        ] == list(runs)


def test_counts_incomplete_documents_and_reports_unreadable_files(spark, tmp_path, out):
    # Synthetic documents covering valid, incomplete, truncated and empty input.
    documents = {
        "sound.json": '{"job_id": "a", "records_ingested": 5}',
        "no job.json": '{"records_ingested": 7, "throughput_rps": "fast"}',
        "torn.json": '{"job_id": "b", "records_ingested": 100, "recor',
        "empty.json": "",
    }
    (tmp_path / "runs").mkdir()
    for name, content in documents.items():
        (tmp_path / "runs" / name).write_text(content)
    summary = consolidate_telemetry(read_telemetry(spark, str(tmp_path / "runs")), out)
    assert [
        summary[name]
        for name in ("job_count", "total_records_ingested", "unreadable_documents")
    ] == [2, 12, 2]
    unreadable_files = sorted_tuples(
        spark.read.csv(f"{out}/set_aside/fleet_telemetry", header=True)
    )
    assert [Path(file).name for (file,) in unreadable_files] == [
        "empty.json",
        "torn.json",
    ]


def test_duration_model_has_no_outliers_for_exact_fit_and_skips_constant_load(spark):
    start = utc_datetime("2025-03-01")
    runs = [
        ("linear", 1000 * size, 0, start, start + timedelta(seconds=2 + size))
        for size in range(12)
    ]
    runs += [
        ("constant", 5, 0, start, start + timedelta(seconds=1 + size))
        for size in range(12)
    ]
    schema = "job_id string, records_ingested bigint, records_failed bigint, started_at timestamp, ended_at timestamp"
    (model,) = sorted_tuples(fit_duration_models(table(spark, runs, schema)))
    assert model == pytest.approx(("linear", 12, 2, 0.001, 0, 0))


def test_approx_latency_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_data
):
    sql = """
        SELECT date_trunc('month', event_timestamp)::DATE, device_status,
            list_sort(list(date_diff('microsecond', event_timestamp, last_updated_at) / 1e6))
        FROM accepted_readings GROUP BY 1, 2"""
    groups = {
        (month, status): latencies
        for month, status, latencies in sorted_tuples(run_duckdb_query(large_data, sql))
    }
    for row in records(queries.approx_latency_quantiles(spark, large_data)):
        latencies = groups.pop((row["month_start"], row["device_status"]))
        assert (row["reading_count"], row["max_seconds"]) == (
            len(latencies),
            latencies[-1],
        )
        for percentile in (50, 95, 99):
            left, right = (
                search(latencies, row[f"p{percentile}_seconds"])
                for search in (bisect_left, bisect_right)
            )
            tolerance = 0.001 * len(latencies) + 1
            assert (
                left < right
                and left + 1 - tolerance
                <= percentile / 100 * len(latencies)
                <= right + tolerance
            )
    assert not groups
