"""End-to-end CLI tests for the full run and the other commands."""

import json
from pathlib import Path

import pytest

from tests.support import failing
from wardgate.cli import main
from wardgate.full_run import FullRun
from wardgate.jobs.capture_scenarios import create_capture
from wardgate.jobs.log_capture import WalCapture
from wardgate.plans.hospital import CATALOG
from wardgate.streaming.ingest import StreamIngestion


@pytest.fixture
def wardgate(spark, small_data, out, capsys):
    def run_cli(*arguments):
        assert main([*arguments, "--data", small_data, "--output", out]) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_interrupted_run_resumes_without_duplicates(spark, small_data, out, wardgate):
    with failing(WalCapture, "_capture"):
        FullRun(spark, CATALOG, small_data, out).run()
    assert not Path(f"{out}/summaries/fleet_telemetry.json").exists()
    summaries = wardgate("run")
    assert wardgate("run") == summaries
    by_phase = {summary["phase"]: summary for summary in summaries}
    for job_id in ("job_timestamp_cdc_vitals", "job_trigger_cdc", "job_log_cdc"):
        capture = create_capture(spark, CATALOG.job(job_id), out)
        assert capture.events().count() == by_phase[capture.job.kind]["records_written"]
        assert (
            capture.quarantined().count()
            == by_phase[capture.job.kind]["records_failed"]
        )
    stream = StreamIngestion(spark, CATALOG.job("job_stream_vitals"), out)
    assert stream.envelopes.read().count() == by_phase["stream"]["records_written"]
    assert by_phase["telemetry"]["records_read"] == sum(
        summary["records_read"] for summary in summaries[5:-1]
    )
    assert {
        summary["records_written"]
        for summary in wardgate("run", "--run-id", "next", "--phase", "capture")
    } == {0}


@pytest.mark.parametrize(
    "arguments",
    [
        "run",
        "compact-archive {absent}",
        "take-in-files lab_results {absent}",
        "upsert-files lab_results {absent} 0",
    ],
)
def test_missing_input_fails_with_clear_error(spark, tmp_path, out, capsys, arguments):
    command = arguments.format(absent=tmp_path / "absent").split()
    assert main([*command, "--data", str(tmp_path), "--output", out]) == 1
    assert "is absent" in capsys.readouterr().err
    assert not Path(out).exists()


def test_load_can_be_reprocessed_archived_and_rebuilt(out, wardgate):
    summary = wardgate("load", "job_initial_load_labs", "--ingested-at", "2025-01-01")
    outcomes = wardgate("reprocess", "job_initial_load_labs")
    assert outcomes["released"] + outcomes["held"] == summary["records_quarantined"]
    envelope_count = summary["records_ingested"] + outcomes["released"]
    archive_dir = f"{out}/accepted"
    assert wardgate("compact-archive", archive_dir)["after"] == envelope_count
    assert wardgate("compact-archive", archive_dir)["before"] == envelope_count
    assert (
        wardgate("purge-archive", archive_dir, "--as-of", "2026-02-01")["purged"]
        == summary["records_ingested"]
    )
    assert (
        0
        < wardgate("rebuild-table", archive_dir, "lab_results")["rows"]
        <= envelope_count
    )
    assert (
        wardgate("telemetry")["total_records_ingested"] == summary["records_ingested"]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "propose-contracts",
        "export mortality_registry",
        "stream job_stream_vitals --scenario burst",
        "monitor simulated_vitals_stream with_stays",
        "upsert-files lab_results {data}/lab_csv_files.parquet 0",
        "load-files job_load_lab_files {data}/lab_csv_files.parquet",
        "capture job_log_cdc --reset --event-format json",
        "replicate job_trigger_cdc --snapshot",
        "republish encounter_master encounter_refresh",
        "query lab_unit_check --format csv",
    ],
)
def test_command_writes_its_outputs(small_data, out, wardgate, arguments):
    assert wardgate(*arguments.format(data=small_data).split())
    assert any(file.is_file() for file in Path(out).rglob("*"))
