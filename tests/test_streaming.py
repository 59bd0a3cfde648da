from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.samples import utc_datetime, raw, make_vitals_record
from tests.support import run_duckdb_query, sorted_tuples
from wardgate.errors import ConfigurationError
from wardgate.execution import get_shared_folder
from wardgate.jobs.capture_scenarios import create_capture
from wardgate.jobs.every_mode import ingest_all_modes
from wardgate.plans.hospital import CATALOG, READINGS
from wardgate.plans.streams import queries
from wardgate.sources.folders import JobFolders, telemetry_folder
from wardgate.sources.formats import CSV
from wardgate.sources.telemetry import read_telemetry
from wardgate.streaming.deduplication import FirstArrivals
from wardgate.streaming.feeds import FeedReplay, source_feed
from wardgate.streaming.ingest import StreamIngestion, run_scenarios
from wardgate.streaming.monitoring import HourlyQuality, MonitoringSessions

JOB = CATALOG.job("job_stream_vitals")


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends a file of readings to the source table and returns the table's feed."""

    def append_readings(*rows):
        raw(spark, READINGS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{READINGS.source_id}.parquet", "append"
        )
        return source_feed(spark, str(tmp_path), READINGS)

    return append_readings


def drain_with_crash(job, feed):
    """Simulate a crash after a micro-batch's outputs are written, then restart so that the batch is replayed."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_and_crash
    with pytest.raises(Exception, match="made-up crash"):
        job.drain(feed)
    job.process = original_process
    job.drain(feed)


def test_ingestion_handles_crash_and_restart_without_new_data(spark, out, send):
    job = StreamIngestion(
        spark, JOB, out, ingested_at=utc_datetime("2025-03-01T10:01:00")
    )
    drain_with_crash(
        job,
        send(
            make_vitals_record("a"),
            make_vitals_record("a"),
            make_vitals_record("bad", spo2="?"),
        ),
    )
    feed = send(make_vitals_record("late", source_timestamp="2025-03-01T09:59:30Z"))
    summary = job.run(feed)
    idle_summary = job.run(feed)
    assert sorted_tuples(job.envelopes.read().select("payload.event_id")) == [
        ("a",),
        ("a",),
        ("late",),
    ]
    assert sorted_tuples(job.quarantine.read().select("event_id", "errors")) == [
        ("bad", "spo2:null_required")
    ]
    assert sorted_tuples(
        job.progress().select("batch_id", "records_ingested", "records_failed")
    ) == [(0, 2, 1), (1, 1, 0)]
    metrics = (
        "records_total_input",
        "ingestion_latency_seconds",
        "processing_lag_seconds",
    )
    assert [[run[name] for name in metrics] for run in (summary, idle_summary)] == [
        [4, 70, 60],
        [0, 0, 0],
    ]
    assert sorted_tuples(
        read_telemetry(spark, telemetry_folder(out)).select("records_ingested")
    ) == [(0,), (3,)]


def test_steady_and_burst_are_separate_jobs(spark, out, send):
    send(make_vitals_record("a"))
    feed = replace(send(make_vitals_record("b")), batch_bytes=1)
    runs = [
        (job.envelopes.batch_ids(), run["records_ingested"])
        for job, run in run_scenarios(spark, JOB, feed, out)
    ]
    assert runs == [([0, 1], 2), ([0], 2)]
    assert sorted_tuples(
        read_telemetry(spark, telemetry_folder(out)).select(
            "job_id", "records_ingested"
        )
    ) == [
        ("job_stream_vitals_burst", 2),
        ("job_stream_vitals_steady", 2),
    ]


def test_unknown_scenarios_are_rejected(spark, out):
    with pytest.raises(ConfigurationError, match="steady, burst"):
        StreamIngestion(spark, JOB, out, "trickle")
    assert not Path(out).exists()


def test_streaming_and_cdc_treat_csv_records_with_extra_fields_as_malformed(
    spark, tmp_path, out
):
    folder = tmp_path / f"{READINGS.source_id}.csv"
    CSV.write(
        raw(
            spark,
            READINGS,
            [make_vitals_record("a"), make_vitals_record("b", dbp="NULL")],
        ),
        str(folder),
    )
    # Inject a malformed record with one more field than the header.
    lines = [
        ["bed", *make_vitals_record()],
        ["7", *make_vitals_record("c").values()],
        ["7", "8", *make_vitals_record("d").values()],
    ]
    (folder / "more.csv").write_text("\n".join(map(",".join, lines)))
    summary = StreamIngestion(spark, JOB, out, "burst").run(
        source_feed(spark, str(tmp_path), READINGS)
    )
    assert [
        summary[name]
        for name in ("records_ingested", "records_quarantined", "malformed_records")
    ] == [2, 1, 1]
    assert summary["undeclared_columns"] == ["bed"]
    run_log = create_capture(
        spark, CATALOG.job("job_timestamp_cdc_vitals"), out
    ).run_on(str(tmp_path))
    assert (run_log.events_emitted, run_log.quarantined, run_log.malformed_records) == (
        2,
        1,
        1,
    )


def test_replay_produces_bounded_micro_batches_without_copying_table(spark, out, send):
    for start in (0, 100, 200):
        feed = send(*(make_vitals_record(str(i)) for i in range(start, start + 100)))
    shared_folder = Path(get_shared_folder(spark))
    existing_paths = set(shared_folder.iterdir())
    job = StreamIngestion(spark, JOB, out)
    FeedReplay(
        replace(feed, batch_bytes=sum(size for _, size in feed.files()) // 4 + 1)
    ).run_with_restart(job.drain)
    assert [
        45 < count < 105
        for (count,) in sorted_tuples(job.progress().select("records_ingested"))
    ] == [True] * 4
    assert sorted_tuples(job.envelopes.read().selectExpr("int(payload.event_id)")) == [
        (i,) for i in range(300)
    ]
    assert not any(
        file
        for folder in set(shared_folder.iterdir()) - existing_paths
        for file in folder.rglob("*.parquet")
    )


def test_all_ingestion_modes_agree_when_required_column_is_missing(spark, out):
    df = raw(
        spark,
        READINGS,
        [make_vitals_record(str(i)) for i in range(20)] + [make_vitals_record(dbp="?")],
    ).drop("spo2")
    results = ingest_all_modes(df, READINGS, out)
    assert [list(result.values())[1:] for result in results] == [
        ["completed", 20, 1, 1]
    ] * 3


@pytest.mark.parametrize(
    "time",
    ["9999-12-31T23:59:59-05:00", "0001-01-01T00:00:00Z", "0001-01-01T00:00:00+05:00"],
)
def test_all_ingestion_modes_handle_extreme_timestamps(spark, out, time):
    df = raw(spark, READINGS, [make_vitals_record(source_timestamp=time)])
    assert [
        result["records_ingested"] for result in ingest_all_modes(df, READINGS, out)
    ] == [1, 1, 1]
    capture = create_capture(
        spark,
        CATALOG.job("job_timestamp_cdc_vitals"),
        out,
        f"{READINGS.source_id}_timestamp_cdc",
    )
    assert capture.run(df).rows_read == 0
    assert capture.logs().where(f"new_watermark = TIMESTAMP '{time}'").count() == 2


def test_single_day_batch_reads_only_index_files_for_that_day(spark, out, send):
    job = FirstArrivals(spark, READINGS, JobFolders(out, "once"), compact_after=2)
    for i in range(4):
        feed = send(
            make_vitals_record(str(i)),
            make_vitals_record("elsewhere", source_timestamp=f"2024-01-0{i + 1}"),
        )
    job.drain(replace(feed, batch_bytes=1))
    epoch_day = (utc_datetime("2025-03-01") - utc_datetime("1970-01-01")).days
    (required_file,) = [
        Path(urlparse(file).path) for file in job.index.read([epoch_day]).inputFiles()
    ]
    # Corrupt all other index files so that reading any of them would fail.
    for file in set(Path(job.folders.table).rglob("*.parquet")) - {required_file}:
        file.write_text("unreadable")
    job.drain(
        send(
            make_vitals_record("0"), make_vitals_record("3"), make_vitals_record("new")
        )
    )
    assert sorted_tuples(job.delivered.read([4]).select("event_id")) == [("new",)]
    with pytest.raises(ConfigurationError, match="another length"):
        FirstArrivals(spark, READINGS, job.folders, period_days=7)


def test_deduplication_state_persists_across_crash(spark, out, send):
    job = FirstArrivals(spark, READINGS, JobFolders(out, "once"))
    drain_with_crash(
        job,
        send(
            make_vitals_record("a"),
            make_vitals_record("a"),
            make_vitals_record("b", spo2="?"),
        ),
    )
    duplicate = make_vitals_record(
        " a", source_timestamp="2025-03-01T15:30:00+05:30", heart_rate="99"
    )
    job.drain(
        send(
            duplicate,
            make_vitals_record("b"),
            make_vitals_record("a", source_timestamp="2019-01-01"),
        )
    )
    delivered_df = job.delivered.read().selectExpr(
        "event_id", "year(source_timestamp)", "heart_rate"
    )
    assert sorted_tuples(delivered_df) == [
        ("a", 2019, 72.0),
        ("a", 2025, 72.0),
        ("b", 2025, 72.0),
    ]


def test_hourly_metrics_count_late_rows_and_replayed_batches_once(spark, out, send):
    job = HourlyQuality(spark, READINGS, JobFolders(out, "hours"))
    drain_with_crash(
        job,
        send(
            make_vitals_record(),
            make_vitals_record(source_timestamp="2026-01-01"),
            make_vitals_record(source_timestamp="?"),
        ),
    )
    job.drain(
        send(make_vitals_record(signal_quality="poor"), make_vitals_record(sbp=None))
    )
    assert sorted_tuples(
        job.hours().select(
            "window_start", "row_count", "accepted_rows", "poor_signal_rows"
        )
    ) == [
        (None, 1, 0, 0),
        (utc_datetime("2025-03-01T10:00:00"), 3, 2, 1),
        (utc_datetime("2026-01-01"), 1, 1, 0),
    ]


def test_late_reading_merges_stored_sessions(spark, out, send):
    job = MonitoringSessions(spark, READINGS, JobFolders(out, "sessions"))
    drain_with_crash(
        job,
        send(
            make_vitals_record(),
            make_vitals_record(event_timestamp="2025-03-01T11:00:00Z"),
        ),
    )
    assert job.table.read().count() == 2
    job.drain(
        send(
            make_vitals_record(
                event_timestamp="2025-03-01T10:30:00Z", device_status="DROPPED"
            )
        )
    )
    assert sorted_tuples(job.table.read()) == [
        (
            "ENC1",
            utc_datetime("2025-03-01T10:00:00"),
            utc_datetime("2025-03-01T11:00:00"),
            3,
            1,
        )
    ]


def test_each_trace_id_is_delivered_exactly_once(spark, small_data):
    query = """
        SELECT sha256('simulated_vitals_stream|' || event_id || '|' || @iso(source_timestamp)), *
        FROM accepted_readings"""
    sent = sorted_tuples(run_duckdb_query(small_data, query))
    delivered = sorted_tuples(queries.stream_dedup_envelopes(spark, small_data))
    assert [row[0] for row in delivered] == sorted({row[0] for row in sent})
    assert set(delivered) <= set(sent)
