import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    utc_datetime,
    lab,
    raw,
    make_vitals_record,
    stay,
    trigger_log,
    wal,
)
from tests.support import failing, sorted_tuples
from wardgate.errors import ConfigurationError, MissingColumnError
from wardgate.execution import get_shared_folder
from wardgate.jobs import capture as capture_protocol
from wardgate.jobs import log_capture
from wardgate.jobs.capture_scenarios import (
    STRATEGIES,
    create_capture,
    compare_strategies,
)
from wardgate.operators.change_events import rows_to_changes
from wardgate.plans.hospital import CATALOG, ENCOUNTERS, LABS, READINGS
from wardgate.sources.change_logs import parse_trigger_log, wal_entries
from wardgate.sources.checkpoints import Checkpoint
from wardgate.sources.formats import JSON_LINES
from wardgate.sources.tables import read_table


def stays(spark, **update_days):
    return raw(
        spark,
        ENCOUNTERS,
        [
            stay(key, last_updated_at=f"2025-03-{day:02}")
            for key, day in update_days.items()
        ],
    )


def emitted_events(capture):
    return sorted_tuples(capture.events().select("offset", "after.encounter_id"))


@pytest.fixture
def by_time(spark, out):
    return create_capture(spark, CATALOG.job("job_timestamp_cdc_encounter"), out)


def test_captures_only_rows_strictly_after_watermark(spark, by_time):
    by_time.run(stays(spark, a=10))
    second_batch = [
        stay("tied", last_updated_at="2025-03-10T05:30:00+05:30"),
        stay("west", last_updated_at="2025-03-09T06:00:01-18:00"),
        stay("padded", last_updated_at="\t2025-03-11"),
        stay("no-break", last_updated_at="\xa02025-03-12"),
        stay("timeless", last_updated_at="pending"),
    ]
    log = by_time.run(raw(spark, ENCOUNTERS, second_batch))
    assert emitted_events(by_time) == [
        (0, "a"),
        (1, "west"),
        (2, "padded"),
        (3, "no-break"),
    ]
    assert (
        utc_datetime(log.previous_watermark),
        utc_datetime(log.new_watermark),
        log.rows_read,
    ) == (utc_datetime("2025-03-10"), utc_datetime("2025-03-12"), 3)


def test_watermark_and_offset_filters_are_pushed_down(
    spark, small_data, by_time, capsys
):
    by_time._candidates(
        by_time.read_input(small_data).rows, "2025-03-10T00:00:00+00:00"
    ).explain("formatted")
    assert "GreaterThanOrEqual(last_updated_at,2025-03-09)" in capsys.readouterr().out
    wal_entries(read_table(spark, small_data, "wal_entries"), READINGS).where(
        "log_offset > 7"
    ).explain("formatted")
    assert "GreaterThan(log_position,7)" in capsys.readouterr().out


def test_quarantined_rows_do_not_advance_watermark(spark, by_time):
    source_df = raw(
        spark,
        ENCOUNTERS,
        [stay("good"), stay("bad", age="?", last_updated_at="2025-09-01")],
    )
    first_run = by_time.run(source_df)
    second_run = by_time.run(source_df)
    assert (
        second_run.new_watermark
        == first_run.new_watermark
        == "2025-03-01T09:00:00+00:00"
    )
    assert (
        second_run.rows_read,
        second_run.events_emitted,
        second_run.quarantined,
    ) == (1, 0, 1)
    assert by_time.quarantined().count() == 2


def test_unparseable_timestamp_quarantines_row_even_without_coercion(spark, out):
    capture = create_capture(spark, CATALOG.job("job_timestamp_cdc_labs"), out)
    capture.run(raw(spark, LABS, [lab("a"), lab("b", last_updated_at="pending")]))
    assert sorted_tuples(capture.quarantined().select("lab_result_id", "errors")) == [
        ("b", "last_updated_at:null_required")
    ]


def test_missing_watermark_column_raises(spark, by_time):
    with pytest.raises(MissingColumnError, match="last_updated_at"):
        by_time.run(stays(spark, a=1).drop("last_updated_at"))
    assert not Path(by_time.folders.root).exists()


def test_failure_before_checkpoint_does_not_lose_or_duplicate_events(spark, by_time):
    by_time.run(stays(spark, a=1))
    with failing(Checkpoint, "save"):
        by_time.run(stays(spark, a=1, b=2))
    assert emitted_events(by_time) == [(0, "a")]
    by_time.run(stays(spark, a=1, b=2, c=3))
    assert emitted_events(by_time) == [(0, "a"), (1, "b"), (2, "c")]
    assert sorted_tuples(by_time.logs().select("run_no", "events_emitted")) == [
        (1, 1),
        (2, 2),
    ]


def single_reading_input(spark, job_id, reading_no):
    """Build an input containing only the given reading, in the format of the job's CDC strategy."""
    row = make_vitals_record(
        str(reading_no), source_timestamp=f"2025-03-0{reading_no + 1}"
    )
    if job_id == "job_trigger_cdc":
        return trigger_log(spark, [(reading_no, "INSERT", str(reading_no), None, row)])
    if job_id == "job_log_cdc":
        return wal(spark, READINGS, [(reading_no, "INSERT", str(reading_no), row)])
    return raw(spark, READINGS, [row])


@pytest.mark.parametrize(
    "job_id", ["job_timestamp_cdc_vitals", "job_trigger_cdc", "job_log_cdc"]
)
def test_corrupt_checkpoint_resets_position_without_losing_events(spark, out, job_id):
    capture = create_capture(spark, CATALOG.job(job_id), out)
    capture.run(single_reading_input(spark, job_id, 0))
    capture.run(single_reading_input(spark, job_id, 1))
    # Simulate a partially written checkpoint.
    Path(f"{capture.folders.checkpoint}.json").write_text('{"run_no": 2, "bat')
    assert capture.checkpoint() == Checkpoint(run_no=2, batch_no=2, next_event_offset=2)
    capture.run(single_reading_input(spark, job_id, 2))
    events = capture.events().select("offset", "run_no", "after.event_id")
    assert sorted_tuples(events) == [(0, 1, "0"), (1, 2, "1"), (2, 3, "2")]


def test_failed_first_run_leaves_no_published_or_stale_output(spark, by_time):
    with failing(capture_protocol, "write_telemetry"):
        by_time.run(raw(spark, ENCOUNTERS, [stay("a"), stay("bad", age="?")]))
    assert emitted_events(by_time) == []
    by_time.run(stays(spark, a=1))
    assert emitted_events(by_time) == [(0, "a")]
    assert by_time.quarantined().isEmpty()


def test_run_cleans_up_temporary_tables(spark, by_time):
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    by_time.run(stays(spark, a=1, b=2))
    assert set(shared_folder.iterdir()) == paths_before


def test_trigger_event_offsets_are_contiguous_across_blocks_gaps_and_duplicates(
    spark, out, monkeypatch, many_partitions
):
    monkeypatch.setattr(log_capture, "_BLOCK_OFFSETS", 8)
    offsets = [offset for offset in range(60) if offset % 7] + [10**15]
    entries = [
        (offset, "TRUNCATE" if offset in (8, 9, 47) else "DELETE", "a", None, None)
        for offset in offsets
    ]
    capture = create_capture(spark, CATALOG.job("job_trigger_cdc"), out)
    assert capture.run(
        trigger_log(spark, entries + entries[::5] + entries[20:21] * 50)
    ).rows_read == len(entries)
    valid_offsets = [
        offset for offset, operation, *_ in entries if operation == "DELETE"
    ]
    assert sorted_tuples(capture.events().select("offset", "trigger_offset")) == list(
        enumerate(valid_offsets)
    )


def test_trigger_images_are_shuffled_once(spark, small_data, out):
    capture = create_capture(spark, CATALOG.job("job_trigger_cdc"), out)
    numbered_df = capture._numbered(
        parse_trigger_log(capture.read_input(small_data).rows), 0
    )
    assert (
        numbered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_column_missing_from_all_images_is_reported_once_without_quarantining(
    spark, out
):
    entries = [
        (0, "INSERT", "a", None, make_vitals_record("a")),
        (1, "INSERT", "b", None, make_vitals_record("b", dbp=None)),
    ]
    log_df = trigger_log(spark, entries).withColumn(
        "after_row", F.col("after_row").dropFields("spo2")
    )
    capture = create_capture(spark, CATALOG.job("job_trigger_cdc"), out)
    assert [
        capture.run(log_df.where(f"trigger_offset <= {max_offset}")).quarantined
        for max_offset in (0, 1)
    ] == [0, 1]
    assert sorted_tuples(capture.quarantined().select("event_id", "errors")) == [
        ("b", "dbp:null_required")
    ]
    assert sorted_tuples(
        capture.error_report.read().select("column_name", "error_type")
    ) == [("spo2", "missing_column")]


def test_run_after_reset_reemits_all_rows(spark, by_time):
    by_time.run(stays(spark, a=1))
    by_time.reset()
    by_time.run(stays(spark, a=1))
    assert emitted_events(by_time) == [(0, "a"), (1, "a")]


def test_duplicate_delivery_returns_same_run_log(spark, by_time):
    assert by_time.run(stays(spark, a=1), "monday") == by_time.run(
        stays(spark, a=1), "monday"
    )
    assert by_time.checkpoint().run_no == 1


def test_trigger_capture_continues_offsets_across_runs_and_retains_invalid_images(
    spark, out
):
    entries = [
        (0, "insert", "a", None, make_vitals_record("a")),
        (0, "insert", "a", None, make_vitals_record("a")),
        (2, "DELETE ", "a", make_vitals_record("a"), None),
        (5, "UPDATE", "a", make_vitals_record("a"), make_vitals_record("a", spo2="NA")),
        (6, "DELETE", None, None, None),
        (7, None, "b", None, None),
    ]
    capture = create_capture(
        spark, CATALOG.job("job_trigger_cdc"), out, event_format=JSON_LINES
    )
    logs = [
        capture.run(trigger_log(spark, entries[:entry_count]))
        for entry_count in (3, 6, 6)
    ]
    assert sorted_tuples(
        capture.events().select(
            "offset", "trigger_offset", "operation", "after.spo2", "quarantined"
        )
    ) == [
        (0, 0, "INSERT", "97", False),
        (1, 5, "UPDATE", "NA", True),
        (2, 6, "DELETE", None, False),
    ]
    assert [(log.rows_read, log.new_offset) for log in logs] == [(2, 2), (3, 7), (0, 7)]
    assert sorted_tuples(capture.quarantined().select("log_offset", "errors")) == [
        (5, "spo2:null_required")
    ]
    assert sorted_tuples(
        capture.invalid_entries().select("log_offset", "stored_operation")
    ) == [(2, "DELETE "), (7, None)]
    assert json.loads(Path(capture.folders.summary).read_text())["run_no"] == 3


def test_wal_events_include_log_position_and_source_metadata(spark, out):
    entries = [
        (5000, "INSERT", "a", make_vitals_record("a")),
        (9000, "UPDATE", "a", '{"event_id": "a", "spo'),
    ]
    log_df = wal(spark, READINGS, entries).union(
        wal(spark, ENCOUNTERS, [(9999, "INSERT", "e", stay())])
    )
    capture = create_capture(spark, CATALOG.job("job_log_cdc"), out)
    assert capture.run(log_df).last_txn_id == "txn9000"
    events = capture.events()
    assert sorted_tuples(events.select("offset", "after.event_id", "quarantined")) == [
        (5000, "a", False),
        (9000, None, False),
    ]
    assert (
        events.where(
            "captured_at IS NOT NULL AND dataset_id = 'vitals_stream_dataset'"
        ).count()
        == 2
    )
    assert events.select("cdc_event_id").distinct().count() == 2


def test_rejects_unknown_operations(spark):
    with pytest.raises(ConfigurationError, match="TRUNCATE"):
        rows_to_changes(spark.range(1), "TRUNCATE")


def test_rerunning_strategy_comparison_emits_no_events(spark, small_data, out):
    first_run, second_run = (
        compare_strategies(spark, CATALOG.regular_jobs(*STRATEGIES), small_data, out, 2)
        for _ in range(2)
    )
    assert all(summary["events_emitted"] > 0 for summary in first_run)
    assert all(summary["events_emitted"] == 0 for summary in second_run)
