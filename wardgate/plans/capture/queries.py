"""Incremental runs of the CDC jobs, and reports on their progress and missed changes."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import (
    run_concurrently,
    create_scratch_folder,
    summarize,
    summary_table,
)
from wardgate.functions.sql import literal
from wardgate.jobs.capture import Capture
from wardgate.jobs.capture_scenarios import (
    COMPARISON_SCHEMA,
    STRATEGIES,
    create_capture,
    compare_strategies,
)
from wardgate.jobs.republish import republish_extract
from wardgate.operators import log_health, watermarks
from wardgate.operators.batching import split_by_range
from wardgate.operators.rows import union_all
from wardgate.operators.versions import find_changes_missed_by_watermark
from wardgate.plans.hospital import (
    ARRIVED_BEFORE_MIDYEAR,
    CATALOG,
    ENCOUNTERS,
    NEW_YEAR,
    READINGS,
    accepted,
    read_encounter_extracts,
    image_columns,
    month_starts,
)
from wardgate.sources.change_logs import (
    parse_trigger_log,
    wal_entries,
    parse_wal_all_tables,
)
from wardgate.sources.tables import read_source, read_table

BACKFILL_MONTHS = 25


def _run_capture_job(
    spark: SparkSession, job_id: str, inputs: Iterable[DataFrame]
) -> Capture:
    """Run a CDC job once per input, starting from an empty checkpoint, and return the job."""
    capture = create_capture(
        spark, CATALOG.job(job_id), create_scratch_folder(spark, job_id)
    )
    for table in inputs:
        capture.run(table)
    return capture


def _get_captured_rows(capture: Capture) -> DataFrame:
    return capture.events().selectExpr(
        "offset AS event_offset", "run_no", "operation", "after.*"
    )


def timestamp_cdc_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter events captured by update time: one run on the extract, then two on its refresh."""
    extract, refresh = read_encounter_extracts(spark, data_dir)
    return _get_captured_rows(
        _run_capture_job(
            spark, "job_timestamp_cdc_encounter", [extract, refresh, refresh]
        )
    )


def timestamp_cdc_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vitals events captured by source time: one run at midyear, then two on the full table."""
    readings = read_source(spark, data_dir, READINGS)
    inputs = [readings.where(ARRIVED_BEFORE_MIDYEAR), readings, readings]
    return _get_captured_rows(
        _run_capture_job(spark, "job_timestamp_cdc_vitals", inputs)
    )


def timestamp_cdc_clinical_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CDC run logs for diagnoses, labs and deaths: one run at midyear, then two on the full tables."""

    def run_and_get_logs(job_id: str) -> DataFrame:
        rows = read_source(spark, data_dir, CATALOG.job(job_id).source)
        return _run_capture_job(
            spark,
            job_id,
            [rows.where(f"({ARRIVED_BEFORE_MIDYEAR}) IS NOT FALSE"), rows, rows],
        ).logs()

    job_ids = (
        "job_timestamp_cdc_diagnosis",
        "job_timestamp_cdc_labs",
        "job_timestamp_cdc_mortality",
    )
    return union_all(
        run_concurrently(
            spark, [partial(run_and_get_logs, job_id) for job_id in job_ids]
        )
    ).selectExpr(
        "source_id",
        "run_no",
        "previous_watermark",
        "new_watermark",
        "rows_read AS candidate_rows",
        "events_emitted",
        "quarantined",
    )


def trigger_cdc_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CDC events from the trigger log: one run on its first half, then two on the full log."""
    log = read_table(spark, data_dir, "trigger_log")
    capture = _run_capture_job(
        spark,
        "job_trigger_cdc",
        [split_by_range(log, "trigger_offset", 2)[0], log, log],
    )
    return capture.events().selectExpr(
        "offset AS event_offset",
        "trigger_offset",
        "operation",
        "record_id",
        "trigger_timestamp",
        *image_columns(READINGS, flagged=True),
        "quarantined",
    )


def log_cdc_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vitals CDC events from the write-ahead log: one run on its first half, then two on the full log."""
    log = read_table(spark, data_dir, "wal_entries")
    capture = _run_capture_job(
        spark, "job_log_cdc", [split_by_range(log, "log_position", 2)[0], log, log]
    )
    return capture.events().selectExpr(
        "log_position",
        "txn_id",
        "table_name",
        "operation",
        "record_id",
        *image_columns(READINGS, flagged=True),
        "quarantined",
    )


def log_cdc_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run logs of write-ahead log CDC for encounters: one run at New Year, then two on the full log."""
    log = read_table(spark, data_dir, "wal_entries")
    before_new_year = log.where(
        f"table_name = {literal(ENCOUNTERS.source_id)} AND committed_at < {literal(NEW_YEAR)}"
    )
    cutoff_position = summarize(before_new_year, reached="max(log_position)")["reached"]
    capture = _run_capture_job(
        spark,
        "job_log_cdc_encounter",
        [log.where(f"log_position <= {literal(cutoff_position)}"), log, log],
    )
    return capture.logs().selectExpr(
        "run_no",
        "previous_offset AS previous_position",
        "new_offset AS new_position",
        "rows_read AS entries_read",
        "inserts",
        "updates",
        "deletes",
        "events_emitted",
        "quarantined",
        "last_txn_id",
    )


def cdc_all_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three CDC strategies on the readings, each under steady and burst delivery."""
    jobs = CATALOG.regular_jobs(*STRATEGIES)
    summaries = compare_strategies(
        spark, jobs, data_dir, create_scratch_folder(spark, "capture-comparison")
    )
    return summary_table(spark, summaries, COMPARISON_SCHEMA)


def cdc_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retract and republish events that update a consumer from one encounter extract to the next."""
    events = republish_extract(
        *read_encounter_extracts(spark, data_dir),
        ENCOUNTERS,
        create_scratch_folder(spark, "republish"),
    )
    return events.selectExpr(
        "offset AS event_offset",
        "operation",
        "coalesce(before.encounter_id, after.encounter_id) AS encounter_id",
        *image_columns(ENCOUNTERS),
    )


def timestamp_cdc_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter deletes and updates between the extracts that watermark-based CDC cannot detect."""
    missed_changes = find_changes_missed_by_watermark(
        *read_encounter_extracts(spark, data_dir), ENCOUNTERS
    )
    return missed_changes.withColumnRenamed("record_id", "encounter_id")


def _load_reading_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = accepted(spark, data_dir, READINGS)
    return readings.selectExpr(
        "last_updated_at AS arrived_at", "source_timestamp AS source_time"
    )


def timestamp_cdc_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate monthly CDC runs on the readings and return emitted and missed counts per run."""
    runs = watermarks.simulate_capture_runs(
        _load_reading_arrivals(spark, data_dir), month_starts(BACKFILL_MONTHS)
    )
    return runs.selectExpr("to_date(run_time) AS run_date", "* EXCEPT (run_time)")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and lateness of readings behind the high-water mark, to size a lookback window."""
    return watermarks.compute_daily_lateness(_load_reading_arrivals(spark, data_dir))


def cdc_checkpoint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CDC job's resume point and whether its latest checkpoint is valid."""
    return log_health.get_resume_points(
        read_table(spark, data_dir, "cdc_checkpoints")
    ).drop("source_id")


def _read_change_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "trigger_log": parse_trigger_log(read_table(spark, data_dir, "trigger_log")),
        "wal_entries": parse_wal_all_tables(read_table(spark, data_dir, "wal_entries")),
    }


def cdc_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of each trigger-based or log-based CDC job."""
    return log_health.compute_backlog(
        read_table(spark, data_dir, "cdc_checkpoints"),
        *_read_change_logs(spark, data_dir).values(),
    )


def change_feed_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries in either change log with an unknown operation, or a missing record id or row image."""
    return union_all(
        log_health.find_entry_defects(entries).selectExpr(
            f"{literal(log_name)} AS log_name",
            "log_offset AS entry_offset",
            "defect",
            "stored_operation AS operation",
            "record_id",
        )
        for log_name, entries in _read_change_logs(spark, data_dir).items()
    )


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and redelivered offsets in the trigger log."""
    return log_health.find_offset_anomalies(
        parse_trigger_log(read_table(spark, data_dir, "trigger_log"))
    )


def cdc_image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write-ahead log entries inconsistent with their record's previous entry, which indicates lost changes."""
    log = read_table(spark, data_dir, "wal_entries")

    def find_source_chain_breaks(source: Source) -> DataFrame:
        return log_health.find_chain_breaks(
            wal_entries(log, source), source.contract
        ).selectExpr(
            "log_offset AS log_position",
            f"{literal(source.source_id)} AS table_name",
            "record_id",
            "operation",
            "previous_offset AS previous_position",
            "finding",
            "differing_columns",
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(find_source_chain_breaks, source)
                for source in (ENCOUNTERS, READINGS)
            ],
        )
    )
