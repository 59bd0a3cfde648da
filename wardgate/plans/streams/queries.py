"""Streaming job queries, each run on a replay of a full stored table."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Scenario
from wardgate.execution import create_scratch_folder, summary_table
from wardgate.operators.clinical import STAY_COLUMNS
from wardgate.plans.hospital import (
    ARRIVED_BEFORE_MIDYEAR,
    AS_OF,
    CATALOG,
    ENCOUNTERS,
    LABS,
    READINGS,
    current,
    create_scratch_outputs,
)
from wardgate.sources.tables import resolve_input_path
from wardgate.streaming.deduplication import FirstArrivals
from wardgate.streaming.feeds import (
    FeedReplay,
    delivery_feed,
    parquet_feed,
    source_feed,
)
from wardgate.streaming.file_intake import FileIntake
from wardgate.streaming.ingest import StreamIngestion, run_scenarios
from wardgate.streaming.monitoring import (
    HourlyQuality,
    MonitoringSessions,
    StayEnrichment,
)
from wardgate.streaming.replication import StreamReplication

READINGS_JOB = CATALOG.job("job_stream_vitals")

# Each replay slice may span every year in the table, so daily partitions would be too fine-grained.
REPLAY_INDEX_DAYS = 32


def _create_readings_replay(spark: SparkSession, data_dir: str) -> FeedReplay:
    return FeedReplay(source_feed(spark, data_dir, READINGS))


def _create_ingestion(spark: SparkSession, scenario: Scenario) -> StreamIngestion:
    return StreamIngestion(
        spark, READINGS_JOB, create_scratch_folder(spark, "stream"), scenario, AS_OF
    )


def stream_vitals_steady(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings as a steady stream with a mid-stream restart, and return the envelopes."""
    ingestion = _create_ingestion(spark, Scenario.STEADY)
    _create_readings_replay(spark, data_dir).run_with_restart(ingestion.run)
    return ingestion.envelopes.read().selectExpr(
        "trace_id",
        "source_id",
        "dataset_id",
        "schema_version",
        "operation_type",
        "payload.*",
    )


def stream_vitals_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readings in one burst, and return record counts, ingestion latency and processing lag."""
    summary = _create_ingestion(spark, Scenario.BURST).run(
        source_feed(spark, data_dir, READINGS)
    )
    schema = """
        scenario string, records_total_input bigint, records_ingested bigint, records_quarantined bigint,
        records_failed bigint, ingestion_latency_seconds double, processing_lag_seconds double"""
    return summary_table(spark, [summary], schema)


def stream_all_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize four runs of two separate jobs: steady at midyear, then burst, steady and burst on all readings."""
    replay = _create_readings_replay(spark, data_dir)
    output_root = create_scratch_folder(spark, "scenarios")
    remaining_filter = f"({ARRIVED_BEFORE_MIDYEAR}) IS NOT TRUE"
    runs = []
    for condition, scenarios in (
        (ARRIVED_BEFORE_MIDYEAR, [Scenario.STEADY]),
        (remaining_filter, [Scenario.BURST, *Scenario]),
    ):
        replay.land(condition=condition)
        for job, summary in run_scenarios(
            spark, READINGS_JOB, replay, output_root, scenarios, AS_OF
        ):
            outputs = {
                "stored_envelopes": job.envelopes,
                "stored_quarantined": job.quarantine,
            }
            runs.append(
                summary
                | {name: output.read().count() for name, output in outputs.items()}
            )
    schema = """
        run_no int, scenario string, job_id string, records_total_input bigint, records_ingested bigint,
        records_failed bigint, stored_envelopes bigint, stored_quarantined bigint"""
    return summary_table(
        spark, ({"run_no": run_no, **run} for run_no, run in enumerate(runs, 1)), schema
    )


def stream_dedup_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed readings, deduplicated by trace id across redeliveries and a restart."""
    job = FirstArrivals(
        spark,
        READINGS,
        create_scratch_outputs(spark, "first_arrivals"),
        REPLAY_INDEX_DAYS,
    )
    _create_readings_replay(spark, data_dir).run_with_restart(job.drain)
    return job.delivered.read().drop("batch_id")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the stored hourly data quality metrics."""
    job = HourlyQuality(
        spark, READINGS, create_scratch_outputs(spark, "hourly_quality")
    )
    _create_readings_replay(spark, data_dir).run_with_restart(job.drain)
    job.table.snapshot()
    return job.hours()


def stream_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the continuous monitoring sessions for each stay."""
    job = MonitoringSessions(
        spark, READINGS, create_scratch_outputs(spark, "monitoring_sessions")
    )
    _create_readings_replay(spark, data_dir).run_with_restart(job.drain)
    job.table.snapshot()
    return job.table.read()


def stream_encounter_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed reading with its patient, its ward and whether it is consistent with its stay."""
    stays = current(spark, data_dir, ENCOUNTERS, *STAY_COLUMNS)
    job = StayEnrichment(
        spark, READINGS, create_scratch_outputs(spark, "enriched_readings"), stays
    )
    _create_readings_replay(spark, data_dir).run_with_restart(job.drain)
    return job.enriched.read().selectExpr(
        "event_id",
        "encounter_id",
        "event_timestamp",
        "patient_id",
        "admission_service",
        "location",
        "stay_status",
    )


def stream_cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trigger log out of order, with a restart, and return the resulting readings replica."""
    job = StreamReplication(
        spark, READINGS, create_scratch_outputs(spark, "reading_replica")
    )
    FeedReplay(parquet_feed(spark, f"{data_dir}/trigger_log.parquet")).run_with_restart(
        job.drain
    )
    job.replica.table.snapshot()
    return job.replica.states().selectExpr(
        "record_id", "log_offset AS last_offset", "state.*"
    )


def stream_lab_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all lab files as they land, with a restart, and return the file ledger."""
    job = FileIntake(spark, LABS, create_scratch_outputs(spark, "lab_file_intake"))
    FeedReplay(
        delivery_feed(spark, resolve_input_path(spark, data_dir, "lab_csv_files"))
    ).run_with_restart(job.drain)
    return job.ledger.read().selectExpr(
        "* EXCEPT (missing_columns, batch_id)",
        "size(missing_columns) AS missing_columns",
    )
