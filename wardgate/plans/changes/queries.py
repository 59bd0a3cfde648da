"""Tables, version histories and comparisons derived from the change logs and the extracts."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.functions.sql import flatten_struct
from wardgate.jobs.replica import Replica
from wardgate.operators import changes, history, versions
from wardgate.operators.batching import split_by_range
from wardgate.operators.rows import aggregate, union_all
from wardgate.plans.hospital import (
    ENCOUNTERS,
    READINGS,
    read_encounter_extracts,
    image_columns,
    month_starts,
    create_scratch_outputs,
    read_wal_states,
)
from wardgate.sources.change_logs import parse_trigger_log, wal_entries
from wardgate.sources.formats import PARQUET
from wardgate.sources.tables import read_source, read_table

MERGE_BATCHES = 3
CENSUS_MONTHS = 13
TRACKED_COLUMNS = (
    "patient_id",
    "admission_service",
    "location",
    "discharge_disposition",
)

_ENCOUNTER_VALUE_COLUMNS = [
    name for name in ENCOUNTERS.contract.columns if name != ENCOUNTERS.key
]


def _read_trigger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trigger_log(read_table(spark, data_dir, "trigger_log"))


def snapshot_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two encounter extracts into inserts, updates and deletes, for a source without a change log."""
    diff = versions.diff_extracts(*read_encounter_extracts(spark, data_dir), ENCOUNTERS)
    return diff.selectExpr(
        "record_id AS encounter_id",
        "operation",
        "changed_columns",
        *image_columns(ENCOUNTERS)
    )


def cdc_merge_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the encounter extract, merge the write-ahead log into it in batches, and return the table."""
    replica = Replica(
        spark, ENCOUNTERS, create_scratch_outputs(spark, "encounter_replica")
    )
    replica.load(read_source(spark, data_dir, ENCOUNTERS))
    entries = wal_entries(read_table(spark, data_dir, "wal_entries"), ENCOUNTERS)
    for batch in split_by_range(entries, "log_offset", MERGE_BATCHES):
        replica.catch_up(batch)
    replica.table.snapshot()
    return replica.states().selectExpr(
        "record_id AS encounter_id",
        *flatten_struct("state", _ENCOUNTER_VALUE_COLUMNS),
        "log_offset AS last_position"
    )


def cdc_replica_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters where applying the write-ahead log to the extract does not reproduce the next extract."""
    extract, refresh = read_encounter_extracts(spark, data_dir)
    states = union_all(
        [
            versions.get_extract_states(extract, ENCOUNTERS),
            read_wal_states(spark, data_dir, ENCOUNTERS),
        ]
    )
    mismatches = versions.find_replica_mismatches(
        changes.final_states(states), refresh, ENCOUNTERS
    )
    return mismatches.withColumnRenamed("record_id", "encounter_id")


def cdc_history_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each encounter's patient, service, location and disposition."""
    version_history = history.build_version_history(
        read_wal_states(spark, data_dir, ENCOUNTERS), TRACKED_COLUMNS
    )
    version_history = version_history.withColumnRenamed("record_id", "encounter_id")
    path = create_scratch_outputs(spark, "encounter_history").table
    PARQUET.write(version_history, path)
    return PARQUET.read(spark, path, version_history.schema)


def cdc_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters, open encounters and distinct patients by location as of the start of each month."""
    columns = ["location", "discharge_datetime", "patient_id"]
    encounters = history.get_states_as_of(
        read_wal_states(spark, data_dir, ENCOUNTERS),
        month_starts(CENSUS_MONTHS),
        columns,
    )
    return aggregate(
        encounters,
        ["to_date(as_of) AS as_of", "location"],
        encounter_count="count(*)",
        open_count="count_if(discharge_datetime IS NULL)",
        patient_count="count(DISTINCT patient_id)",
    )


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trigger log to one net change per reading, for consumers that only need the final state."""
    return changes.compute_net_changes(
        _read_trigger_entries(spark, data_dir)
    ).selectExpr("* EXCEPT (before, after)", *image_columns(READINGS, flagged=True))


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the column values filled in, cleared or changed by corrections to readings."""
    column_changes = changes.changed_columns(
        _read_trigger_entries(spark, data_dir), READINGS.contract
    )
    return column_changes.withColumnsRenamed(
        {"log_offset": "trigger_offset", "changed_at": "trigger_timestamp"}
    )


def cdc_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose final state differs between the trigger log and the write-ahead log."""
    trigger_states = changes.get_logged_states(
        _read_trigger_entries(spark, data_dir), READINGS.contract
    )
    mismatches = changes.find_state_mismatches(
        trigger_states, read_wal_states(spark, data_dir, READINGS), "trigger", "wal"
    )
    return mismatches.toDF("record_id", "finding", "trigger_offset", "log_position")
