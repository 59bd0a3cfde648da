"""Reports that combine the clinical sources."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.functions.parsing import cleaned
from wardgate.operators import clinical
from wardgate.operators.asof import join_as_of
from wardgate.operators.components import find_connected_components
from wardgate.operators.mortality_risk import ENCOUNTER_COLUMNS, predict_mortality_risk
from wardgate.operators.quantiles import find_extreme_outliers
from wardgate.operators.validation import validate
from wardgate.plans.hospital import (
    DEATHS,
    DIAGNOSES,
    ENCOUNTERS,
    LABS,
    MIDYEAR,
    READINGS,
    accepted,
    current,
    read_wal_states,
)
from wardgate.sources.change_logs import wal_entries
from wardgate.sources.tables import read_source, read_table


def encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate diagnoses, labs, readings and deaths into one reporting row per encounter."""
    return clinical.roll_up_encounters(
        current(spark, data_dir, ENCOUNTERS, "patient_id", "expired_flag"),
        current(
            spark, data_dir, DIAGNOSES, "encounter_id", "diag_sequence", "diag_code"
        ),
        current(spark, data_dir, LABS, "encounter_id"),
        current(spark, data_dir, DEATHS, "encounter_id", "death_datetime"),
        current(
            spark,
            data_dir,
            READINGS,
            "encounter_id",
            "event_timestamp",
            "heart_rate",
            "spo2",
        ),
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown or quarantined encounters that are referenced by accepted rows of other sources."""
    child_tables = {
        source.source_id: accepted(spark, data_dir, source)
        for source in (DIAGNOSES, LABS, DEATHS, READINGS)
    }
    return clinical.find_orphan_records(
        child_tables,
        validate(read_source(spark, data_dir, ENCOUNTERS), ENCOUNTERS.contract),
    )


def mortality_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the death registry and the encounters."""
    return clinical.reconcile_deaths(
        current(spark, data_dir, ENCOUNTERS, "patient_id", "expired_flag"),
        current(spark, data_dir, DEATHS, "patient_id", "encounter_id"),
    )


def lab_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab results that pass the contract but are extreme outliers for their test and unit."""
    lab_results = current(spark, data_dir, LABS, "test_name", "unit", "result_value")
    return find_extreme_outliers(lab_results, ["test_name", "unit"], "result_value")


def vitals_location_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its encounter's location in the write-ahead log as of the measurement time."""
    location_history = read_wal_states(spark, data_dir, ENCOUNTERS).selectExpr(
        "record_id AS encounter_id",
        "changed_at AS event_timestamp",
        "log_offset AS log_position",
        "state.location",
    )
    readings = current(spark, data_dir, READINGS, "encounter_id", "event_timestamp")
    return join_as_of(readings, location_history, "encounter_id", "event_timestamp")


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient ids transitively linked by encounter corrections; each group is likely one person."""
    updates = wal_entries(read_table(spark, data_dir, "wal_entries"), ENCOUNTERS).where(
        "operation = 'UPDATE'"
    )
    patient_field = ENCOUNTERS.contract.field("patient_id")
    edges = updates.selectExpr(
        cleaned("before.patient_id", patient_field),
        cleaned("after.patient_id", patient_field),
    )
    return find_connected_components(edges).withColumnRenamed("node", "patient_id")


def mortality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mortality risk for encounters admitted since midyear, using a model trained on earlier ones."""
    return predict_mortality_risk(
        current(spark, data_dir, ENCOUNTERS, *ENCOUNTER_COLUMNS),
        current(spark, data_dir, READINGS, "encounter_id", *clinical.VITAL_SIGNS),
        MIDYEAR,
    )
