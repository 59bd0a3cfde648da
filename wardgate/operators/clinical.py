"""Reports that join the hospital's sources by encounter.

Each source is pre-aggregated to one row per encounter before joining, so an encounter with many rows
causes neither join skew nor fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardgate.functions.sql import explode_matching_labels, literal
from wardgate.operators.rows import aggregate, union_all
from wardgate.operators.validation import IS_ACCEPTED, ValidationResult

VITAL_SIGNS = ("heart_rate", "respiratory_rate", "spo2", "sbp", "dbp")

# Encounter columns required by `enrich_with_encounters`.
STAY_COLUMNS = (
    "patient_id",
    "admit_datetime",
    "discharge_datetime",
    "admission_service",
    "location",
)


def roll_up_encounters(
    encounters: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    deaths: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Build one summary row per encounter from the current rows of the five sources."""
    join_keys = ["encounter_id"]
    summaries = [
        aggregate(
            diagnoses,
            join_keys,
            diagnosis_count="count(*)",
            primary_diag_code="min_by(diag_code, struct(diag_sequence, diagnosis_id))",
        ),
        aggregate(labs, join_keys, lab_count="count(*)"),
        aggregate(deaths, join_keys, death_datetime="min(death_datetime)"),
        aggregate(
            readings,
            join_keys,
            reading_count="count(*)",
            mean_heart_rate="avg(heart_rate)",
            min_spo2="min(spo2)",
            last_reading_at="max(event_timestamp)",
        ),
    ]
    for summary in summaries:
        encounters = encounters.join(summary, join_keys, "left")
    return encounters.selectExpr(
        "encounter_id",
        "patient_id",
        "expired_flag",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("diagnosis_count", "lab_count", "reading_count")
        ),
        "primary_diag_code",
        "mean_heart_rate",
        "min_spo2",
        "last_reading_at",
        "death_datetime",
    )


def find_orphan_records(
    child_tables: Mapping[str, DataFrame], encounters: ValidationResult
) -> DataFrame:
    """Report, per source, the encounters referenced by cleaned rows but never accepted, with the reason."""
    references = union_all(
        df.selectExpr(
            f"{literal(source_id)} AS source_id", "encounter_id", "last_updated_at"
        )
        for source_id, df in child_tables.items()
    )
    reference_counts = aggregate(
        references,
        ["source_id", "encounter_id"],
        row_count="count(*)",
        first_updated_at="min(last_updated_at)",
    )
    parents = aggregate(
        encounters.rows, ["encounter_id"], loaded=f"bool_or({IS_ACCEPTED})"
    )
    return (
        reference_counts.join(parents, "encounter_id", "left")
        .where("loaded IS NOT TRUE")
        .selectExpr(
            "source_id",
            "encounter_id",
            "IF(loaded IS NULL, 'parent_unknown', 'parent_quarantined') AS reason",
            "row_count",
            "first_updated_at",
        )
    )


def reconcile_deaths(encounters: DataFrame, deaths: DataFrame) -> DataFrame:
    """Compare encounters with the death registry, returning one row per encounter and discrepancy type."""
    death_summary = aggregate(
        deaths,
        ["encounter_id"],
        records="count(*)",
        first_patient="min(patient_id)",
        last_patient="max(patient_id)",
    )
    checks = {
        "no_death_record": "expired_flag AND records IS NULL",
        "not_flagged": "NOT expired_flag AND records > 0",
        "unknown_encounter": "is_known IS NULL",
        "patient_differs": "first_patient != patient_id OR last_patient != patient_id",
        "several_records": "records > 1",
    }
    known_encounters = encounters.selectExpr(
        "encounter_id", "patient_id", "expired_flag", "TRUE AS is_known"
    )
    return known_encounters.join(death_summary, "encounter_id", "full").selectExpr(
        "encounter_id",
        f"{explode_matching_labels(checks)} AS finding",
        "coalesce(records, 0) AS death_record_count",
    )


def enrich_with_encounters(readings: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add encounter details to each reading, and a `stay_status` showing whether it was taken during the stay.

    The left join keeps every reading. Spark broadcasts the encounters if their measured size allows it;
    otherwise adaptive query execution splits the skewed partitions.
    """
    status = """
        CASE WHEN is_known IS NULL THEN 'unknown_encounter'
             WHEN event_timestamp < admit_datetime THEN 'before_admission'
             WHEN event_timestamp > discharge_datetime THEN 'after_discharge'
             ELSE 'in_stay' END"""
    known_encounters = encounters.selectExpr(
        "encounter_id", *STAY_COLUMNS, "TRUE AS is_known"
    )
    return readings.join(known_encounters, "encounter_id", "left").selectExpr(
        *readings.columns,
        "patient_id",
        "admission_service",
        "location",
        f"{status} AS stay_status",
    )
