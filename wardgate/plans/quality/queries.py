"""Data quality reports that validate the sources against their data contracts."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import create_scratch_folder
from wardgate.operators import quality
from wardgate.operators.envelopes import with_lineage
from wardgate.operators.rows import with_missing_as_null
from wardgate.operators.validation import ERROR_REPORT_SCHEMA, IS_ACCEPTED, validate
from wardgate.plans.hospital import (
    AS_OF,
    ENCOUNTERS,
    LABS,
    SOURCES,
    union_source_reports,
)
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV
from wardgate.sources.tables import read_source, read_sources


def normalize_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every encounter row with its cleaned values, violation count and route (accepted or quarantined)."""
    validated = validate(read_source(spark, data_dir, ENCOUNTERS), ENCOUNTERS.contract)
    return validated.rows.selectExpr(
        *ENCOUNTERS.contract.columns,
        "_error_count AS error_count",
        f"IF({IS_ACCEPTED}, 'accepted', 'quarantined') AS route",
    )


def contract_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's violations as CSV, with the row's key and the invalid value, and return them all."""
    output_root = create_scratch_folder(spark, "error-reports")

    def write_and_read_report(raw: DataFrame, source: Source) -> DataFrame:
        path = JobFolders(output_root, source.source_id).error_report
        CSV.write(
            validate(raw, source.contract).error_report(*source.key_columns), path
        )
        return CSV.read(spark, path, ERROR_REPORT_SCHEMA)

    return union_source_reports(spark, data_dir, write_and_read_report)


def contract_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by source, column and kind, and the rows that fixing each one alone would recover."""
    return union_source_reports(
        spark,
        data_dir,
        lambda raw, source: quality.summarize_violations(raw, source.contract),
    )


def contract_policy_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's row outcomes under the three validation policies."""
    return union_source_reports(
        spark,
        data_dir,
        lambda raw, source: quality.compare_policy_outcomes(raw, source.contract),
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by column the values that coercion changes or loses, for the sources that enable it."""
    coerced_sources = [source for source in SOURCES if source.contract.coerces]
    return union_source_reports(
        spark,
        data_dir,
        lambda raw, source: quality.summarize_coercion_effects(raw, source.contract),
        coerced_sources,
    )


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily failure rate with the preceding week's, to detect a degrading feed."""
    return union_source_reports(spark, data_dir, quality.daily_scorecard)


def lab_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test and unit pairs in the lab results, and whether the unit rule passes, fails or skips each."""
    return quality.summarize_unit_usage(
        read_source(spark, data_dir, LABS), LABS.contract.units
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and classify their rows as copies, versions or conflicts."""
    return quality.repeated_keys(read_sources(spark, data_dir, SOURCES))


def lineage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record id, source time and trace id of every raw row, so invalid rows can be traced too."""

    def get_lineage_ids(raw: DataFrame, source: Source) -> DataFrame:
        return with_lineage(with_missing_as_null(raw), source, AS_OF).selectExpr(
            "_record_id AS record_id",
            "_source_timestamp AS source_timestamp",
            "_trace_id AS trace_id",
        )

    return union_source_reports(spark, data_dir, get_lineage_ids)
