"""Hospital sources, constants and table readers shared by the named queries."""

from collections.abc import Callable, Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source, hospital_catalog
from wardgate.execution import run_concurrently, create_scratch_folder
from wardgate.functions.parsing import as_time
from wardgate.functions.sql import flatten_struct, literal
from wardgate.operators.changes import get_logged_states
from wardgate.operators.rows import union_all
from wardgate.operators.validation import validate
from wardgate.operators.versions import get_current_rows
from wardgate.sources.change_logs import wal_entries
from wardgate.sources.deliveries import read_deliveries
from wardgate.sources.folders import JobFolders
from wardgate.sources.tables import read_source, read_table, resolve_input_path

CATALOG = hospital_catalog()
SOURCES = tuple(CATALOG.sources.values())

ENCOUNTERS = CATALOG.source("encounter_master")
DIAGNOSES = CATALOG.source("diagnosis_events")
LABS = CATALOG.source("lab_results")
DEATHS = CATALOG.source("mortality_registry")
READINGS = CATALOG.source("simulated_vitals_stream")

# Fixed ingestion timestamp, so that query results are reproducible.
AS_OF = datetime(2026, 2, 1, tzinfo=UTC)

# Cutoffs that queries use to split the data into earlier and later periods.
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
MIDYEAR = datetime(2025, 7, 1, tzinfo=UTC)
ARRIVED_BEFORE_MIDYEAR = f"{as_time('last_updated_at')} < {literal(MIDYEAR)}"


def month_starts(num_months: int) -> list[datetime]:
    """Return the start of each of the last `num_months` months through the month of AS_OF, ascending."""
    last_month = AS_OF.year * 12 + AS_OF.month - 1
    return [
        datetime(month // 12, month % 12 + 1, 1, tzinfo=UTC)
        for month in range(last_month - num_months + 1, last_month + 1)
    ]


def create_scratch_outputs(spark: SparkSession, name: str) -> JobFolders:
    return JobFolders(create_scratch_folder(spark, name), name)


def read_encounter_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw encounter extract and its subsequent refresh."""
    return read_source(spark, data_dir, ENCOUNTERS), read_source(
        spark, data_dir, ENCOUNTERS, "encounter_refresh"
    )


def lab_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, resolve_input_path(spark, data_dir, "lab_csv_files"))


def accepted(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Return a source's accepted rows, cleaned but not deduplicated."""
    return validate(read_source(spark, data_dir, source), source.contract).cleaned()


def current(
    spark: SparkSession, data_dir: str, source: Source, *columns: str
) -> DataFrame:
    """Read a source's current rows with the key and the given columns, or all columns if none are given."""
    return get_current_rows(
        read_source(spark, data_dir, source), source, columns or None
    )


def read_wal_states(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's record states from the usable entries of the write-ahead log."""
    return get_logged_states(
        wal_entries(read_table(spark, data_dir, "wal_entries"), source), source.contract
    )


def union_source_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Source], DataFrame],
    sources: Collection[Source] = SOURCES,
) -> DataFrame:
    """Build a report from each source's raw rows and union the results, with `source_id` as the first column."""

    def build_source_report(source: Source) -> DataFrame:
        report = build_report(read_source(spark, data_dir, source), source)
        return report.selectExpr(f"{literal(source.source_id)} AS source_id", "*")

    return union_all(
        run_concurrently(
            spark, [partial(build_source_report, source) for source in sources]
        )
    )


def image_columns(source: Source, flagged: bool = False) -> list[str]:
    """Return expressions that flatten the row images into `before_*` and `after_*` columns.

    If `flagged`, each image's columns are preceded by a `has_before` or `has_after` flag.
    """
    columns = []
    for image in ("before", "after"):
        columns += [f"{image} IS NOT NULL AS has_{image}"] if flagged else []
        columns += flatten_struct(image, source.contract.columns, f"{image}_")
    return columns
