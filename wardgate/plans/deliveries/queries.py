"""Queries that read, validate and merge deliveries, mainly the lab CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardgate.execution import create_scratch_folder
from wardgate.functions.parsing import as_time
from wardgate.jobs.deliveries import UpsertTable, unpack_files
from wardgate.jobs.delivery_load import DeliveryLoad
from wardgate.operators.batching import split_by_range
from wardgate.plans.hospital import AS_OF, CATALOG, DIAGNOSES, LABS, lab_files
from wardgate.sources.deliveries import find_header_mismatches
from wardgate.sources.tables import read_source

MERGE_BATCHES = 3

DIAGNOSES_BY_RANK = replace(DIAGNOSES, key_columns=("encounter_id", "diag_sequence"))


def csv_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lab files into one table regardless of column order, separating out malformed records."""
    records, _ = unpack_files(
        lab_files(spark, data_dir), LABS, create_scratch_folder(spark, "lab-files")
    )
    return records.drop("record_no")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unexpected columns of each lab file."""
    return find_header_mismatches(lab_files(spark, data_dir), LABS.contract)


def strict_load_lab_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab files that have all required columns, and return the payloads with their undeclared fields."""
    load = DeliveryLoad(
        spark,
        CATALOG.job("job_load_lab_files"),
        create_scratch_folder(spark, "lab-file-load"),
    )
    load.run(lab_files(spark, data_dir), AS_OF)
    undeclared_expr = "transform(array_sort(map_keys(undeclared)), name -> concat(name, '=', coalesce(undeclared[name], '')))"
    return load.envelopes().selectExpr(
        "file_name",
        "payload.*",
        f"nullif(array_join({undeclared_expr}, '|'), '') AS undeclared_fields",
    )


def upsert_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab results, upsert the lab files in order of receipt, and return the table."""
    target = UpsertTable(spark, LABS, create_scratch_folder(spark, "lab-upsert"))
    target.load(read_source(spark, data_dir, LABS))
    batches = split_by_range(
        lab_files(spark, data_dir), "unix_micros(received_at)", MERGE_BATCHES
    )
    for batch_id, files in enumerate(batches):
        target.merge(batch_id, files)
    target.table.snapshot()
    return target.read()


def composite_key_merge_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert diagnoses in arrival order into a table keyed by encounter and sequence number, and return it."""
    target = UpsertTable(
        spark, DIAGNOSES_BY_RANK, create_scratch_folder(spark, "ranked-diagnoses")
    )
    arrival_expr = f"unix_micros({as_time('last_updated_at')})"
    for batch_id, rows in enumerate(
        split_by_range(
            read_source(spark, data_dir, DIAGNOSES), arrival_expr, MERGE_BATCHES
        )
    ):
        target.merge_rows(batch_id, rows)
    target.table.snapshot()
    return target.read().select(
        *dict.fromkeys([*DIAGNOSES_BY_RANK.key_columns, *DIAGNOSES.contract.columns])
    )
