"""Ingest delivered CSV files into tables."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import run_concurrently
from wardgate.functions.sql import flatten_struct, quoted
from wardgate.operators.delivery_checks import (
    MALFORMED_SCHEMA,
    validate_delivery,
    failed_record_schema,
)
from wardgate.operators.rows import aggregate
from wardgate.operators.validation import require_columns, validate
from wardgate.sources.batches import BatchOutput, MergedTable
from wardgate.sources.deliveries import parse_delivery_records
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, PARQUET
from wardgate.sources.schemas import cleaned_schema, raw_schema

_INITIAL_BATCH = -1


def unpack_files(
    files_df: DataFrame, source: Source, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write the records from all files to one table of raw strings, with malformed records in a separate partition.

    Returns the well-formed and malformed records, both with their file name and record number.
    """
    contract = source.contract
    path = JobFolders(output_root, f"{source.source_id}_files").table
    PARQUET.write(
        parse_delivery_records(files_df, contract).drop("missing_columns"),
        path,
        "overwrite",
        ["malformed"],
    )
    schema = f"{MALFORMED_SCHEMA}, {raw_schema(contract)}, malformed boolean"
    records_df = PARQUET.read(files_df.sparkSession, path, schema)
    return (
        records_df.where("NOT malformed").drop("malformed", "record_text"),
        records_df.where("malformed").drop("malformed", *contract.columns),
    )


class UpsertTable:
    """Maintains the latest row per key across an initial load and subsequent upserts of files or rows.

    The latest version is kept regardless of arrival order. `merge_result` indicates whether a row comes from the
    initial load ('unchanged'), replaces an initially loaded row ('updated') or has a new key ('inserted').
    """

    def __init__(self, spark: SparkSession, source: Source, output_root: str) -> None:
        folders = JobFolders(output_root, f"{source.source_id}_current")
        self._spark = spark
        self._source = source
        schema = f"{cleaned_schema(source.contract)}, merge_result string"
        self.table = MergedTable(spark, folders.table, schema, self._reconcile)
        self.quarantine = BatchOutput(
            spark, folders.quarantine, failed_record_schema(source.contract), CSV
        )
        self.malformed = BatchOutput(spark, folders.set_aside, MALFORMED_SCHEMA, CSV)

    def load(self, raw: DataFrame) -> None:
        """Initialize the table from a full extract. Subsequent calls have no effect."""
        cleaned_df = validate(raw, self._source.contract).cleaned()
        self.table.merge(
            _INITIAL_BATCH, cleaned_df.selectExpr("*", "'unchanged' AS merge_result")
        )

    def merge(self, batch_id: int, files_df: DataFrame) -> None:
        """Upsert a batch of files. Batch IDs increase from 0. Records without a key are quarantined."""
        with validate_delivery(
            files_df, self._source.contract, self._source.key_columns
        ).cached() as delivery:
            records = delivery.records()
            self.table.merge(
                batch_id,
                records.cleaned().selectExpr("*", "'inserted' AS merge_result"),
            )
            run_concurrently(
                self._spark,
                [
                    lambda: self.quarantine.append(batch_id, records.failed()),
                    lambda: self.malformed.append(batch_id, delivery.malformed()),
                ],
            )

    def merge_rows(self, batch_id: int, raw: DataFrame) -> None:
        """Upsert a batch of raw rows. Batch IDs increase from 0 and share a sequence with file batches."""
        require_columns(raw, self._source, self._source.key_columns)
        with validate(raw, self._source.contract).cached() as validated:
            self.table.merge(
                batch_id,
                validated.cleaned().selectExpr("*", "'inserted' AS merge_result"),
            )
            failed_df = validated.failed().selectExpr(
                "string(NULL) AS file_name", "int(NULL) AS record_no", "*"
            )
            self.quarantine.append(batch_id, failed_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def _reconcile(self, df: DataFrame) -> DataFrame:
        columns = self._source.contract.columns
        sort_key = ", ".join(
            map(quoted, dict.fromkeys([self._source.version_column, *columns]))
        )
        latest_df = aggregate(
            df,
            list(map(quoted, self._source.key_columns)),
            winner=f"max(struct({sort_key}, merge_result = 'unchanged' AS is_first_loaded))",
            was_loaded="bool_or(merge_result != 'inserted')",
        )
        result_expr = "CASE WHEN winner.is_first_loaded THEN 'unchanged' WHEN was_loaded THEN 'updated' ELSE 'inserted' END"
        return latest_df.selectExpr(
            *flatten_struct("winner", columns), f"{result_expr} AS merge_result"
        )
