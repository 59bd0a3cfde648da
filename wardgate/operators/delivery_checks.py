"""Validate the records of delivered CSV files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.catalog import Contract
from wardgate.operators.rows import aggregate
from wardgate.operators.validation import (
    IS_ACCEPTED,
    IS_FAILED,
    ValidationResult,
    validate,
)
from wardgate.sources.deliveries import (
    parse_delivery_headers,
    parse_delivery_records,
    keep_first_chunks,
)
from wardgate.sources.schemas import failed_schema

ORIGIN_COLUMNS = ("file_name", "record_no")
MALFORMED_SCHEMA = "file_name string, record_no int, record_text string"
LEDGER_SCHEMA = """
    file_name string, record_count bigint, malformed_records bigint, accepted_records bigint,
    quarantined_records bigint, missing_columns array<string>"""


def failed_record_schema(contract: Contract) -> str:
    return f"file_name string, record_no int, {failed_schema(contract)}"


@dataclass(frozen=True)
class ValidatedDelivery:
    """Validation results for a set of files. Each record is malformed, accepted or failed."""

    files: DataFrame
    verdicts: ValidationResult

    @contextmanager
    def cached(self) -> Iterator[Self]:
        with self.verdicts.cached() as cached_result:
            yield replace(self, verdicts=cached_result)

    def records(self) -> ValidationResult:
        """Return validation results for the well-formed records, with their file name and record number."""
        return replace(
            self.verdicts,
            rows=self.verdicts.rows.where("NOT malformed"),
            carried=ORIGIN_COLUMNS,
        )

    def malformed(self) -> DataFrame:
        return self.verdicts.rows.where("malformed").selectExpr(
            *ORIGIN_COLUMNS, "record_text"
        )

    def ledger(self) -> DataFrame:
        """Return record counts and missing required columns for each file, including empty files."""
        counts = {
            "record_count": "count(*)",
            "malformed_records": "count_if(malformed)",
            "accepted_records": f"count_if(NOT malformed AND {IS_ACCEPTED})",
            "quarantined_records": f"count_if(NOT malformed AND {IS_FAILED})",
        }
        files = keep_first_chunks(self.files)
        headers = parse_delivery_headers(files, self.verdicts.contract).selectExpr(
            "file_name", "missing_columns"
        )
        stats = headers.join(
            aggregate(self.verdicts.rows, ["file_name"], **counts), "file_name", "left"
        )
        return stats.selectExpr(
            "file_name",
            *(f"coalesce({name}, 0) AS {name}" for name in counts),
            "missing_columns",
        )


def validate_delivery(
    files: DataFrame, contract: Contract, enforced_columns: Sequence[str] = ()
) -> ValidatedDelivery:
    """Validate all records. A column missing from a file fails its records only if it is in `enforced_columns`."""
    records = parse_delivery_records(files, contract)
    for name in enforced_columns:
        records = records.withColumn(
            "missing_columns", F.array_remove("missing_columns", name)
        )
    passthrough_columns = [*ORIGIN_COLUMNS, "malformed", "record_text"]
    return ValidatedDelivery(
        files,
        validate(records, contract, passthrough_columns, missing="missing_columns"),
    )
