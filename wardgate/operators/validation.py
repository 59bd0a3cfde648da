"""Validate rows against a data contract. Validation is a projection, so it never shuffles and supports streaming."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate.catalog import Contract, LogicalType, Source
from wardgate.errors import MissingColumnError
from wardgate.execution import cached, summary_table
from wardgate.functions.lineage import serialize_key
from wardgate.functions.parsing import as_read, as_time, cleaned, parsed
from wardgate.functions.sql import alias_columns, literal, named_struct, quoted
from wardgate.operators.rows import union_all, filter_without_pushdown
from wardgate.operators.rules import (
    Rule,
    checked_value_expr,
    build_contract_rules,
    error_count,
    error_labels_expr,
)

IS_ACCEPTED = "_error_count = 0"
IS_FAILED = "_error_count > 0"

ERROR_REPORT_SCHEMA = "row_key string, column_name string, error_type string, bad_value string, message string"


@dataclass(frozen=True)
class ValidationResult:
    """Row-level validation results, from which accepted rows, failed rows and error reports are derived.

    `rows` contains the passthrough columns, the contract's columns as validated, the number of violations
    in `_error_count` and the raw input strings in the `_raw` struct.
    """

    rows: DataFrame
    contract: Contract
    rules: list[Rule]
    carried: tuple[str, ...]
    missing_columns: list[str]

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the result so that several outputs share one validation pass. Only failed rows retain raw values."""
        with cached(
            self.rows.withColumn("_raw", F.expr(f"IF({IS_FAILED}, _raw, NULL)"))
        ) as cached_df:
            yield replace(self, rows=cached_df)

    def accepted(self) -> DataFrame:
        """Return the valid rows. Without coercion, only numeric and boolean columns are cast."""
        contract = self.contract
        if contract.coerces:
            return self.cleaned()
        value_exprs = {
            field.name: parsed(quoted(field.name), contract.accepted_type(field))
            for field in contract.fields
        }
        return filter_without_pushdown(self.rows, IS_ACCEPTED).selectExpr(
            *self.carried, *alias_columns(value_exprs)
        )

    def cleaned(self) -> DataFrame:
        """Return the valid rows with cleaned values, regardless of the coercion policy."""
        value_exprs = {name: self.cleaned_value(name) for name in self.contract.columns}
        return filter_without_pushdown(self.rows, IS_ACCEPTED).selectExpr(
            *self.carried, *alias_columns(value_exprs)
        )

    def failed(self) -> DataFrame:
        """Return the invalid rows as read, so that they can be repaired, with their violations in `errors`."""
        value_exprs = {
            name: as_read(f"_raw.{quoted(name)}") for name in self.contract.columns
        }
        failed_df = filter_without_pushdown(self.rows, IS_FAILED)
        return failed_df.selectExpr(
            *self.carried,
            *alias_columns({**value_exprs, "errors": error_labels_expr(self.rules)}),
        )

    def error_report(self, *key_columns: str) -> DataFrame:
        """Return one row per violation with its row key, plus one row with a null key per missing column."""
        key = serialize_key(map(quoted, key_columns))
        rule_exprs = ", ".join(
            f"IF({rule.broken}, {_violation_struct(rule, key)}, NULL)"
            for rule in self.rules
        )
        violations_expr = f"array_compact(CAST(array({rule_exprs}) AS array<struct<{ERROR_REPORT_SCHEMA}>>))"
        report_df = filter_without_pushdown(self.rows, IS_FAILED).selectExpr(
            *self.carried, f"inline({violations_expr})"
        )
        if not self.missing_columns:
            return report_df
        return union_all(
            [
                report_df,
                missing_column_errors(self.rows.sparkSession, self.missing_columns),
            ]
        )

    def cleaned_value(self, column: str) -> str:
        """Return an expression over `rows` for the cleaned value of a column."""
        return (
            quoted(column)
            if self.contract.coerces
            else cleaned(quoted(column), self.contract.field(column))
        )

    def time_value(self, column: str) -> str:
        """Return an expression over `rows` for a column as a timestamp."""
        is_timestamp = (
            self.contract.coerces
            and self.contract.field(column).type is LogicalType.DATETIME
        )
        return quoted(column) if is_timestamp else as_time(f"string({quoted(column)})")


def validate(
    raw_df: DataFrame,
    contract: Contract,
    carry: Sequence[str] = (),
    missing: str | None = None,
) -> ValidationResult:
    """Validate rows of raw strings under the contract's policy, passing through the extra columns in `carry`.

    A required column missing from `raw_df` is a schema-level error and does not fail any row. If the missing
    columns vary by row, `missing` names the array column that lists them.
    """
    input_columns = set(raw_df.columns)
    raw_exprs = _raw_column_exprs(raw_df, contract)
    value_exprs = {
        field.name: checked_value_expr(raw_exprs[field.name], field, contract)
        for field in contract.fields
    }
    rules = build_contract_rules(
        contract,
        {name: quoted(name) for name in raw_exprs if name in input_columns},
        missing,
    )
    passthrough_columns = tuple(map(quoted, carry))
    helper_columns = [missing] if missing else []
    projected_df = raw_df.selectExpr(
        *passthrough_columns,
        *helper_columns,
        *alias_columns({**value_exprs, "_raw": named_struct(raw_exprs)}),
    )
    validated_df = projected_df.selectExpr("*", f"{error_count(rules)} AS _error_count")
    missing_columns = [
        name for name in contract.required_columns if name not in input_columns
    ]
    return ValidationResult(
        validated_df, contract, rules, passthrough_columns, missing_columns
    )


def require_columns(raw_df: DataFrame, source: Source, columns: Sequence[str]) -> None:
    """Raise `MissingColumnError` if the input lacks any of the columns that a job needs to run."""
    if missing_columns := [name for name in columns if name not in raw_df.columns]:
        raise MissingColumnError(
            f"{source.source_id} lacks {', '.join(missing_columns)}, which this job needs"
        )


def missing_column_errors(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build error report rows for required columns missing from the input."""
    errors = [
        {
            "column_name": name,
            "error_type": "missing_column",
            "message": f"The input lacks column {name}.",
        }
        for name in columns
    ]
    return summary_table(spark, errors, ERROR_REPORT_SCHEMA)


def clean(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return all rows with cleaned values, whether or not they would pass validation."""
    raw_exprs = _raw_column_exprs(raw_df, contract)
    return raw_df.selectExpr(
        *alias_columns(
            {
                field.name: cleaned(raw_exprs[field.name], field)
                for field in contract.fields
            }
        )
    )


def _raw_column_exprs(raw_df: DataFrame, contract: Contract) -> dict[str, str]:
    input_columns = set(raw_df.columns)
    return {
        name: quoted(name) if name in input_columns else "string(NULL)"
        for name in contract.columns
    }


def _violation_struct(rule: Rule, key: str) -> str:
    return named_struct(
        {
            "row_key": key,
            "column_name": literal(rule.column),
            "error_type": literal(rule.error_type),
            "bad_value": f"string({quoted(rule.column)})",
            "message": literal(rule.message),
        }
    )
