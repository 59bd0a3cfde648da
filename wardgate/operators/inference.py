"""Data contract inference from raw tables."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardgate.catalog import Contract, Field, LogicalType
from wardgate.execution import materialize
from wardgate.functions.parsing import PARSERS, trimmed
from wardgate.functions.sql import literal
from wardgate.operators.profiling import (
    COLUMN_KEYS,
    MIN_NUMERIC_VALUES,
    MIN_NUMERIC_FRACTION,
    Tables,
    value_counts,
)
from wardgate.operators.rows import aggregate

# A column is required if at most this fraction of its values is missing.
MAX_MISSING_FRACTION = 0.01

# A string column gets a list of allowed values if a few common values cover nearly all of it.
COMMON_VALUE_FRACTION = 0.01
MAX_ALLOWED_VALUES = 12
ALLOWED_VALUES_COVERAGE = 0.95


def infer_contracts(tables: Tables) -> dict[str, Contract]:
    """Infer a contract for each table of unparsed strings, keyed by source id."""
    counts = materialize(value_counts(tables), "value-counts")
    column_types = materialize(_infer_column_types(counts), "column-types")
    type_info = {
        (row.source_id, row.column_name): row for row in column_types.collect()
    }
    allowed_values = defaultdict(tuple)
    for row in _infer_allowed_values(counts, column_types).collect():
        allowed_values[row.source_id, row.column_name] = tuple(row.allowed)
    return {
        source_id: Contract(
            f"{source_id}_contract",
            tuple(
                _build_field(
                    name,
                    type_info.get((source_id, name)),
                    allowed_values[source_id, name],
                )
                for name in df.columns
            ),
        )
        for source_id, df in tables.items()
    }


def _build_field(
    name: str, type_info: Row | None, allowed_values: tuple[str, ...]
) -> Field:
    if type_info is None:
        return Field(name)
    return Field(
        name,
        LogicalType(type_info.logical_type),
        type_info.is_required,
        allowed_values,
        upper=bool(allowed_values),
    )


def _infer_column_types(counts: DataFrame) -> DataFrame:
    """Infer the narrowest type that parses enough of each column's values."""
    non_null_count = "sum(IF(value_text IS NULL, 0, value_count))"
    when_clauses = [
        f"WHEN sum(IF({parse('value_text')} IS NULL, 0, value_count)) "
        f">= greatest({MIN_NUMERIC_VALUES}, {MIN_NUMERIC_FRACTION} * {non_null_count}) THEN {literal(logical_type)}"
        for logical_type, parse in PARSERS.items()
    ]
    return aggregate(
        counts,
        COLUMN_KEYS,
        filled=non_null_count,
        logical_type=f"CASE {' '.join(when_clauses)} ELSE {literal(LogicalType.STR)} END",
        is_required=f"sum(value_count) - {non_null_count} <= {MAX_MISSING_FRACTION} * sum(value_count)",
    )


def _infer_allowed_values(counts: DataFrame, column_types: DataFrame) -> DataFrame:
    string_columns = F.broadcast(
        column_types.where(f"logical_type = {literal(LogicalType.STR)}")
    )
    normalized = aggregate(
        counts.where("value_text IS NOT NULL").join(string_columns, COLUMN_KEYS),
        [*COLUMN_KEYS, "filled", f"upper({trimmed('value_text')}) AS value"],
        occurrences="sum(value_count)",
    )
    candidates = aggregate(
        normalized.where(f"occurrences >= {COMMON_VALUE_FRACTION} * filled"),
        [*COLUMN_KEYS, "filled"],
        allowed="sort_array(collect_list(value))",
        covered="sum(occurrences)",
    )
    return candidates.where(
        f"size(allowed) <= {MAX_ALLOWED_VALUES} AND covered >= {ALLOWED_VALUES_COVERAGE} * filled"
    )
