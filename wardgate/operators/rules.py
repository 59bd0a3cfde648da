"""Build SQL expressions from a data contract: the value to validate for each column and its validation rules."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from wardgate.catalog import Contract, Field, LogicalType, UnitRule
from wardgate.functions.parsing import as_number, as_read, cleaned
from wardgate.functions.sql import concat_matching_labels, literal, literals, is_in


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. `broken` is the SQL predicate for a violation; null counts as a pass."""

    column: str
    error_type: str
    broken: str
    message: str

    @property
    def label(self) -> str:
        return f"{self.column}:{self.error_type}"


def checked_value_expr(raw_expr: str, field: Field, contract: Contract) -> str:
    """Return the expression to validate under the contract's coercion policy."""
    return cleaned(raw_expr, field) if contract.coerces else as_read(raw_expr)


def build_contract_rules(
    contract: Contract, value_exprs: Mapping[str, str], missing: str | None = None
) -> list[Rule]:
    """Build the rules for the columns in `value_exprs`, which maps column names to the expressions to validate.

    `missing` is an optional array expression listing the required columns absent from a row's source file.
    Those columns are exempt from the null check.
    """
    rules = [
        rule
        for field in contract.fields
        if field.name in value_exprs
        for rule in _build_field_rules(
            field, value_exprs[field.name], contract.coerces, missing
        )
    ]
    units = contract.units
    if (
        units
        and units.allowed
        and units.column in value_exprs
        and units.by in value_exprs
    ):
        is_invalid = f"NOT array_contains({allowed_units_expr(units, value_exprs[units.by])}, {value_exprs[units.column]})"
        message = f"Column {units.column} does not hold a unit of this {units.by}."
        rules.append(Rule(units.column, "invalid_unit", is_invalid, message))
    return sorted(rules, key=lambda rule: rule.label)


def _build_field_rules(
    field: Field, value_expr: str, coerced: bool, missing: str | None
) -> Iterator[Rule]:
    name = field.name
    if field.required:
        exemption = (
            f" AND NOT array_contains({missing}, {literal(name)})" if missing else ""
        )
        yield Rule(
            name,
            "null_required",
            f"{value_expr} IS NULL{exemption}",
            f"Column {name} needs a readable value.",
        )
    if field.allowed:
        message = f"Column {name} must be one of {', '.join(field.allowed)}."
        yield Rule(
            name,
            "invalid_enum",
            f"NOT {is_in(f'string({value_expr})', field.allowed)}",
            message,
        )
    if not coerced and field.type in (LogicalType.INT, LogicalType.FLOAT):
        is_invalid = f"{value_expr} IS NOT NULL AND {as_number(value_expr)} IS NULL"
        yield Rule(
            name, "type_mismatch", is_invalid, f"Column {name} must be a number."
        )
    if not coerced and field.type is LogicalType.BOOL:
        is_invalid = f"lower({value_expr}) NOT IN ('true', 'false')"
        yield Rule(
            name, "type_mismatch", is_invalid, f"Column {name} must be true or false."
        )


def allowed_units_expr(units: UnitRule, measurement_expr: str) -> str:
    """Return an expression for a measurement's array of allowed units, or null if its unit is not validated."""
    cases = [
        f"WHEN {literal(name)} THEN array({literals(allowed)})"
        for name, allowed in units.allowed.items()
    ]
    return f"CASE {measurement_expr} {' '.join(cases)} END"


def error_count(rules: Sequence[Rule]) -> str:
    """Return an expression counting the rules that a row violates."""
    return f"({' + '.join(f'IF({rule.broken}, 1, 0)' for rule in rules) or 0})"


def error_labels_expr(rules: Sequence[Rule]) -> str:
    """Return an expression listing a row's violations as sorted, comma-separated 'column:error_type' labels."""
    return concat_matching_labels({rule.label: rule.broken for rule in rules})
