"""Spark DDL schema strings derived from a data contract."""

from wardgate.catalog import Contract
from wardgate.functions.parsing import SQL_TYPES
from wardgate.functions.sql import quoted


def raw_schema(contract: Contract) -> str:
    """Return the schema of raw input rows, where every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in contract.columns)


def failed_schema(contract: Contract) -> str:
    """Return the schema of quarantined and rejected rows: the raw columns plus the violations in `errors`."""
    return f"{raw_schema(contract)}, errors string"


def cleaned_schema(contract: Contract) -> str:
    """Return the schema of cleaned rows, where every column has its logical type."""
    return ", ".join(
        f"{quoted(field.name)} {SQL_TYPES[field.type]}" for field in contract.fields
    )


def accepted_schema(contract: Contract) -> str:
    """Return the schema of rows accepted under the contract's own policy."""
    return ", ".join(
        f"{quoted(field.name)} {SQL_TYPES[contract.accepted_type(field)]}"
        for field in contract.fields
    )
