"""Build SQL expressions with safely escaped identifiers and literals."""

from collections.abc import Iterable, Mapping
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | datetime | None) -> str:
    """Convert a Python value to a SQL literal, mapping int to bigint and float to double."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"double('{value!r}')"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
    # Escape ${...} to prevent Spark's variable substitution.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str | int | float | datetime]) -> str:
    return ", ".join(map(literal, values))


def is_in(value: str, choices: Iterable[str]) -> str:
    in_list = literals(choices)
    return f"{value} IN ({in_list})" if in_list else "FALSE"


def named_struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, evaluating it once regardless of how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of column names to expressions."""
    return [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]


def flatten_struct(
    struct: str, field_names: Iterable[str], prefix: str = ""
) -> list[str]:
    """Build `selectExpr` arguments that flatten struct fields into top-level columns."""
    return alias_columns(
        {prefix + name: f"{struct}.{quoted(name)}" for name in field_names}
    )


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the labels whose condition is true, comma-separated and in order, or an empty string if none match."""
    labels = [
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([literal(','), *labels])})"


def explode_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build a generator expression that emits one row per label whose condition is true."""
    labels = [
        f"IF({condition}, array({literal(label)}), array())"
        for label, condition in conditions.items()
    ]
    return f"explode(concat({', '.join(labels)}))"
