"""Reference DuckDB SQL statements that the named queries are tested against.

Each statement is a `.sql` file next to its query. The `terms` folder holds shared definitions: views,
referenced by name, and single-argument macros, called like `@time(column)`.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_TERMS_DIR = _PLANS_DIR / "terms"


def load_statements() -> dict[str, str]:
    """Return the standalone reference SQL of each query that has one, keyed by query name."""
    files = [
        file for file in sorted(_PLANS_DIR.glob("*/*.sql")) if file.parent != _TERMS_DIR
    ]
    return {file.stem: build_standalone_sql(_read_sql(file)) for file in files}


def build_standalone_sql(statement: str) -> str:
    """Inline the views and macros that a statement uses, producing one SELECT over the raw tables."""
    view_definitions = {file.stem: _read_sql(file) for file in _TERMS_DIR.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in view_definitions and token not in ctes:
                add_referenced_views(view_definitions[token])
                ctes[token] = f"{token} AS MATERIALIZED (\n{view_definitions[token]}\n)"

    add_referenced_views(statement)
    with_clause = "WITH " + ",\n".join(ctes.values()) if ctes else ""
    return _expand_macros(f"{with_clause}\nSELECT * FROM (\n{statement}\n)")


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match[str]) -> str:
        return _expand_macros(
            _read_sql(_TERMS_DIR / "macros" / f"{match[1]}.sql").replace("$1", match[2])
        )

    return re.sub(r"@(\w+)\(([\w.]*|COLUMNS\(\*\))\)", expand_call, sql)


def _read_sql(path: Path) -> str:
    return re.sub(r"(?m)^--.*\n", "", path.read_text(encoding="utf-8")).strip()
