"""Generate synthetic tables and change feeds for load tests.

Columns are sampled independently from the real values, which preserves each column's distribution but not
the correlations between columns. String values are copied verbatim: this is not anonymization.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from wardgate.catalog import LogicalType, Source
from wardgate.execution import cached, summarize
from wardgate.functions.draws import random_below, random_normal, random_uniform
from wardgate.functions.sql import alias_columns, literal, named_struct, quoted
from wardgate.operators.profiling import (
    key_shapes,
    get_dominant_key_formats,
    value_counts,
)
from wardgate.operators.value_pools import (
    ColumnId,
    ValuePool,
    sample_from_pools,
    value_pools,
)

DEFAULT_SEED = 42
DEFAULT_MULTIPLIER = 2

# Gaussian noise for sampled numbers, as a fraction of the column's stddev, and maximum jitter for sampled timestamps.
NOISE_FRACTION = 0.05
JITTER_SECONDS = 3600

# Column name substrings that indicate a timestamp when no contract declares the type.
TIME_NAME_HINTS = ("time", "timestamp", "datetime", "date", "_at")

# Fractions of inserts and updates in a synthetic change feed; the rest are deletes.
INSERT_FRACTION = 0.6
UPDATE_FRACTION = 0.3


@dataclass(frozen=True)
class KeyFormat:
    """Format of generated keys: a prefix and a zero-padded number. Longer numbers are not truncated."""

    prefix: str = "ID"
    digit_width: int = 7

    def key(self, number_expr: str) -> str:
        digits = f"string({number_expr})"
        return f"concat({literal(self.prefix)}, lpad({digits}, greatest({self.digit_width}, length({digits})), '0'))"


@dataclass(frozen=True)
class SynthesisSpec:
    """Synthesis settings for one source, including all column `types` and the observed stddev of numeric columns."""

    source_id: str
    row_count: int
    key: str
    key_shape: KeyFormat
    types: Mapping[str, LogicalType]
    deviations: Mapping[str, float | None]


def infer_key_formats(key_counts_df: DataFrame) -> dict[str, KeyFormat]:
    """Return the most common key format for each source that has one."""
    formats = get_dominant_key_formats(key_shapes(key_counts_df)).collect()
    return {
        source_id: KeyFormat(dominant.prefix, dominant.digit_width)
        for source_id, dominant in formats
        if dominant
    }


def infer_logical_type(profile: Row) -> LogicalType:
    """Infer the logical type of a raw string column from its name and profile."""
    if any(hint in profile.column_name.lower() for hint in TIME_NAME_HINTS):
        return LogicalType.DATETIME
    if profile.kind == "numeric":
        return LogicalType.INT if profile.all_whole else LogicalType.FLOAT
    return LogicalType.STR


def build_value_pools(
    counts_df: DataFrame, specs: Sequence[SynthesisSpec]
) -> dict[ColumnId, ValuePool]:
    """Build the value pools for all non-key columns in `specs` in a single job."""
    types = {
        (spec.source_id, name): logical_type
        for spec in specs
        for name, logical_type in spec.types.items()
        if name != spec.key
    }
    return value_pools(counts_df, types, max(spec.row_count for spec in specs))


def synthesize(
    spark: SparkSession,
    spec: SynthesisSpec,
    pools: Mapping[ColumnId, ValuePool],
    seed: int,
) -> DataFrame:
    """Generate a synthetic table. The output is deterministic given the real value counts and the seed."""
    column_pools = {
        name: pools[spec.source_id, name] for name in spec.types if name != spec.key
    }
    sampled_df = sample_from_pools(spark, column_pools, spec.row_count, seed)
    return sampled_df.selectExpr(
        *alias_columns(
            {name: _synthetic_value_expr(name, spec, seed) for name in spec.types}
        )
    )


def _synthetic_value_expr(name: str, spec: SynthesisSpec, seed: int) -> str:
    if name == spec.key:
        return spec.key_shape.key("_row")
    sampled_expr = quoted(name)
    # Round because the last digits of a stddev depend on summation order and must not affect the output.
    noise_stddev = literal(
        float(f"{NOISE_FRACTION * (spec.deviations.get(name) or 0.0):.6g}")
    )
    noisy_expr = f"{sampled_expr} + {noise_stddev} * {random_normal(seed, f'{name}/noise', '_row')}"
    jitter_expr = random_below(JITTER_SECONDS, seed, f"{name}/jitter", "_row")
    return {
        LogicalType.STR: sampled_expr,
        LogicalType.BOOL: f"boolean({sampled_expr})",
        LogicalType.INT: f"bigint(rint({noisy_expr}))",
        LogicalType.FLOAT: noisy_expr,
        LogicalType.DATETIME: f"timestamp_micros(unix_micros({sampled_expr}) + 1000000 * {jitter_expr})",
    }[spec.types[name]]


def synthesize_like(
    df: DataFrame,
    source: Source,
    multiplier: int = DEFAULT_MULTIPLIER,
    seed: int = DEFAULT_SEED,
    key_shape: KeyFormat | None = None,
) -> DataFrame:
    """Generate a synthetic table with new keys and the types and distributions of a source's cleaned rows."""
    types = {field.name: field.type for field in source.contract.fields}
    numeric_columns = [
        name
        for name, dtype in types.items()
        if dtype in (LogicalType.INT, LogicalType.FLOAT)
    ]
    with cached(df):
        stddev_exprs = ", ".join(
            f"stddev_pop({quoted(name)})" for name in numeric_columns
        )
        stats = summarize(df, row_count="count(*)", deviations=f"array({stddev_exprs})")
        if key_shape is None:
            key_formats = infer_key_formats(
                value_counts({source.source_id: df.selectExpr(quoted(source.key))})
            )
            key_shape = key_formats.get(source.source_id, KeyFormat())
        stddevs = dict(zip(numeric_columns, stats["deviations"]))
        row_count = stats["row_count"] * max(multiplier, 1)
        spec = SynthesisSpec(
            source.source_id, row_count, source.key, key_shape, types, stddevs
        )
        counts_df = value_counts({source.source_id: df.drop(source.key)})
        return synthesize(
            df.sparkSession, spec, build_value_pools(counts_df, [spec]), seed
        )


def synthetic_changes(
    df: DataFrame, key: str, increments: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a change feed with one random operation for each row of a table with unique keys.

    An update adds `increments` to the corresponding columns; a delete's before image contains only the key.
    """
    rand_expr = random_uniform(seed, "operation", quoted(key))
    operation_expr = f"""
        CASE WHEN {rand_expr} < {INSERT_FRACTION} THEN 'INSERT' WHEN {rand_expr} < {INSERT_FRACTION} + {UPDATE_FRACTION} THEN 'UPDATE'
             ELSE 'DELETE' END"""
    full_row = {name: quoted(name) for name in df.columns}
    updated_row = {
        **full_row,
        **{
            name: f"{quoted(name)} + {increment}"
            for name, increment in increments.items()
        },
    }
    key_only_row = {
        name: value if name == key else "NULL" for name, value in full_row.items()
    }
    return df.selectExpr("*", f"{operation_expr} AS _operation").selectExpr(
        f"string({quoted(key)}) AS record_id",
        "_operation AS operation",
        f"CASE _operation WHEN 'UPDATE' THEN {named_struct(full_row)} WHEN 'DELETE' THEN {named_struct(key_only_row)} END"
        " AS before",
        f"CASE _operation WHEN 'INSERT' THEN {named_struct(full_row)} WHEN 'UPDATE' THEN {named_struct(updated_row)} END"
        " AS after",
    )
