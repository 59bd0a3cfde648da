"""Source profiling, synthetic data generation and data contract inference."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from wardgate import storage
from wardgate.catalog import Contract, Source
from wardgate.execution import cached, run_concurrently, materialize
from wardgate.functions.parsing import as_number
from wardgate.functions.sql import alias_columns, literal, quoted
from wardgate.operators.distributions import (
    MIN_SAMPLE,
    get_numeric_value_counts,
    compute_kl_divergences,
)
from wardgate.operators.inference import infer_contracts
from wardgate.operators.profiling import (
    COLUMN_KEYS,
    build_column_profiles,
    top_values,
    value_counts,
)
from wardgate.operators.rows import union_all, with_missing_as_null
from wardgate.operators.synthesis import (
    DEFAULT_MULTIPLIER,
    DEFAULT_SEED,
    SynthesisSpec,
    KeyFormat,
    infer_logical_type,
    build_value_pools,
    infer_key_formats,
    synthesize,
)
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV

Extracts = Sequence[tuple[Source, DataFrame]]

SIMILARITY_SCHEMA = """
    source_id string, column_name string, kind string, real_rows bigint, synthetic_rows bigint,
    kl_divergence double"""

# All-null placeholder column used to count rows after unpivoting, even if a table has no numeric columns.
_ROW_COUNTER = "_rows"


def write_synthetic(df: DataFrame, source_id: str, output_root: str) -> DataFrame:
    """Write a synthetic table as gzip CSV and read it back. Its parent folder can be used as a data directory."""
    path = f"{JobFolders(output_root, source_id).of('synthetic')}.csv"
    CSV.gzipped().write(df, path, "overwrite")
    return CSV.read(df.sparkSession, path, df.schema)


def profile_and_synthesize(
    spark: SparkSession,
    extracts: Extracts,
    output_root: str,
    multiplier: int = DEFAULT_MULTIPLIER,
    seed: int = DEFAULT_SEED,
) -> list[dict[str, Any]]:
    """Write a profile and a synthetic table for each source, plus one real-versus-synthetic similarity report.

    Returns the report entries, one per column.
    """
    tables = {source.source_id: with_missing_as_null(raw) for source, raw in extracts}
    counts_df = materialize(value_counts(tables), "value-counts", dense=True)
    keys = [(source.source_id, source.key) for source, _ in extracts]
    profiles_df, key_formats = run_concurrently(
        spark,
        [
            lambda: materialize(build_column_profiles(counts_df, tables), "profiles"),
            lambda: infer_key_formats(_filter_by_columns(counts_df, keys)),
        ],
    )
    by_column = {
        (profile.source_id, profile.column_name): profile
        for profile in profiles_df.collect()
    }
    profiles = {
        source_id: [by_column[source_id, name] for name in tables[source_id].columns]
        for source_id in tables
    }
    specs = [
        _build_blueprint(
            source,
            profiles[source.source_id],
            key_formats.get(source.source_id, KeyFormat()),
            multiplier,
        )
        for source, _ in extracts
    ]
    synthetic_tables, _ = run_concurrently(
        spark,
        [
            lambda: _write_synthetic_tables(counts_df, specs, seed, output_root),
            lambda: _write_profiles(
                spark, profiles, top_values(counts_df, profiles_df), output_root
            ),
        ],
    )
    entries = _compare_with_synthetic(counts_df, synthetic_tables, profiles)
    report = {
        "generated_at": datetime.now(UTC),
        "multiplier": multiplier,
        "seed": seed,
        "columns": entries,
    }
    storage.write_document(
        spark, JobFolders(output_root, "similarity_report").summary, report
    )
    return entries


def _filter_by_columns(
    counts_df: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    predicates = [
        f"source_id = {literal(source_id)} AND column_name = {literal(name)}"
        for source_id, name in columns
    ]
    return counts_df.where(" OR ".join(predicates) or "FALSE")


def _build_blueprint(
    source: Source, profiles: Sequence[Row], key_format: KeyFormat, multiplier: int
) -> SynthesisSpec:
    return SynthesisSpec(
        source.source_id,
        profiles[0].row_count * max(multiplier, 1),
        source.key,
        key_format,
        types={
            profile.column_name: infer_logical_type(profile) for profile in profiles
        },
        deviations={profile.column_name: profile.std_value for profile in profiles},
    )


def _write_synthetic_tables(
    counts_df: DataFrame, specs: Sequence[SynthesisSpec], seed: int, output_root: str
) -> dict[str, DataFrame]:
    spark = counts_df.sparkSession
    value_pools = build_value_pools(counts_df, specs)

    def write_table(spec: SynthesisSpec) -> tuple[str, DataFrame]:
        synthetic_df = synthesize(spark, spec, value_pools, seed)
        return spec.source_id, write_synthetic(
            synthetic_df, spec.source_id, output_root
        )

    return dict(run_concurrently(spark, [partial(write_table, spec) for spec in specs]))


def _write_profiles(
    spark: SparkSession,
    profiles: Mapping[str, Sequence[Row]],
    top_values_df: DataFrame,
    output_root: str,
) -> None:
    fractions = defaultdict(dict)
    for row in sorted(top_values_df.collect(), key=lambda row: row.value_rank):
        fractions[row.source_id, row.column_name][row.value_text] = row.fraction
    for source_id, columns in profiles.items():
        document = {
            "row_count": columns[0].row_count,
            "column_count": len(columns),
            "columns": {
                col.column_name: _describe(col, fractions[source_id, col.column_name])
                for col in columns
            },
        }
        storage.write_document(
            spark, f"{JobFolders(output_root, source_id).of('profiles')}.json", document
        )


def _describe(profile: Row, fractions: Mapping[str, float]) -> dict[str, Any]:
    base_stats = {
        name: profile[name] for name in ("null_fraction", "unique_count", "kind")
    }
    base_stats["type"] = infer_logical_type(profile)
    if profile.kind == "numeric":
        return {
            **base_stats,
            **{
                name: profile[f"{name}_value"] for name in ("mean", "std", "min", "max")
            },
        }
    return {**base_stats, "top_values": fractions}


def _unpivot_numeric_columns(
    df: DataFrame, source_id: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value. Values with added noise rarely repeat, so grouping would only add a shuffle."""
    dtypes = dict(df.dtypes)
    numeric_exprs = {
        name: (
            as_number(quoted(name))
            if dtypes[name] == "string"
            else f"double({quoted(name)})"
        )
        for name in columns
        if dtypes[name] != "timestamp"
    }
    wide_df = df.selectExpr(
        *alias_columns({_ROW_COUNTER: "double(NULL)", **numeric_exprs})
    )
    long_df = wide_df.unpivot([], None, "column_name", "number")
    return long_df.selectExpr(f"{literal(source_id)} AS source_id", "*", "1L AS weight")


def _compare_with_synthetic(
    real_counts_df: DataFrame,
    synthetic_tables: Mapping[str, DataFrame],
    profiles: Mapping[str, Sequence[Row]],
) -> list[dict[str, Any]]:
    """Compare real and synthetic row counts and numeric distributions, scanning the synthetic tables once."""
    columns = [
        profile for source_profiles in profiles.values() for profile in source_profiles
    ]
    comparable_columns = [
        (col.source_id, col.column_name)
        for col in columns
        if col.number_count >= MIN_SAMPLE
    ]
    synthetic_df = union_all(
        _unpivot_numeric_columns(
            df,
            source_id,
            [name for table_id, name in comparable_columns if table_id == source_id],
        )
        for source_id, df in synthetic_tables.items()
    )
    real_df = get_numeric_value_counts(
        _filter_by_columns(real_counts_df, comparable_columns)
    )
    labeled_dfs = [
        real_df.selectExpr("*", "TRUE AS is_base"),
        synthetic_df.selectExpr("*", "FALSE AS is_base"),
    ]
    with cached(union_all(labeled_dfs)) as values_df:
        row_counts = dict(
            values_df.where(f"column_name = '{_ROW_COUNTER}'")
            .groupBy("source_id")
            .count()
            .collect()
        )
        divergence_rows = compute_kl_divergences(
            values_df.where("number IS NOT NULL"), COLUMN_KEYS
        ).collect()
    divergences = {
        (row.source_id, row.column_name): row.kl_divergence for row in divergence_rows
    }
    return [
        {
            "source_id": profile.source_id,
            "column_name": profile.column_name,
            "kind": profile.kind,
            "real_rows": profile.row_count,
            "synthetic_rows": row_counts.get(profile.source_id, 0),
            "kl_divergence": divergences.get((profile.source_id, profile.column_name)),
        }
        for profile in columns
    ]


def propose_contracts(
    spark: SparkSession, extracts: Extracts, output_root: str
) -> dict[str, Contract]:
    """Infer a contract for each source, and write them as a contracts file that a catalog can use."""
    contracts = infer_contracts(
        {source.source_id: with_missing_as_null(raw) for source, raw in extracts}
    )
    document = {
        contract.contract_id: contract.to_document() for contract in contracts.values()
    }
    storage.write_document(spark, f"{output_root}/proposed/contracts.json", document)
    return contracts
