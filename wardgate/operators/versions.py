"""Deduplicate records to their latest version and diff two full extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardgate.catalog import Source
from wardgate.execution import summarize
from wardgate.functions.lineage import serialize_key
from wardgate.functions.sql import concat_matching_labels, literal, named_struct, quoted
from wardgate.operators.rows import aggregate, greatest_per_key, filter_without_pushdown
from wardgate.operators.validation import IS_ACCEPTED, validate


def get_current_rows(
    raw_df: DataFrame, source: Source, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid row for each key, cleaned. Ties are broken by the greatest values in column order.

    If `columns` is given, only those and the key columns are returned. Later columns cannot affect the
    returned values, so they are pruned before the shuffle.
    """
    all_columns = source.contract.columns
    output_columns = (
        all_columns
        if columns is None
        else list(dict.fromkeys([*source.key_columns, *columns]))
    )
    ranking_columns = dict.fromkeys(
        [
            *all_columns[: max(map(all_columns.index, output_columns)) + 1],
            source.version_column,
        ]
    )
    versions_df = (
        validate(raw_df, source.contract)
        .cleaned()
        .selectExpr(*map(quoted, ranking_columns))
    )
    return greatest_per_key(
        versions_df, source.key_columns, [source.version_column]
    ).selectExpr(*map(quoted, output_columns))


def get_extract_states(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return each `record_id` in an extract with its latest valid row as `state`, or null if it has none.

    A record whose rows all fail validation is still in the extract and must not be treated as deleted.
    """
    validation = validate(raw_df, source.contract)
    columns = source.contract.columns
    version_struct = named_struct(
        {
            name: validation.cleaned_value(name)
            for name in [source.version_column, *columns]
        }
    )
    versions_df = validation.rows.selectExpr(
        f"{serialize_key(map(validation.cleaned_value, source.key_columns))} AS record_id",
        f"IF({IS_ACCEPTED}, {version_struct}, NULL) AS version",
    )
    latest_df = aggregate(versions_df, ["record_id"], version="max(version)").where(
        "record_id IS NOT NULL"
    )
    state_struct = named_struct({name: f"version.{quoted(name)}" for name in columns})
    return latest_df.selectExpr(
        "record_id", f"IF(version IS NOT NULL, {state_struct}, NULL) AS state"
    )


def join_states(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join two state tables to produce `before`, `after`, `still_listed` and `changed_columns`.

    `changed_columns` lists which of `columns` differ, and is null unless both states exist and differ.
    """
    joined_df = old_df.selectExpr("record_id", "state AS before").join(
        new_df.selectExpr("record_id", "state AS after", "TRUE AS listed"),
        "record_id",
        "full",
    )
    changed_expr = concat_matching_labels(
        {
            name: f"NOT before.{quoted(name)} <=> after.{quoted(name)}"
            for name in columns
        }
    )
    return joined_df.selectExpr(
        "record_id",
        "before",
        "after",
        "listed IS NOT NULL AS still_listed",
        f"nullif(IF(before IS NULL OR after IS NULL, '', {changed_expr}), '') AS changed_columns",
    )


def diff_extracts(
    old_raw_df: DataFrame, new_raw_df: DataFrame, source: Source
) -> DataFrame:
    """Return the INSERT, UPDATE and DELETE changes between two extracts, with cleaned before and after images."""
    joined_df = join_states(
        get_extract_states(old_raw_df, source),
        get_extract_states(new_raw_df, source),
        source.contract.columns,
    )
    operation_expr = """
        CASE WHEN before IS NULL AND after IS NOT NULL THEN 'INSERT'
             WHEN changed_columns IS NOT NULL THEN 'UPDATE'
             WHEN before IS NOT NULL AND NOT still_listed THEN 'DELETE' END"""
    changes_df = joined_df.selectExpr(
        "record_id",
        f"{operation_expr} AS operation",
        "changed_columns",
        "before",
        "after",
    )
    return filter_without_pushdown(changes_df, "operation IS NOT NULL")


def find_changes_missed_by_watermark(
    old_raw_df: DataFrame, new_raw_df: DataFrame, source: Source
) -> DataFrame:
    """Return the changes between two extracts that watermark-based CDC would miss, with the reason for each."""
    watermark_column = quoted(source.watermark_column)
    watermark = summarize(
        validate(old_raw_df, source.contract).cleaned(),
        latest=f"unix_micros(max({watermark_column}))",
    )
    reason_expr = f"""
        CASE WHEN operation = 'DELETE' THEN 'deleted'
             WHEN operation = 'INSERT' THEN 'backdated_insert'
             WHEN before.{watermark_column} <=> after.{watermark_column} THEN 'silent_update'
             ELSE 'backdated_update' END"""
    changes_df = diff_extracts(old_raw_df, new_raw_df, source)
    is_missed = f"operation = 'DELETE' OR unix_micros(after.{watermark_column}) <= {literal(watermark['latest'])}"
    return changes_df.where(is_missed).selectExpr(
        "record_id",
        f"{reason_expr} AS reason",
        f"before.{watermark_column} AS old_updated_at",
        f"after.{watermark_column} AS new_updated_at",
    )


def find_replica_mismatches(
    replica_df: DataFrame, raw_df: DataFrame, source: Source
) -> DataFrame:
    """Reconcile a replica (`record_id` and `state`) against a fresh extract and return the mismatched records."""
    value_columns = [
        name for name in source.contract.columns if name not in source.key_columns
    ]
    finding_expr = """
        CASE WHEN before IS NULL AND after IS NOT NULL THEN 'not_in_replica'
             WHEN changed_columns IS NOT NULL THEN 'values_differ'
             WHEN before IS NOT NULL AND after IS NULL
             THEN IF(still_listed, 'quarantined_in_source', 'not_in_source') END"""
    findings_df = join_states(
        replica_df, get_extract_states(raw_df, source), value_columns
    ).selectExpr(
        "record_id",
        f"{finding_expr} AS finding",
        "changed_columns AS differing_columns",
    )
    return filter_without_pushdown(findings_df, "finding IS NOT NULL")
