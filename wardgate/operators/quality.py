"""Data quality reports. The count-based summaries scan a source once and shuffle only aggregated counts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.catalog import Contract, Policy, Source, UnitRule
from wardgate.execution import materialize
from wardgate.functions.lineage import serialize_key
from wardgate.functions.parsing import as_read, cleaned, is_missing, trimmed
from wardgate.functions.sql import literal, literals, named_struct, quoted
from wardgate.operators.rows import aggregate, union_all, filter_without_pushdown
from wardgate.operators.rules import allowed_units_expr, error_count
from wardgate.operators.validation import IS_ACCEPTED, IS_FAILED, clean, validate


def _aggregate_report_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Build one report row per spec, which maps column names to constants or global aggregates."""
    return aggregate(
        df, [], lines=f"array({', '.join(map(named_struct, row_specs))})"
    ).selectExpr("inline_outer(lines)")


def summarize_violations(raw: DataFrame, contract: Contract) -> DataFrame:
    """Count each rule's violations and the rows for which it is the only cause of failure."""
    validated = validate(raw, contract)
    row_specs = [
        {
            "column_name": literal(rule.column),
            "error_type": literal(rule.error_type),
            "violation_count": f"count_if({rule.broken})",
            "row_share": f"try_divide(count_if({rule.broken}), count(*))",
            "sole_cause_count": f"count_if(_error_count = 1 AND {rule.broken})",
        }
        for rule in validated.rules
    ]
    return filter_without_pushdown(
        _aggregate_report_rows(validated.rows, row_specs), "violation_count > 0"
    )


def compare_policy_outcomes(raw: DataFrame, contract: Contract) -> DataFrame:
    """Compare row routing under each policy, using the contract's policy as the baseline."""
    coerced = validate(raw, contract.under(Policy.AUTO_COERCE)).rows
    raw_columns = [
        f"_raw.{quoted(name)}" for name in contract.columns if name in raw.columns
    ]
    validated = validate(
        coerced.selectExpr(*raw_columns, "_error_count AS _coerced_errors"),
        contract.under(Policy.QUARANTINE),
        carry=["_coerced_errors"],
    )
    error_columns = {
        policy: "_coerced_errors" if policy is Policy.AUTO_COERCE else "_error_count"
        for policy in Policy
    }
    baseline_errors = error_columns[contract.policy]
    row_specs = [
        {
            "policy": literal(policy),
            "accepted_rows": f"count_if({policy_errors} = 0)",
            "quarantined_rows": (
                "0L" if policy is Policy.REJECT else f"count_if({policy_errors} > 0)"
            ),
            "rejected_rows": (
                f"count_if({policy_errors} > 0)" if policy is Policy.REJECT else "0L"
            ),
            "violation_count": f"coalesce(sum({policy_errors}), 0)",
            "newly_accepted": f"count_if({policy_errors} = 0 AND {baseline_errors} > 0)",
            "newly_failed": f"count_if({policy_errors} > 0 AND {baseline_errors} = 0)",
        }
        for policy, policy_errors in error_columns.items()
    ]
    return _aggregate_report_rows(validated.rows, row_specs)


def summarize_coercion_effects(raw: DataFrame, contract: Contract) -> DataFrame:
    """Count the effects of cleaning on each column, including values silently nulled in accepted rows."""
    validated = validate(raw, contract.under(Policy.AUTO_COERCE))
    stack_args = ", ".join(
        f"{index}, {literal(field.upper)}, _raw.{quoted(field.name)}, {quoted(field.name)} IS NULL"
        for index, field in enumerate(contract.fields)
    )
    unpivoted = validated.rows.selectExpr(
        "_error_count",
        f"stack({len(contract.fields)}, {stack_args}) AS (place, is_recased, text, is_null)",
    )
    is_present = f"NOT {is_missing('text')}"
    conditions = {
        "missing_count": f"is_null AND {is_missing('text')}",
        "trimmed_count": f"{trimmed('text')} != text AND {is_present}",
        "recased_count": f"is_recased AND upper(text) != text AND {is_present}",
        "nulled_count": f"is_null AND {is_present}",
        "silent_loss_count": f"is_null AND {IS_ACCEPTED} AND {is_present}",
    }
    count_exprs = {
        name: f"count(*) FILTER (WHERE {condition})"
        for name, condition in conditions.items()
    }
    columns_df = raw.sparkSession.sql(
        f"SELECT posexplode(array({literals(contract.columns)})) AS (place, column_name)"
    )
    return (
        columns_df.join(aggregate(unpivoted, ["place"], **count_exprs), "place", "left")
        .drop("place")
        .fillna(0)
    )


def summarize_unit_usage(raw: DataFrame, units: UnitRule) -> DataFrame:
    """Count each raw (measurement, unit) pair and report its status under the unit rule."""
    measurement = quoted(units.by)
    unit = quoted(units.column)
    pair_counts = aggregate(
        raw,
        [f"{as_read(name)} AS {name}" for name in (measurement, unit)],
        row_count="count(*)",
    )
    allowed_units = allowed_units_expr(units, measurement)
    status_expr = f"""
        CASE WHEN {measurement} IS NULL OR {unit} IS NULL THEN 'skipped' WHEN {allowed_units} IS NULL THEN 'unchecked'
             WHEN array_contains({allowed_units}, {unit}) THEN 'valid' ELSE 'invalid' END"""
    return pair_counts.selectExpr(
        measurement,
        unit,
        f"array_join({allowed_units}, '|') AS expected_unit",
        f"{status_expr} AS status",
        "row_count",
    )


def daily_scorecard(raw: DataFrame, source: Source) -> DataFrame:
    """Report each update day's failure rate, the prior seven days' rate, and the column with the most violations."""
    validated = validate(raw, source.contract)
    columns = sorted({rule.column for rule in validated.rules})
    violation_counts = [
        f"sum(IF({IS_FAILED}, {error_count([rule for rule in validated.rules if rule.column == column])}, 0))"
        for column in columns
    ]
    rank_structs = [
        named_struct({"rank": f"-{count}", "name": literal(name)})
        for name, count in zip(columns, violation_counts)
    ]
    daily_stats = aggregate(
        validated.rows,
        [f"to_date({validated.time_value(source.version_column)}) AS update_day"],
        row_count="count(*)",
        quarantined_rows=f"count_if({IS_FAILED})",
        worst=f"array_min(array({', '.join(rank_structs)}))",
    )
    # The window input has only one row per day. Null dates go in a separate partition.
    week_window = "OVER (PARTITION BY update_day IS NULL ORDER BY update_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    return daily_stats.selectExpr(
        "update_day",
        "row_count",
        "quarantined_rows",
        "quarantined_rows / row_count AS failure_rate",
        f"IF(update_day IS NULL, NULL, sum(quarantined_rows) {week_window} / sum(row_count) {week_window}) AS prior_week_rate",
        "IF(quarantined_rows > 0, worst.name, NULL) AS worst_column",
    )


def repeated_keys(extracts: Sequence[tuple[Source, DataFrame]]) -> DataFrame:
    """Classify duplicate keys as 'resent' (identical rows), 'versioned', or 'conflict' (tied latest versions).

    Duplicates are detected from the key columns alone; only their rows are then cleaned and compared.
    """
    keys = union_all(
        raw.selectExpr(
            f"{literal(source.source_id)} AS source_id",
            f"{_cleaned_key_expr(source)} AS row_key",
        )
        for source, raw in extracts
    )
    key_counts = aggregate(keys, ["source_id", "row_key"], row_count="count(row_key)")
    duplicate_keys = materialize(key_counts.where("row_count > 1"), "repeated-keys")
    versions = union_all(
        _get_row_versions(source, raw, duplicate_keys) for source, raw in extracts
    )
    counts_by_timestamp = aggregate(
        versions,
        ["source_id", "row_key", "updated_at"],
        copies="sum(copies)",
        versions="count(*)",
    )
    return aggregate(
        counts_by_timestamp,
        ["source_id", "row_key"],
        row_count="sum(copies)",
        version_count="sum(versions)",
        latest_updated_at="max(updated_at)",
        finding="""
            CASE WHEN sum(versions) = 1 THEN 'resent'
                 WHEN max(updated_at) FILTER (WHERE versions > 1) <=> max(updated_at) THEN 'conflict'
                 ELSE 'versioned' END""",
    )


def _cleaned_key_expr(source: Source) -> str:
    return serialize_key(
        cleaned(quoted(name), source.contract.field(name))
        for name in source.key_columns
    )


def _get_row_versions(
    source: Source, raw: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    source_id = literal(source.source_id)
    source_keys = duplicate_keys.where(f"source_id = {source_id}").selectExpr(
        "row_key AS _wanted"
    )
    cleaned_df = clean(
        raw.join(
            source_keys, F.expr(f"{_cleaned_key_expr(source)} = _wanted"), "left_semi"
        ),
        source.contract,
    )
    return aggregate(
        cleaned_df, list(map(quoted, cleaned_df.columns)), _copies="count(*)"
    ).selectExpr(
        f"{source_id} AS source_id",
        f"{serialize_key(map(quoted, source.key_columns))} AS row_key",
        f"{quoted(source.version_column)} AS updated_at",
        "_copies AS copies",
    )
