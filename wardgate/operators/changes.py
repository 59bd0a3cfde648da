"""Derive record states and diffs from change log entries."""

from pyspark.sql import DataFrame

from wardgate.catalog import Contract
from wardgate.functions.parsing import as_read, cleaned
from wardgate.functions.sql import alias_columns, literal, named_struct, quoted
from wardgate.operators.rows import aggregate, greatest_per_key, filter_without_pushdown
from wardgate.operators.rules import (
    checked_value_expr,
    build_contract_rules,
    error_labels_expr,
)
from wardgate.sources.change_logs import IS_VALID_OPERATION

# Predicates on the output of `validate_after_images`.
IS_USABLE = f"{IS_VALID_OPERATION} AND record_id IS NOT NULL AND (operation = 'DELETE' OR after_errors <=> '')"
IS_QUARANTINED = (
    "coalesce(operation IN ('INSERT', 'UPDATE') AND after_errors != '', FALSE)"
)


def validate_after_images(entries: DataFrame, contract: Contract) -> DataFrame:
    """Validate after images against the contract, adding `after_errors` and `state`.

    `after_errors` lists the violations: it is empty for a valid image and null if there is no image.
    `state` is the record after the entry is applied: the cleaned image, or null for a DELETE.
    Columns missing from the image schema are set to null and do not fail validation.
    """
    image_columns = entries.schema["after"].dataType.names
    aliases = {name: f"_after_{i}" for i, name in enumerate(contract.columns)}
    raw_exprs = {
        name: f"after.{quoted(name)}" if name in image_columns else "string(NULL)"
        for name in aliases
    }
    values = {
        aliases[field.name]: checked_value_expr(raw_exprs[field.name], field, contract)
        for field in contract.fields
    }
    rules = build_contract_rules(
        contract,
        {name: alias for name, alias in aliases.items() if name in image_columns},
    )
    state = {
        field.name: (
            aliases[field.name]
            if contract.coerces
            else cleaned(aliases[field.name], field)
        )
        for field in contract.fields
    }
    return entries.selectExpr("*", *alias_columns(values)).selectExpr(
        *entries.columns,
        f"IF(after IS NULL, NULL, {error_labels_expr(rules)}) AS after_errors",
        f"IF(operation = 'DELETE', NULL, {named_struct(state)}) AS state",
    )


def get_logged_states(entries: DataFrame, contract: Contract) -> DataFrame:
    """Return `record_id`, `log_offset`, `changed_at` and the resulting `state` per usable entry, keeping duplicates."""
    usable_df = filter_without_pushdown(
        validate_after_images(entries, contract), IS_USABLE
    )
    return usable_df.selectExpr("record_id", "log_offset", "changed_at", "state")


def final_states(states: DataFrame) -> DataFrame:
    """Return each record's latest `log_offset` and `state`. Null offsets (e.g. an initial load) rank as oldest."""
    return greatest_per_key(
        states.selectExpr("record_id", "log_offset", "state"),
        ["record_id"],
        ["log_offset"],
    )


def find_state_mismatches(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return the records whose final states differ between two logs, with `left_offset` and `right_offset`."""
    sides = [
        final_states(states).toDF("record_id", f"{side}_offset", f"{side}_state")
        for side, states in (("left", left), ("right", right))
    ]
    finding = f"""
        CASE WHEN right_offset IS NULL THEN {literal(f"only_{left_name}")}
             WHEN left_offset IS NULL THEN {literal(f"only_{right_name}")}
             WHEN (left_state IS NULL) != (right_state IS NULL) THEN 'delete_differs'
             WHEN left_state != right_state THEN 'values_differ' END"""
    joined_df = sides[0].join(sides[1], "record_id", "full")
    findings = joined_df.selectExpr(
        "record_id", f"{finding} AS finding", "left_offset", "right_offset"
    )
    return findings.where("finding IS NOT NULL")


def compute_net_changes(entries: DataFrame) -> DataFrame:
    """Compact each record's entries into at most one net change, from its first before image to its last after image."""
    valid_df = entries.where(f"{IS_VALID_OPERATION} AND record_id IS NOT NULL")
    first_last_df = aggregate(
        valid_df,
        ["record_id"],
        opening="min(struct(log_offset, operation IN ('UPDATE', 'DELETE') AS present, before AS image))",
        closing="max(struct(log_offset, operation != 'DELETE' AS present, after AS image))",
    )
    # Only the count needs deduplication. Compute it separately so the images are shuffled once, not twice.
    summary_df = first_last_df.join(
        aggregate(valid_df, ["record_id"], entry_count="count(DISTINCT log_offset)"),
        "record_id",
    )
    return summary_df.where("opening.present OR closing.present").selectExpr(
        "record_id",
        """CASE WHEN NOT opening.present THEN 'INSERT' WHEN NOT closing.present THEN 'DELETE'
                ELSE 'UPDATE' END AS net_operation""",
        "opening.log_offset AS first_offset",
        "closing.log_offset AS last_offset",
        "entry_count",
        "IF(opening.present, opening.image, NULL) AS before",
        "IF(closing.present, closing.image, NULL) AS after",
    )


def changed_columns(entries: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per UPDATE entry and column whose cleaned value differs between the before and after images.

    Equal raw strings stay equal after cleaning, so only the few that differ are cleaned and shuffled.
    """
    updates = filter_without_pushdown(
        entries.where("operation = 'UPDATE'"),
        "before IS NOT NULL AND after IS NOT NULL",
    )
    value_pairs = [
        named_struct(
            {
                "column_name": literal(name),
                "old": f"before.{quoted(name)}",
                "new": f"after.{quoted(name)}",
            }
        )
        for name in contract.columns
    ]
    unpivoted_df = updates.selectExpr(
        "log_offset",
        "record_id",
        "changed_at",
        f"inline(array({', '.join(value_pairs)}))",
    )
    raw_diffs = unpivoted_df.where("NOT old <=> new").distinct()
    when_clauses = [
        f"WHEN {literal(field.name)} THEN {_change_type_expr(cleaned('old', field), cleaned('new', field))}"
        for field in contract.fields
    ]
    changes = raw_diffs.selectExpr(
        "log_offset",
        "column_name",
        "record_id",
        "changed_at",
        f"{as_read('old')} AS old_value",
        f"{as_read('new')} AS new_value",
        f"CASE column_name {' '.join(when_clauses)} END AS change_kind",
    )
    return filter_without_pushdown(changes, "change_kind IS NOT NULL")


def _change_type_expr(old: str, new: str) -> str:
    case_expr = "CASE WHEN a <=> b THEN NULL WHEN a IS NULL THEN 'filled' WHEN b IS NULL THEN 'cleared' ELSE 'changed' END"
    return f"zip_with(array({old}), array({new}), (a, b) -> {case_expr})[0]"
