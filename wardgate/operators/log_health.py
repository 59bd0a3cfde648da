"""Health checks for change logs and the CDC jobs that consume them."""

from pyspark.sql import DataFrame

from wardgate.catalog import Contract, JobKind
from wardgate.execution import summarize
from wardgate.functions.parsing import as_time, cleaned
from wardgate.functions.sql import (
    explode_matching_labels,
    concat_matching_labels,
    literal,
    is_in,
    quoted,
)
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate, union_all, filter_without_pushdown
from wardgate.sources.change_logs import IS_VALID_OPERATION, NO_OFFSET


def find_entry_defects(entries: DataFrame) -> DataFrame:
    """Return one row per entry and `defect` that prevents its conversion to a valid event."""
    defect_conditions = {
        "invalid_operation": "NOT valid",
        "no_record_id": "valid AND record_id IS NULL",
        "no_after_image": "valid AND operation != 'DELETE' AND lacks_after",
        "no_before_image": "operation IN ('UPDATE', 'DELETE') AND lacks_before",
    }
    flagged = entries.selectExpr(
        "*",
        f"{IS_VALID_OPERATION} AS valid",
        "before IS NULL AS lacks_before",
        "after IS NULL AS lacks_after",
    )
    defects = flagged.selectExpr(
        "log_offset",
        f"{explode_matching_labels(defect_conditions)} AS defect",
        "stored_operation",
        "record_id",
    )
    return defects.distinct()


def find_offset_anomalies(entries: DataFrame) -> DataFrame:
    """Find gaps and duplicates in offsets that should be consecutive."""
    offsets = OrderedRows.of(
        aggregate(entries, ["log_offset"], copies="count(*)"), [], ["log_offset"]
    )
    with_previous = offsets.with_running(
        previous=RunningAggregate("max", "log_offset")
    ).rows
    findings = with_previous.where(
        "copies > 1 OR log_offset - previous > 1"
    ).selectExpr(
        """stack(2, 'gap', previous + 1, log_offset - 1, log_offset - previous - 1,
                    'repeat', log_offset, log_offset, copies - 1)
           AS (finding, from_offset, to_offset, affected_count)"""
    )
    return findings.where("affected_count > 0")


def find_chain_breaks(entries: DataFrame, contract: Contract) -> DataFrame:
    """Return valid entries that are inconsistent with their record's previous entry, each with its `finding`.

    When an UPDATE's before image does not match the previous after image, `differing_columns` lists the columns
    whose cleaned values differ. Identical raw strings yield identical cleaned values, so they skip cleaning.
    """
    valid_entries = entries.where(
        f"{IS_VALID_OPERATION} AND record_id IS NOT NULL"
    ).selectExpr(
        "record_id",
        "log_offset",
        "operation",
        "IF(operation = 'UPDATE', before, NULL) AS before",
        "after",
    )
    previous_entry = RunningAggregate("max", "struct(log_offset, operation, after)")
    with_previous = (
        OrderedRows.of(valid_entries, ["record_id"], ["log_offset"])
        .with_running(previous=previous_entry)
        .rows
    )
    mismatch_conditions = {}
    for field in contract.fields:
        expected = f"previous.after.{quoted(field.name)}"
        actual = f"before.{quoted(field.name)}"
        mismatch_conditions[field.name] = (
            f"NOT {expected} <=> {actual} AND NOT {cleaned(expected, field)} <=> {cleaned(actual, field)}"
        )
    is_comparable = "before IS NOT NULL AND previous.after IS NOT NULL AND previous.operation != 'DELETE'"
    # Deduplicate entries: only the first occurrence is preceded by a lower offset.
    compared = with_previous.where("previous.log_offset < log_offset").selectExpr(
        "*",
        f"IF({is_comparable}, nullif({concat_matching_labels(mismatch_conditions)}, ''), NULL) AS differing_columns",
    )
    finding_expr = """
        CASE WHEN previous.operation = 'DELETE' THEN IF(operation IN ('UPDATE', 'DELETE'), 'change_after_delete', NULL)
             WHEN operation = 'INSERT' THEN 'insert_over_live'
             WHEN differing_columns IS NOT NULL THEN 'image_mismatch' END AS finding"""
    findings = compared.selectExpr(
        "log_offset",
        "record_id",
        "operation",
        "previous.log_offset AS previous_offset",
        finding_expr,
        "differing_columns",
    )
    return filter_without_pushdown(findings, "finding IS NOT NULL")


def get_resume_points(checkpoints: DataFrame) -> DataFrame:
    """Return each job and strategy's resume point from its latest checkpoint. A torn write counts as no progress."""
    latest_checkpoints = aggregate(
        checkpoints,
        ["job_id", "strategy"],
        save="max(struct(saved_at, checkpoint_id, source_id, last_offset, last_watermark))",
        save_count="count(*)",
    )
    return latest_checkpoints.selectExpr(
        "job_id",
        "strategy",
        "save.source_id",
        "save.checkpoint_id",
        "save.saved_at",
        f"""CASE WHEN save.last_offset IS NULL THEN 'torn' WHEN save.last_offset = {NO_OFFSET} THEN 'reset'
                 ELSE 'ok' END AS status""",
        f"coalesce(save.last_offset, {NO_OFFSET}) AS last_offset",
        f"IF(save.last_offset IS NULL, NULL, {as_time('save.last_watermark')}) AS last_watermark",
        "save_count",
    )


def compute_backlog(
    checkpoints: DataFrame, trigger_entries: DataFrame, wal_entries: DataFrame
) -> DataFrame:
    """Compute the pending entry count, next offset and oldest pending timestamp per trigger or log CDC job.

    Jobs are unioned with their log's entries and sorted by offset, then the following rows are aggregated. This
    scales with jobs plus entries rather than their product. Entries already consumed by all jobs are not read.
    """
    trigger_strategy = literal(JobKind.TRIGGER_CDC)
    log_strategy = literal(JobKind.LOG_CDC)
    cdc_checkpoints = checkpoints.where(
        is_in("strategy", [JobKind.TRIGGER_CDC, JobKind.LOG_CDC])
    )
    jobs = get_resume_points(cdc_checkpoints).selectExpr(
        "strategy",
        f"IF(strategy = {log_strategy}, source_id, '') AS table_name",
        "last_offset AS log_offset",
        "job_id",
    )
    min_offsets = summarize(
        jobs,
        in_trigger_log=f"min(log_offset) FILTER (WHERE strategy = {trigger_strategy})",
        in_wal=f"min(log_offset) FILTER (WHERE strategy = {log_strategy})",
    )
    logs = [
        (trigger_entries, trigger_strategy, "''", min_offsets["in_trigger_log"]),
        (wal_entries, log_strategy, "table_name", min_offsets["in_wal"]),
    ]
    pending = union_all(
        entries.where(f"log_offset > {literal(min_offset)}").selectExpr(
            f"{strategy} AS strategy",
            f"{table_expr} AS table_name",
            "log_offset",
            "changed_at",
        )
        for entries, strategy, table_expr, min_offset in logs
    )
    # An entry has a null job_id, so it sorts before a job at the same offset.
    ordered = OrderedRows.of(
        union_all([pending.distinct(), jobs]),
        ["strategy", "table_name"],
        ["log_offset", "job_id"],
    )
    totals = ordered.with_running(
        pending_entries=RunningAggregate(
            "sum", "int(job_id IS NULL)", over="following"
        ),
        next_offset=RunningAggregate(
            "min", "IF(job_id IS NULL, log_offset, NULL)", over="following"
        ),
        oldest_pending_at=RunningAggregate("min", "changed_at", over="following"),
    )
    return totals.rows.where("job_id IS NOT NULL").selectExpr(
        "job_id",
        "strategy",
        "log_offset AS resume_offset",
        "pending_entries",
        "next_offset",
        "oldest_pending_at",
    )
