"""Reports on job runs. Each takes the DataFrame returned by `sources.telemetry.read_telemetry`."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from wardgate.functions.sql import literal
from wardgate.functions.times import seconds_between
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate, join_lookup

_HAS_DURATION = "ended_at > started_at"
_DURATION_SECONDS = seconds_between("started_at", "ended_at")
_TOTAL_INGESTED = "coalesce(sum(records_ingested), 0)"
_TOTAL_FAILED = "coalesce(sum(records_failed), 0)"
_PERFORMANCE_METRICS = (
    "ingestion_latency_seconds",
    "processing_lag_seconds",
    "throughput_rps",
)

# A run is slow if it exceeds its predicted duration by more than this multiple of the job model's RMSE.
SLOW_RUN_STANDARD_ERRORS = 3
_CLOCK_TICK_SECONDS = 1e-6


def summarize_fleet(runs_df: DataFrame) -> DataFrame:
    """Return one row of totals, averages and the worst runs. A null metric counts as 0, but never ranks as worst."""
    summary_df = aggregate(
        runs_df,
        [],
        job_count="count(*)",
        total_records_read="coalesce(sum(records_read), 0)",
        total_records_ingested=_TOTAL_INGESTED,
        total_records_failed=_TOTAL_FAILED,
        **{
            f"avg_{name}": f"coalesce(avg(coalesce({name}, 0)), 0)"
            for name in _PERFORMANCE_METRICS
        },
        slowest=_worst_run_expr("ingestion_latency_seconds"),
        most_failed=_worst_run_expr("records_failed"),
    )
    return summary_df.selectExpr(
        "* EXCEPT (slowest, most_failed)",
        "slowest.job_id AS max_latency_job",
        "slowest.value AS max_latency_seconds",
        "most_failed.job_id AS max_failure_job",
        "most_failed.value AS max_failure_records",
    )


def _worst_run_expr(metric: str) -> str:
    """Return an aggregate expression for the run with the highest `metric`, breaking ties by ascending file name."""
    return f"min(struct(-{metric}, telemetry_file, job_id, {metric} AS value)) FILTER (WHERE {metric} IS NOT NULL)"


def build_run_table(runs_df: DataFrame) -> DataFrame:
    """Return one dashboard row per run, with its duration and derived throughput."""
    duration_expr = f"IF({_HAS_DURATION}, {_DURATION_SECONDS}, NULL)"
    return runs_df.selectExpr(
        "telemetry_file",
        "job_id",
        "source_id",
        "dataset_id",
        "execution_mode",
        "records_ingested",
        "records_failed",
        *_PERFORMANCE_METRICS,
        "started_at",
        "ended_at",
        f"{duration_expr} AS duration_seconds",
        f"coalesce(records_ingested / {duration_expr}, 0D) AS measured_rps",
    )


def summarize_by_job(runs_df: DataFrame) -> DataFrame:
    """Aggregate volume, failures and throughput by job. Only runs with a positive duration count as timed."""
    duration_filter = f"FILTER (WHERE {_HAS_DURATION})"
    return aggregate(
        runs_df,
        ["job_id"],
        run_count="count(*)",
        records_ingested=_TOTAL_INGESTED,
        records_failed=_TOTAL_FAILED,
        failure_rate=f"try_divide({_TOTAL_FAILED}, {_TOTAL_INGESTED} + {_TOTAL_FAILED})",
        timed_runs=f"count_if({_HAS_DURATION})",
        overall_throughput_rps=f"coalesce(sum(records_ingested) {duration_filter} / sum({_DURATION_SECONDS}) {duration_filter}, 0D)",
        mean_reported_rps="avg(throughput_rps)",
        last_started_at="max(started_at)",
    )


def compute_daily_trend(runs_df: DataFrame) -> DataFrame:
    """Compute each dataset's metrics for every day from its first run to its last. Windows process one row per day."""
    active_days_df = aggregate(
        runs_df.where("started_at IS NOT NULL"),
        ["dataset_id", "to_date(started_at) AS active_day"],
        run_count="count(*)",
        unfinished_runs="count_if(ended_at IS NULL)",
        records_ingested=_TOTAL_INGESTED,
        records_failed=_TOTAL_FAILED,
        max_lag_seconds="max(processing_lag_seconds)",
    )
    next_active_day = (
        "lead(active_day) OVER (PARTITION BY dataset_id ORDER BY active_day)"
    )
    date_ranges_df = active_days_df.selectExpr(
        "*", f"coalesce(date_sub({next_active_day}, 1), active_day) AS last_day"
    )
    count_columns = (
        "run_count",
        "unfinished_runs",
        "records_ingested",
        "records_failed",
    )
    daily_df = date_ranges_df.selectExpr(
        "*", "explode(sequence(active_day, last_day)) AS run_day"
    ).selectExpr(
        "dataset_id",
        "run_day",
        *(f"IF(run_day = active_day, {name}, 0) AS {name}" for name in count_columns),
        "IF(run_day = active_day, max_lag_seconds, NULL) AS max_lag_seconds",
    )
    rolling_window = "PARTITION BY dataset_id ORDER BY run_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_df.selectExpr(
        "*", f"sum(records_ingested) OVER ({rolling_window}) AS ingested_7_days"
    )


def fit_duration_models(runs_df: DataFrame, min_runs: int = 10) -> DataFrame:
    """Fit a linear regression of run duration on record count for each job, and count the slow outliers.

    Residuals are summed in a separate pass: deriving them from the moments loses precision for a near-perfect fit.
    """
    points_df = runs_df.where(
        f"{_HAS_DURATION} AND records_ingested IS NOT NULL AND records_failed IS NOT NULL"
    ).selectExpr(
        "job_id",
        "double(records_ingested) + records_failed AS records",
        f"{_DURATION_SECONDS} AS seconds",
    )
    models_df = aggregate(
        points_df,
        ["job_id"],
        run_count="count(*)",
        overhead_seconds="regr_intercept(seconds, records)",
        seconds_per_record="regr_slope(seconds, records)",
        varies="min(records) < max(records)",
    )
    models_df = models_df.where(f"run_count >= {min_runs} AND varies").drop("varies")
    residual = "(seconds - overhead_seconds - seconds_per_record * records)"
    models_with_rmse_df = _add_model_metrics(
        points_df, models_df, rmse_seconds=f"sqrt(avg(pow({residual}, 2)))"
    )
    is_slow = f"{residual} > {SLOW_RUN_STANDARD_ERRORS} * rmse_seconds + {_CLOCK_TICK_SECONDS}"
    return _add_model_metrics(
        points_df, models_with_rmse_df, slow_runs=f"count_if({is_slow})"
    )


def _add_model_metrics(
    points_df: DataFrame, models_df: DataFrame, **metrics: str
) -> DataFrame:
    """Join each job's model to its runs and add the given aggregate metrics to the model."""
    # Grouping by job_id directly would reuse the join's partitioning and prevent splitting skewed partitions.
    model_struct = f"struct({', '.join(models_df.columns)}) AS model"
    return aggregate(
        join_lookup(points_df, models_df, ["job_id"]), [model_struct], **metrics
    ).selectExpr("model.*", *metrics)


def compute_freshness(
    runs_df: DataFrame, allowed_seconds: Mapping[str, int | None], as_of: datetime
) -> DataFrame:
    """Report each source's gaps between deliveries, how many exceeded its threshold, and whether it is stale.

    A delivery is the end time, up to `as_of`, of a run with a positive duration. The last gap ends at `as_of`.
    """
    as_of_expr = literal(as_of)
    deliveries_df = runs_df.selectExpr(
        "source_id",
        f"IF({_HAS_DURATION} AND ended_at <= {as_of_expr}, ended_at, NULL) AS delivered_at",
    )
    ordered_deliveries = OrderedRows.of(
        deliveries_df.distinct(), ["source_id"], ["delivered_at"]
    )
    threshold_cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(seconds)}"
        for name, seconds in allowed_seconds.items()
    )
    gaps_df = ordered_deliveries.with_running(
        next_at=RunningAggregate("min", "delivered_at", "following")
    ).rows.selectExpr(
        "*",
        f"bigint(CASE source_id {threshold_cases} WHEN NULL THEN NULL END) AS allowed_seconds",
        f"{seconds_between('delivered_at', f'coalesce(next_at, {as_of_expr})')} AS gap",
    )
    return aggregate(
        gaps_df,
        ["source_id", "allowed_seconds"],
        delivery_count="count(delivered_at)",
        last_delivery_at="max(delivered_at)",
        longest_gap_seconds="max(gap)",
        late_gaps="count_if(gap > allowed_seconds)",
        stale="count(delivered_at) = 0 OR count_if(next_at IS NULL AND gap > allowed_seconds) > 0",
    )
