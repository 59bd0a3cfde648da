"""Measure the impact of a high-water mark: which rows arrive late, and by how much.

Both operators take `arrivals`: one row per record with its `arrived_at` and its `source_time`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import cached, materialize
from wardgate.functions.sql import literals
from wardgate.functions.times import first_cutoff_after, seconds_between
from wardgate.operators.ordering import OrderedRows, RunningAggregate
from wardgate.operators.rows import aggregate

_HOUR_SECONDS = 3600
_DAY_SECONDS = 86400


def simulate_capture_runs(
    arrivals: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Count the rows that CDC runs at the given ascending times would emit and miss.

    A run advances the watermark to the latest source time of all rows seen so far, whether it emitted them
    or not. All watermarks can therefore be computed at once, as a running maximum over one row per run.
    """
    run_arrivals = arrivals.selectExpr(
        f"{first_cutoff_after('arrived_at', run_times)} AS run_no", "source_time"
    )
    run_arrivals = materialize(run_arrivals, "arrivals")
    runs = arrivals.sparkSession.sql(
        f"SELECT posexplode(array({literals(run_times)})) AS (run_no, run_time)"
    )
    max_source_times = runs.join(
        aggregate(run_arrivals, ["run_no"], peak="max(source_time)"), "run_no", "left"
    )
    watermarks = max_source_times.selectExpr(
        "run_no",
        "run_time",
        "max(peak) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_watermark",
        "max(peak) OVER (ORDER BY run_no) AS new_watermark",
    )
    counts = aggregate(
        run_arrivals.join(F.broadcast(watermarks), "run_no"),
        ["run_no"],
        arrived="count(*)",
        missed="count_if(source_time <= previous_watermark)",
    )
    return watermarks.join(counts, "run_no", "left").selectExpr(
        "run_time",
        "coalesce(arrived, 0) AS arrived_rows",
        "coalesce(arrived - missed, 0) AS events_emitted",
        "coalesce(missed, 0) AS missed_rows",
        "previous_watermark",
        "new_watermark",
    )


def compute_daily_lateness(arrivals: DataFrame) -> DataFrame:
    """Summarize by arrival day how far rows lag behind the latest source time that arrived before them."""
    # Break arrival-time ties by source time, so rows that arrive together cannot make each other look late.
    with cached(arrivals.selectExpr("arrived_at", "source_time")) as timestamps:
        ordered_rows = OrderedRows.of(timestamps, [], ["arrived_at", "source_time"])
    with_watermark = ordered_rows.with_running(
        mark=RunningAggregate("max", "source_time")
    ).rows
    return aggregate(
        with_watermark.selectExpr(
            "arrived_at",
            f"greatest({seconds_between('source_time', 'mark')}, 0D) AS lateness",
        ),
        ["to_date(arrived_at) AS arrival_day"],
        row_count="count(*)",
        late_rows="count_if(lateness > 0)",
        late_over_hour=f"count_if(lateness > {_HOUR_SECONDS})",
        late_over_day=f"count_if(lateness > {_DAY_SECONDS})",
        max_lateness_seconds="max(lateness)",
    )
