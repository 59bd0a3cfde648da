"""Helpers for running jobs: scratch tables, caching, concurrent actions and summary rows."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardgate import storage
from wardgate.errors import ConfigurationError

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# At this input size, validation and envelope creation outweigh task startup overhead.
_MIN_TASK_BYTES = 256 * 2**10

# The Parquet v2 writer uses delta encoding for numbers and strings.
_DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_shared_folder_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which all executors reach and which outlives them.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_root = f"file://{tempfile.gettempdir()}"
        sc.setCheckpointDir(storage.make_temporary_folder(spark, temp_root, "wardgate"))
        return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, lasting: bool = False
) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing `short_lived_scratch` block exits. Outside such a block, or if `lasting`
    is set, it is deleted when the application ends.
    """
    folder = storage.make_temporary_folder(spark, get_shared_folder(spark), label)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is not None and not lasting:
        scoped_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block, except those marked `lasting`."""
    folders: list[str] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            storage.remove_temporary_folder(spark, folder)


def materialize(
    rows: DataFrame, label: str, lasting: bool = False, dense: bool = False
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, so the result survives executor loss unchanged, and gives the planner
    the actual size for choosing a join strategy. Set `dense` to trade CPU time for smaller files.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label, lasting)}/rows"
    rows.write.options(**(_DENSE_PARQUET if dense else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, such as a single non-splittable file."""
    query_execution = df._jdf.queryExecution()
    size_bytes = int(query_execution.analyzed().stats().sizeInBytes())
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 and num_tasks > 2 * query_execution.toRdd().getNumPartitions()
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def summarize(rows: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate SQL aggregates over all rows in one pass.

    Timestamps are returned in UTC. Cast source timestamps to numbers or strings, since Python's datetime
    cannot represent the years 0 and 10000.
    """
    (summary,) = rows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in aggregates.items())
    ).collect()
    return {
        name: value.astimezone(UTC) if isinstance(value, datetime) else value
        for name, value in summary.asDict().items()
    }


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation of SQL aggregates computed during its first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        observation,
    )


def summary_table(
    spark: SparkSession, summaries: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a small number of job summaries, dropping fields that are not in `schema`."""
    json_col = F.lit(storage.to_json(list(summaries)))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(json_col, f"array<struct<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return summary_table(spark, [], schema).limit(0)
