"""Streaming deduplication: write each record version once, regardless of how often or how late it arrives."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Source
from wardgate.errors import ConfigurationError
from wardgate.execution import run_concurrently, empty_table, summarize
from wardgate.functions.lineage import serialize_key, trace_id
from wardgate.functions.sql import literal, literals, quoted
from wardgate.functions.times import format_iso_timestamp
from wardgate.operators.rows import aggregate, greatest_per_key
from wardgate.operators.validation import ValidationResult, require_columns
from wardgate.sources.batches import SUCCESS_MARKER_OPTIONS, BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import PARQUET
from wardgate.sources.schemas import cleaned_schema
from wardgate.streaming.base import ValidatingStreamJob

_INDEX_SCHEMA = "trace_id string, batch_id bigint"
_GENERATION_MARKER_PATTERN = re.compile(r"/generation=(\d+)/_SUCCESS$")


class FirstArrivals(ValidatingStreamJob):
    """Appends accepted rows, deduplicated by trace id across micro-batches.

    Duplicates can arrive years late, so no watermark could bound a state store; a persistent index is used instead.
    Rows with the same trace id share a source time, so a micro-batch only reads the index partitions for its periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folders: JobFolders,
        period_days: int = 1,
        compact_after: int = 32,
    ) -> None:
        """Each index partition covers `period_days` days. Use a value above 1 when each batch spans years."""
        super().__init__(spark, source, folders)
        self.delivered = BatchOutput(
            spark,
            folders.accepted,
            f"trace_id string, {cleaned_schema(source.contract)}",
        )
        self.index = TraceIndex(spark, folders.table, period_days, compact_after)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        require_columns(
            batch_df,
            self.source,
            [*self.source.key_columns, self.source.watermark_column],
        )
        super().process(batch_df, batch_id)

    def _deliver(self, validated: ValidationResult, batch_id: int) -> None:
        source_time = quoted(self.source.watermark_column)
        record_id = serialize_key(map(quoted, self.source.key_columns))
        trace_id_expr = trace_id(
            literal(self.source.source_id), record_id, format_iso_timestamp(source_time)
        )
        keyed_df = validated.cleaned().selectExpr(f"{trace_id_expr} AS trace_id", "*")
        period_expr = self.index.period_of(source_time)
        periods = summarize(keyed_df, periods=f"collect_set({period_expr})")["periods"]
        deduplicated_df = greatest_per_key(
            keyed_df, ["trace_id"], [self.source.version_column]
        )
        existing_ids_df = self.index.read(periods).where(f"batch_id < {batch_id}")
        self.delivered.append(
            batch_id, deduplicated_df.join(existing_ids_df, "trace_id", "left_anti")
        )
        new_ids_df = self.delivered.read([batch_id]).selectExpr(
            "trace_id", "batch_id", f"{period_expr} AS period"
        )
        self.index.add(new_ids_df, periods)


class TraceIndex:
    """Maps trace ids to the batch that wrote them, partitioned by source time period.

    Batches append to a period's current generation. After `compact_after` appends, it is compacted into the next
    generation, which becomes current once its commit marker is written. An interrupted append is safe because it
    can only leave ids that are already in the output.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, period_days: int, compact_after: int
    ) -> None:
        self._spark = spark
        self._path = f"{index_dir}/period_days={period_days}"
        self._period_days = period_days
        self._compact_after = compact_after
        if storage.count_glob_matches(
            spark, f"{index_dir}/period_days=*"
        ) and not storage.exists(spark, self._path):
            raise ConfigurationError(
                f"The index in {index_dir} has periods of another length"
            )

    def period_of(self, timestamp_expr: str) -> str:
        return f"coalesce(floor(unix_date(to_date({timestamp_expr})) / {self._period_days}), 0)"

    def read(self, periods: Sequence[int]) -> DataFrame:
        """Read the entries for the given periods without listing or opening files in other partitions."""
        current_paths = (
            self._folder(period, self._generation(period)) for period in periods
        )
        existing_paths = [
            path for path in current_paths if storage.exists(self._spark, path)
        ]
        if not existing_paths:
            return empty_table(self._spark, _INDEX_SCHEMA)
        return PARQUET.read(
            self._spark, existing_paths, _INDEX_SCHEMA, recursiveFileLookup="true"
        )

    def add(self, entries_df: DataFrame, periods: Sequence[int]) -> None:
        """Append a batch's entries by their `period` column and compact partitions that reach the append threshold."""
        if not periods:
            return
        generations = {period: self._generation(period) for period in periods}
        generation_expr = f"map_from_arrays(array({literals(generations)}), array({literals(generations.values())}))[period]"
        output_df = entries_df.selectExpr(
            "*", f"{generation_expr} AS generation", "batch_id AS appended_by"
        )
        PARQUET.write(
            output_df.hint("rebalance", "period"),
            self._path,
            "append",
            ["period", "generation", "appended_by"],
        )
        run_concurrently(
            self._spark,
            [
                partial(self._compact_if_scattered, *partition)
                for partition in generations.items()
            ],
        )

    def _compact_if_scattered(self, period: int, generation: int) -> None:
        append_count = storage.count_glob_matches(
            self._spark, f"{self._folder(period, generation)}/appended_by=*"
        )
        if append_count >= self._compact_after:
            compacted_df = aggregate(
                self.read([period]), ["trace_id"], batch_id="min(batch_id)"
            )
            PARQUET.write(
                compacted_df,
                self._folder(period, generation + 1),
                "overwrite",
                **SUCCESS_MARKER_OPTIONS,
            )

    def _generation(self, period: int) -> int:
        markers = storage.glob(self._spark, f"{self._folder(period, '*')}/_SUCCESS")
        return max(
            (int(_GENERATION_MARKER_PATTERN.search(marker)[1]) for marker in markers),
            default=0,
        )

    def _folder(self, period: int, generation: int | str) -> str:
        return f"{self._path}/period={period}/generation={generation}"
