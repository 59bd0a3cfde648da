"""File-based streaming sources and replay of stored tables.

Only file arrival notifications are streamed. Each micro-batch then reads its files in place with the
batch readers, so it sees their actual columns and headers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession

from wardgate import storage
from wardgate.catalog import Scenario, Source
from wardgate.execution import create_scratch_folder
from wardgate.operators.rows import union_all
from wardgate.session import set_utc_timezone
from wardgate.sources.csv_tables import CsvTable
from wardgate.sources.deliveries import read_csv_deliveries
from wardgate.sources.formats import JSON_DOCUMENTS, PARQUET
from wardgate.sources.tables import Extract, to_extract, detect_table_format

Result = TypeVar("Result")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SLICE_SCHEMA = (
    "parts array<struct<path: string, condition: string, is_first: boolean>>"
)

# Number of hash buckets used to split the rows of a file that spans multiple slices.
_HASH_BUCKETS = 2**20


@dataclass(frozen=True)
class Feed:
    """A streaming source of files arriving at `path`, with a `read` function that loads a list of them.

    Rows with equal values in the `kept_together` columns are processed in the same micro-batch.
    """

    spark: SparkSession
    path: str
    read: Callable[[Sequence[str]], Extract]
    file_names: str = "*"
    batch_bytes: int = 32 * 2**30
    kept_together: str = "*"

    def notices(self, scenario: Scenario) -> DataFrame:
        """Stream new file paths. Micro-batches are capped at `batch_bytes` for 'steady' and unbounded for 'burst'."""
        set_utc_timezone(self.spark)
        rate_limit = (
            {"maxBytesPerTrigger": str(self.batch_bytes)}
            if scenario is Scenario.STEADY
            else {}
        )
        files_df = self.spark.readStream.load(
            self.path, "binaryFile", _FILE_SCHEMA, **self._listing, **rate_limit
        )
        return files_df.select("path")

    def fetch(self, notifications: Sequence[Row]) -> Extract:
        return self.read([notification.path for notification in notifications])

    def files(self) -> list[tuple[str, int]]:
        """List the path and size of every non-empty file currently in the feed."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", **self._listing
        ).select("path", "length")
        return sorted(files_df.where("length > 0").collect())

    @property
    def _listing(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", "pathGlobFilter": self.file_names}


def source_feed(spark: SparkSession, data_dir: str, source: Source) -> Feed:
    """Create a feed that reads the declared columns from a source table's files, including files added later."""
    file_format = detect_table_format(spark, data_dir, source.source_id)

    def read_files(files: Sequence[str]) -> Extract:
        table = (
            CsvTable(spark, files, source.single_line_csv)
            if file_format == "csv"
            else _read_parquet_files(spark, files)
        )
        return to_extract(table, source)

    return Feed(
        spark, _as_glob(f"{data_dir}/{source.source_id}.{file_format}"), read_files
    )


def parquet_feed(spark: SparkSession, path: str) -> Feed:
    """Create a feed that reads all columns from a Parquet table's files."""
    return Feed(
        spark,
        _as_glob(storage.require_path(spark, path)),
        lambda files: Extract(_read_parquet_files(spark, files)),
    )


def delivery_feed(spark: SparkSession, path: str) -> Feed:
    """Create a feed of delivery rows from a `.parquet` delivery table or a landing directory of CSV files."""

    def read_files(files: Sequence[str]) -> Extract:
        return Extract(
            read_csv_deliveries(spark, list(map(storage.exact_pattern, files)))
        )

    if path.endswith(".parquet"):
        return parquet_feed(spark, path)
    return Feed(
        spark,
        storage.require_path(spark, path),
        read_files,
        "*.csv",
        kept_together="file_name",
    )


def _read_parquet_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*map(storage.exact_pattern, files), mergeSchema=True)


def _as_glob(table_path: str) -> str:
    """Convert a table's file or directory path to a glob, since file streams require a directory or a glob."""
    return f"{table_path[:-1]}[{table_path[-1]}]"


class FeedReplay:
    """Replays a feed's current files in equal-sized slices to backfill a streaming job, without copying data.

    The files' combined byte range is split into at least `min_slices` slices of at most the feed's `batch_bytes`.
    When a file spans multiple slices, its rows are hash-partitioned across them.
    """

    def __init__(self, feed: Feed, min_slices: int = 3) -> None:
        self._feed = feed
        self._files = feed.files()
        self._total = sum(size for _, size in self._files)
        self._slice_count = max(min_slices, -(-self._total // feed.batch_bytes))
        self._folder = create_scratch_folder(feed.spark, "replay")
        self._landed = 0
        self._announced: set[str] = set()

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a replay of a DataFrame by writing it once to a scratch directory."""
        path = f"{create_scratch_folder(df.sparkSession, 'replayed')}/rows"
        PARQUET.write(df, path)
        return cls(parquet_feed(df.sparkSession, path))

    def land(self, slices: slice = slice(None), condition: str = "TRUE") -> None:
        """Publish the selected slices (all by default) to the stream, keeping only rows that match `condition`."""
        parts_by_slice = defaultdict(list)
        bucket_expr = f"pmod(xxhash64({self._feed.kept_together}), {_HASH_BUCKETS})"
        for slice_index, path, buckets in self._parts():
            if slice_index in range(self._slice_count)[slices]:
                bucket_filter = (
                    "TRUE"
                    if len(buckets) == _HASH_BUCKETS
                    else f"{bucket_expr} BETWEEN {buckets[0]} AND {buckets[-1]}"
                )
                part = {"path": path, "condition": f"({condition}) AND {bucket_filter}"}
                parts_by_slice[slice_index].append(
                    {**part, "is_first": path not in self._announced}
                )
                self._announced.add(path)
        for parts in parts_by_slice.values():
            storage.replace_document(
                self._feed.spark,
                f"{self._folder}/{self._landed:09d}.json",
                {"parts": parts},
            )
            self._landed += 1

    def run_with_restart(self, drain: Callable[[Self], Result]) -> Result:
        """Run a job to completion on all but the last slice, then restart it to process the last."""
        self.land(slice(-1))
        drain(self)
        self.land(slice(-1, None))
        return drain(self)

    def notices(self, scenario: Scenario) -> DataFrame:
        """Stream published file parts: one slice per micro-batch for 'steady', all pending slices for 'burst'."""
        set_utc_timezone(self._feed.spark)
        options = {**JSON_DOCUMENTS.read_options, "pathGlobFilter": "*.json"}
        if scenario is Scenario.STEADY:
            options["maxFilesPerTrigger"] = "1"
        slices_df = self._feed.spark.readStream.load(
            self._folder, "json", _SLICE_SCHEMA, **options
        )
        return slices_df.selectExpr("inline(parts)")

    def fetch(self, notifications: Sequence[Row]) -> Extract:
        """Read the given file parts. A file's malformed records are returned only with its first part."""
        file_groups = defaultdict(list)
        for part in notifications:
            file_groups[part.condition, part.is_first].append(part.path)
        dfs, undeclared, malformed_dfs = [], set(), []
        for (condition, is_first), files in file_groups.items():
            extract = self._feed.read(files)
            dfs.append(extract.rows.where(condition))
            undeclared.update(extract.undeclared_columns)
            if is_first and extract.malformed is not None:
                malformed_dfs.append(extract.malformed)
        return Extract(
            union_all(dfs),
            sorted(undeclared),
            union_all(malformed_dfs) if malformed_dfs else None,
        )

    def _parts(self) -> Iterator[tuple[int, str, range]]:
        """Yield (slice index, path, hash bucket range) per file part. Byte offsets are scaled by `_slice_count`."""
        offset = 0
        for path, size in self._files:
            scaled_size = size * self._slice_count
            for slice_index in range(
                offset // self._total, (offset + scaled_size - 1) // self._total + 1
            ):
                low, high = (
                    (bound * self._total - offset) * _HASH_BUCKETS // scaled_size
                    for bound in (slice_index, slice_index + 1)
                )
                if buckets := range(max(low, 0), min(high, _HASH_BUCKETS)):
                    yield slice_index, path, buckets
            offset += scaled_size
