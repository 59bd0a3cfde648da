"""File formats with read and write options that round-trip any string losslessly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardgate import storage
from wardgate.execution import empty_table
from wardgate.functions.times import ISO_PATTERN

# Gzip is not splittable, so cap the file size to limit how much a single task must read.
MAX_ROWS_PER_GZIP_FILE = 250_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with this library's default read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def gzipped(self) -> Self:
        """Return a gzip variant of this text format. Reads infer the codec by extension, so plain files still work."""
        options = {
            "compression": "gzip",
            "maxRecordsPerFile": str(MAX_ROWS_PER_GZIP_FILE),
        }
        return replace(self, write_options={**self.write_options, **options})

    def write(
        self,
        rows: DataFrame,
        path: str,
        mode: str = "error",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write `rows` as a folder of files; `mode` is Spark's save mode."""
        merged_options = {**self.write_options, **options}
        rows.write.save(
            path, self.name, mode, list(partition_by) or None, **merged_options
        )

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: str | StructType,
        **options: str,
    ) -> DataFrame:
        return spark.read.load(
            paths, self.name, schema, **{**self.read_options, **options}
        )

    def read_if_present(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read `path`, or return an empty DataFrame if it does not exist."""
        return (
            self.read(spark, path, schema)
            if storage.exists(spark, path)
            else empty_table(spark, schema)
        )


# Escape quotes by doubling them instead of using Spark's default backslash.
CSV_DIALECT = {"header": "true", "escape": '"'}

# With a null token that never occurs in the data, an empty field reads as null and a quoted one as an empty string.
_UNUSED_NULL_TOKEN = "\ufdd0null\ufdd0"

CSV = FileFormat(
    "csv",
    read_options={
        **CSV_DIALECT,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": _UNUSED_NULL_TOKEN,
    },
    write_options={
        **CSV_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": ISO_PATTERN,
    },
)
JSON_LINES = FileFormat(
    "json", write_options={"ignoreNullFields": "false", "timestampFormat": ISO_PATTERN}
)
# Envelopes repeat field names and source metadata on every line; uncompressed, they are many times the input size.
ENVELOPE_LINES = JSON_LINES.gzipped()
JSON_DOCUMENTS = FileFormat(
    "json", read_options={"multiLine": "true", "recursiveFileLookup": "true"}
)
PARQUET = FileFormat("parquet")
EVENT_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})
TEXT = FileFormat("text", read_options={"lineSep": "\n"})
