"""Read the envelope archive written by earlier runs, with one row per line of its JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate import storage
from wardgate.execution import empty_table, materialize
from wardgate.functions.json_text import parse_json_object
from wardgate.functions.parsing import trimmed
from wardgate.session import set_utc_timezone
from wardgate.sources.formats import PARQUET, TEXT

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"
ARCHIVE_COLUMNS = ("file_path", "line_no", "line_text")

# Envelope fields other than the payload, in write order. All are strings.
ENVELOPE_FIELDS = (
    "event_id",
    "event_timestamp",
    "source_timestamp",
    "schema_version",
    "ingestion_timestamp",
    "operation_type",
    "trace_id",
    "source_id",
    "dataset_id",
)


def envelope_schema(payload_type: str) -> str:
    return ", ".join(
        [*(f"{name} string" for name in ENVELOPE_FIELDS), f"payload {payload_type}"]
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archive lines from a `.parquet` table or a JSON Lines folder. A missing path yields no rows."""
    set_utc_timezone(spark)
    if not storage.exists(spark, path):
        return empty_table(spark, ARCHIVE_SCHEMA)
    if path.endswith(".parquet"):
        return PARQUET.read(spark, path, ARCHIVE_SCHEMA)
    return _read_numbered_lines(spark, path)


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with per-file line numbers, even when a large file is split across several tasks."""
    text_df = TEXT.read(
        spark, folder, "line_text string", recursiveFileLookup="true"
    ).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "line_text",
    )
    lines = materialize(text_df, "archive-lines")
    splits = lines.groupBy("file_path", "split").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY file_path ORDER BY split) - last_place AS shift"
    )
    joined_df = lines.join(
        splits.selectExpr("file_path", "split", offset_expr), ["file_path", "split"]
    )
    return joined_df.selectExpr("file_path", "place + shift AS line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the `envelope` and `blank` columns. A line that is neither an envelope nor blank is corrupt.

    The envelope's payload maps field names to string values, and is null if it is not a JSON object.
    """
    return lines.selectExpr(
        *ARCHIVE_COLUMNS,
        f"{parse_json_object('line_text', envelope_schema('map<string, string>'))} AS envelope",
        f"coalesce({trimmed('line_text')} = '', TRUE) AS blank",
    )
