"""Read and parse CSV deliveries whose headers vary between files.

A delivery table has one row per file, with its `file_name` and full `content`. Spark's CSV reader maps
fields by position across all files; this module maps each file's fields using its own header.

Large files read from a folder are split into one row per chunk, so cell size does not grow with file size. Each
chunk holds the header and complete records, and `records_before` is the number of preceding records in the file.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Contract
from wardgate.execution import materialize
from wardgate.functions.csv_text import (
    csv_fields,
    csv_header,
    split_csv_chunks,
    csv_records,
)
from wardgate.functions.parsing import as_read
from wardgate.functions.sql import alias_columns, literal, literals
from wardgate.session import set_utc_timezone
from wardgate.sources.formats import TEXT

_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_modification_time AS received_at",
)
_CHUNK_SCHEMA = (
    "file_name string, received_at bigint, content binary, records_before int"
)
_MAX_UNCHUNKED_FILE_BYTES = 4 * 2**20
# Keep chunks small because Spark reads thousands of stored rows per batch.
_CHUNK_BYTES = 16 * 2**10


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a `.parquet` delivery table, or build one from the `.csv` files in a folder and its subfolders."""
    set_utc_timezone(spark)
    if storage.require_path(spark, path).endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv_deliveries(spark, path)


def read_csv_deliveries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Build a delivery table from the `.csv` files at `paths`. Large files are chunked and materialized."""
    is_small = f"_metadata.file_size <= {_MAX_UNCHUNKED_FILE_BYTES}"
    whole_files = TEXT.read(
        spark, paths, "content string", wholetext="true", **_CSV_LISTING_OPTIONS
    ).where(is_small)
    small_df = whole_files.selectExpr(
        *_FILE_METADATA_EXPRS, "content", "0 AS records_before"
    )
    lines = TEXT.read(spark, paths, "line string", **_CSV_LISTING_OPTIONS).where(
        f"NOT ({is_small})"
    )
    return (
        small_df
        if lines.isEmpty()
        else small_df.unionByName(materialize(_split_into_chunks(lines), "deliveries"))
    )


def _split_into_chunks(lines: DataFrame) -> DataFrame:
    """Chunk each file sequentially in a single task, since record boundaries depend on all preceding lines."""
    indexed_df = lines.selectExpr(
        *_FILE_METADATA_EXPRS,
        "line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    sorted_df = indexed_df.repartition("file_name").sortWithinPartitions(
        "file_name", "block", "place"
    )
    input_df = sorted_df.selectExpr(
        "file_name", "unix_micros(received_at)", "binary(line)"
    )
    return (
        input_df.mapInArrow(_chunk_record_batches, _CHUNK_SCHEMA)
        .repartition("file_name", "records_before")
        .selectExpr(
            "file_name",
            "timestamp_micros(received_at) AS received_at",
            "string(content) AS content",
            "records_before",
        )
    )


def _chunk_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (file_name, received_at), lines in groupby(rows, itemgetter(0, 1)):
        metadata = {"file_name": [file_name], "received_at": [received_at]}
        for offset, content in split_csv_chunks(
            map(itemgetter(2), lines), _CHUNK_BYTES
        ):
            yield pa.record_batch(
                {
                    **metadata,
                    "content": [content],
                    "records_before": pa.array([offset], pa.int32()),
                }
            )


def keep_first_chunks(files: DataFrame) -> DataFrame:
    """Return the unchunked files and the first chunk of each chunked file."""
    return files.where(f"{_record_offset_expr(files)} = 0")


def _record_offset_expr(files: DataFrame) -> str:
    return "records_before" if "records_before" in files.columns else "0"


def parse_delivery_headers(files: DataFrame, contract: Contract) -> DataFrame:
    """Add each file's parsed `header` and `missing_columns`, the required columns absent from that header."""
    required_expr = (
        f"CAST(array({literals(contract.required_columns)}) AS array<string>)"
    )
    headers = files.selectExpr("*", f"{csv_header('content')} AS header")
    return headers.selectExpr(
        "*", f"array_except({required_expr}, header) AS missing_columns"
    )


def undeclared_columns_expr(contract: Contract) -> str:
    """An expression for the distinct names in a `header` that are not columns of the contract."""
    return f"array_except(header, array({literals(contract.columns)}))"


def parse_delivery_records(
    files: DataFrame, contract: Contract, with_undeclared: bool = False
) -> DataFrame:
    """Return one row per record, with the raw contract columns and the file's `missing_columns`.

    Columns missing from a file and fields missing from a record are null. A record with more fields than its
    header is flagged as `malformed` and keeps its `record_text`. `record_no` starts at 1 in each file. If
    `with_undeclared` is set, columns outside the contract are returned in the `undeclared` map.
    """
    index_exprs = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in contract.columns
    )
    layouts = parse_delivery_headers(files, contract).selectExpr(
        "file_name",
        "content",
        f"{_record_offset_expr(files)} AS records_before",
        "missing_columns",
        "size(header) AS width",
        f"array({index_exprs}) AS places",
        f"transform({undeclared_columns_expr(contract)}, name -> (name, int(array_position(header, name)) - 1)) AS others",
    )
    records = layouts.selectExpr(
        "file_name",
        "missing_columns",
        "records_before",
        "width",
        "places",
        "map_from_entries(others) AS other_places",
        f"posexplode({csv_records('content')}) AS (record_no, record_text)",
    )
    parsed_df = records.where("record_no > 0").selectExpr(
        "*", f"{csv_fields('record_text')} AS fields"
    )
    col_exprs = {
        name: as_read(f"get(fields, places[{index}])")
        for index, name in enumerate(contract.columns)
    }
    if with_undeclared:
        col_exprs["undeclared"] = (
            f"transform_values(other_places, (name, place) -> {as_read('get(fields, place)')})"
        )
    return parsed_df.selectExpr(
        "file_name",
        "records_before + record_no AS record_no",
        "missing_columns",
        "size(fields) > width AS malformed",
        "IF(size(fields) > width, record_text, NULL) AS record_text",
        *alias_columns(col_exprs),
    )


def find_header_mismatches(files: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per file and column that is missing from the header or not declared in the contract."""
    optional_columns = [
        name for name in contract.columns if name not in contract.required_columns
    ]
    exprs_by_finding = {
        "missing_column": "missing_columns",
        "missing_optional": f"array_except(CAST(array({literals(optional_columns)}) AS array<string>), header)",
        "unknown_column": undeclared_columns_expr(contract),
    }
    finding_exprs = ", ".join(
        f"transform({columns_expr}, name -> named_struct('column_name', name, 'finding', '{finding}'))"
        for finding, columns_expr in exprs_by_finding.items()
    )
    return parse_delivery_headers(keep_first_chunks(files), contract).selectExpr(
        "file_name",
        f"inline(concat({finding_exprs}))",
        "size(missing_columns) > 0 AS fails_strict",
    )
