"""Read CSV tables without dropping fields or misaligning columns.

Spark's reader maps fields by position across all files and drops extra fields. This module groups files by
header, reads each group using its own header, and separates out records with too many fields.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.execution import run_concurrently, empty_table
from wardgate.functions.csv_text import csv_fields
from wardgate.functions.sql import alias_columns
from wardgate.operators.rows import union_all
from wardgate.sources.formats import CSV_DIALECT

MALFORMED_RECORD_SCHEMA = "file_name string, record_text string"


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


class CsvTable:
    """A table backed by CSV files with headers. Each file's line ending (LF or CRLF) is detected from its header.

    If a header repeats a column name, the first occurrence is used. Short records are padded with nulls.
    """

    def __init__(
        self, spark: SparkSession, files: Sequence[str], single_line: bool = False
    ) -> None:
        self._spark = spark
        self._single_line = single_line
        self._files = defaultdict(list)
        layouts = run_concurrently(
            spark, [partial(_detect_layout, spark, file) for file in files]
        )
        for file, layout in zip(files, layouts, strict=True):
            if layout.header:
                self._files[layout].append(file)

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers."""
        return list(
            dict.fromkeys(name for layout in self._files for name in layout.header)
        )

    def rows(self, columns: Sequence[str]) -> DataFrame:
        """Return the given columns of all well-formed records as strings. Columns missing from a file are null."""
        null_exprs = dict.fromkeys(columns, "string(NULL)")
        dfs = []
        for layout in self._files:
            col_exprs = {
                name: f"_{layout.header.index(name)}"
                for name in columns
                if name in layout.header
            }
            dfs.append(
                self._records(layout)
                .where("NOT malformed")
                .selectExpr(*alias_columns(null_exprs | col_exprs))
            )
        return union_all(
            dfs or [self._spark.range(0).selectExpr(*alias_columns(null_exprs))]
        )

    def malformed(self) -> DataFrame:
        """Return the records that have more fields than their header."""
        dfs = [
            self._records(layout).where("malformed").select("file_name", "record_text")
            for layout in self._files
        ]
        return union_all([empty_table(self._spark, MALFORMED_RECORD_SCHEMA), *dfs])

    def _records(self, layout: _CsvLayout) -> DataFrame:
        fields = [f"_{index}" for index in range(len(layout.header))]
        schema = ", ".join(f"{name} string" for name in [*fields, "uneven"])
        options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "uneven"}
        if not self._single_line:
            # The parser preserves line endings inside quoted fields only when `lineSep` is set explicitly.
            options |= {"multiLine": "true", "lineSep": layout.line_end}
        records = self._spark.read.load(
            list(map(storage.exact_pattern, self._files[layout])),
            "csv",
            schema,
            **options,
        )
        text_expr = r"btrim(uneven, '\r\n')"
        # Spark detects extra fields only if it parses every column; `reverse` stops the optimizer from pruning them.
        field_count_expr = f"size(reverse(array({', '.join(fields)})))"
        malformed_expr = (
            f"uneven IS NOT NULL AND size({csv_fields(text_expr)}) > {field_count_expr}"
        )
        return records.selectExpr(
            *fields,
            "_metadata.file_path AS file_name",
            f"{text_expr} AS record_text",
            f"{malformed_expr} AS malformed",
        )


def _detect_layout(spark: SparkSession, file: str) -> _CsvLayout:
    read_size = 4096
    while True:
        prefix = storage.read_first_bytes(spark, file, read_size)
        buffer = io.StringIO(prefix.decode("utf-8-sig", "replace"), newline="")
        header = tuple(next(filter(None, csv.reader(buffer)), []))
        line_end = (
            "\r\n" if buffer.getvalue().endswith("\r\n", 0, buffer.tell()) else "\n"
        )
        if len(prefix) < read_size or buffer.read(1):
            return _CsvLayout(header, line_end)
        read_size *= 4
