"""Readers for input tables in a data directory: `<name>.parquet` or `<name>.csv`, each a file or a directory."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Source
from wardgate.errors import MissingInputError
from wardgate.execution import run_concurrently
from wardgate.functions.sql import alias_columns, quoted
from wardgate.session import set_utc_timezone
from wardgate.sources.csv_tables import CsvTable


@dataclass(frozen=True)
class Extract:
    """The raw `rows` of an input, plus the columns and records excluded on read.

    `undeclared_columns` lists columns that are not in the contract. `malformed` holds CSV records with too many fields.
    """

    rows: DataFrame
    undeclared_columns: Sequence[str] = ()
    malformed: DataFrame | None = None

    @classmethod
    def of(cls, data: "DataFrame | Extract") -> "Extract":
        return data if isinstance(data, Extract) else cls(data)


def detect_table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's format, 'parquet' or 'csv'. Raise `MissingInputError` if neither exists."""
    for file_format in ("parquet", "csv"):
        if storage.exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    raise MissingInputError(
        f"Input {name} is absent: {data_dir} holds neither {name}.parquet nor {name}.csv"
    )


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input's Parquet table, falling back to its directory of raw files."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return parquet_path if storage.exists(spark, parquet_path) else f"{data_dir}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table. CSV columns are named from the headers and read as strings."""
    table = _open_table(spark, data_dir, name)
    return table.rows(table.columns) if isinstance(table, CsvTable) else table


def read_extract(
    spark: SparkSession, data_dir: str, source: Source, name: str | None = None
) -> Extract:
    """Read a source's declared columns as raw strings, from its own table or from table `name`.

    Declared columns missing from the table are not added, so that validation can report them.
    """
    return to_extract(
        _open_table(spark, data_dir, name or source.source_id, source.single_line_csv),
        source,
    )


def read_source(
    spark: SparkSession, data_dir: str, source: Source, name: str | None = None
) -> DataFrame:
    """Return only the rows of `read_extract`, for reports. Ingestion jobs track the excluded columns and records."""
    return read_extract(spark, data_dir, source, name).rows


def read_sources(
    spark: SparkSession, data_dir: str, sources: Collection[Source]
) -> list[tuple[Source, DataFrame]]:
    """Return each source paired with its raw rows, listing the tables' files concurrently."""
    dfs = run_concurrently(
        spark, [partial(read_source, spark, data_dir, source) for source in sources]
    )
    return list(zip(sources, dfs, strict=True))


def to_extract(table: DataFrame | CsvTable, source: Source) -> Extract:
    columns = table.columns
    declared = [name for name in source.contract.columns if name in columns]
    undeclared = sorted(set(columns) - set(declared))
    if isinstance(table, CsvTable):
        return Extract(table.rows(declared), undeclared, table.malformed())
    return Extract(
        table.selectExpr(
            *alias_columns({name: f"string({quoted(name)})" for name in declared})
        ),
        undeclared,
    )


def row_id_exprs(df: DataFrame) -> str:
    """Return SQL expressions that uniquely identify each row. For Parquet, they are independent of file splits."""
    files = df.inputFiles()
    if files and all(file.endswith(".parquet") for file in files):
        return "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    return "monotonically_increasing_id()"


def _open_table(
    spark: SparkSession, data_dir: str, name: str, single_line_csv: bool = False
) -> DataFrame | CsvTable:
    set_utc_timezone(spark)
    if detect_table_format(spark, data_dir, name) == "parquet":
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    files_df = spark.read.load(
        f"{data_dir}/{name}.csv", "binaryFile", recursiveFileLookup="true"
    )
    return CsvTable(spark, sorted(map(unquote, files_df.inputFiles())), single_line_csv)
