"""Export a source as JSON Lines in yearly batches."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import create_scratch_folder, summarize
from wardgate.functions.sql import quoted
from wardgate.operators.rows import aggregate
from wardgate.operators.validation import validate
from wardgate.sources.batches import BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import JSON_LINES, PARQUET
from wardgate.sources.schemas import cleaned_schema


class YearlyExport:
    """Appends the accepted rows of one extract, batched by update year.

    A failed export resumes from the year in progress. Committed years are never rewritten, so a later
    extract needs its own output root.
    """

    def __init__(self, spark: SparkSession, source: Source, output_root: str) -> None:
        self._spark = spark
        self._source = source
        path = JobFolders(output_root, source.source_id).of("exports")
        self.output = BatchOutput(
            spark, path, cleaned_schema(source.contract), JSON_LINES
        )

    def run(self, raw: DataFrame) -> None:
        for year, batch in self.batches(raw):
            self.output.append(year, batch)

    def batches(self, raw: DataFrame) -> list[tuple[int, DataFrame]]:
        """Return each year's cleaned rows, oldest year first. Rows are staged so validation runs only once."""
        year_expr = f"coalesce(year({quoted(self._source.version_column)}), 0) AS _year"
        with_year = (
            validate(raw, self._source.contract).cleaned().selectExpr("*", year_expr)
        )
        path = f"{create_scratch_folder(self._spark, 'years')}/rows"
        PARQUET.write(with_year, path, partition_by=["_year"])
        staged = PARQUET.read(self._spark, path, with_year.schema)
        years = sorted(summarize(staged, years="collect_set(_year)")["years"])
        return [(year, staged.where(f"_year = {year}").drop("_year")) for year in years]

    def summary(self) -> DataFrame:
        """Return the row count, distinct key count and update time range of each exported batch."""
        version_column = quoted(self._source.version_column)
        return aggregate(
            self.output.read(),
            ["int(batch_id) AS batch_id"],
            row_count="count(*)",
            key_count=f"count(DISTINCT {', '.join(map(quoted, self._source.key_columns))})",
            first_updated_at=f"min({version_column})",
            last_updated_at=f"max({version_column})",
        )
