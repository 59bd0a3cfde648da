"""Export of quarantined rows for review, and their reprocessing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Job, Policy
from wardgate.functions.sql import flatten_struct, quoted
from wardgate.operators.envelopes import wrap_in_envelopes
from wardgate.operators.rules import error_labels_expr
from wardgate.operators.validation import IS_ACCEPTED, validate
from wardgate.sources.archive import envelope_schema
from wardgate.sources.batches import BatchOutput
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import CSV, ENVELOPE_LINES
from wardgate.sources.schemas import cleaned_schema, failed_schema, raw_schema


class Quarantine:
    """The quarantine of an initial load job: CSV files of raw failed rows with their validation errors."""

    def __init__(self, spark: SparkSession, job: Job, output_root: str) -> None:
        self._spark = spark
        self._source = job.source
        self._folders = JobFolders(output_root, job.job_id)
        contract = job.source.contract
        outcome_schema = f"""
            cleaned struct<{cleaned_schema(contract)}>, raw struct<{raw_schema(contract)}>,
            first_errors string, remaining_errors string, outcome string"""
        self._outcomes = BatchOutput(
            spark, self._folders.of("reprocessing"), outcome_schema
        )
        released_schema = envelope_schema(f"struct<{cleaned_schema(contract)}>")
        self._released = BatchOutput(
            spark, f"{self._folders.accepted}/released", released_schema, ENVELOPE_LINES
        )

    def export(self, raw: DataFrame) -> None:
        """Overwrite the quarantine with an extract's failed rows, without loading the valid rows."""
        CSV.write(
            validate(raw, self._source.contract).failed(),
            self._folders.quarantine,
            "overwrite",
        )

    def read(self) -> DataFrame:
        return CSV.read_if_present(
            self._spark, self._folders.quarantine, failed_schema(self._source.contract)
        )

    def reprocess(self, ingested_at: datetime | None = None) -> DataFrame:
        """Revalidate the rows under AUTO_COERCE and move those that pass to the accepted output.

        Returns each row's `cleaned` values, original and remaining errors, and `outcome`. Outcomes are
        persisted before any other write, so an interrupted attempt can resume from them. A row that a later
        export quarantines again is not released twice, but duplicates within one export are all released.
        """
        attempt = self._open_attempt()
        self._outcomes.append(attempt, self._second_verdicts())
        outcomes_df = self._outcomes.read([attempt]).drop("batch_id")
        prior_df = self._released.read(
            [batch_id for batch_id in self._released.batch_ids() if batch_id < attempt]
        )
        released_df = (
            outcomes_df.where("outcome = 'released'")
            .select("cleaned.*")
            .exceptAll(prior_df.select("payload.*"))
        )
        self._released.append(
            attempt,
            wrap_in_envelopes(
                released_df, self._source, "SNAPSHOT", ingested_at or datetime.now(UTC)
            ),
        )
        failed_df = outcomes_df.where("outcome = 'held'")
        columns = flatten_struct("raw", self._source.contract.columns)
        CSV.write(
            failed_df.selectExpr(*columns, "remaining_errors AS errors"),
            self._folders.quarantine,
            "overwrite",
        )
        storage.write_document(
            self._spark, self._receipt(attempt), {"finished_at": datetime.now(UTC)}
        )
        return outcomes_df

    def _open_attempt(self) -> int:
        last_id = max(self._outcomes.batch_ids(), default=0)
        return (
            last_id
            if last_id and not storage.exists(self._spark, self._receipt(last_id))
            else last_id + 1
        )

    def _receipt(self, attempt: int) -> str:
        return f"{self._folders.run_log}/reprocessing-{attempt:09d}.json"

    def _second_verdicts(self) -> DataFrame:
        contract = self._source.contract.under(Policy.AUTO_COERCE)
        validated = validate(self.read(), contract, carry=["errors"])
        return validated.rows.selectExpr(
            f"struct({', '.join(map(quoted, contract.columns))}) AS cleaned",
            "_raw AS raw",
            "errors AS first_errors",
            f"IF({IS_ACCEPTED}, NULL, {error_labels_expr(validated.rules)}) AS remaining_errors",
            f"IF({IS_ACCEPTED}, 'released', 'held') AS outcome",
        )
