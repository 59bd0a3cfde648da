"""A replica of a source table, kept up to date from its change log."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.catalog import Source
from wardgate.execution import cached, summarize
from wardgate.functions.lineage import serialize_key
from wardgate.functions.sql import literal, quoted
from wardgate.operators.changes import IS_USABLE, validate_after_images, final_states
from wardgate.operators.versions import get_current_rows
from wardgate.sources.batches import BatchOutput, MergedTable
from wardgate.sources.change_logs import ENTRY_COLUMNS, NO_OFFSET, entry_schema
from wardgate.sources.folders import JobFolders
from wardgate.sources.schemas import cleaned_schema


class Replica:
    """Stores each record's latest state, taken from its valid entry with the highest offset.

    Deleted records are kept as tombstones, so a late-arriving older entry cannot reinsert them.
    """

    def __init__(
        self, spark: SparkSession, source: Source, folders: JobFolders
    ) -> None:
        self._source = source
        schema = f"record_id string, log_offset bigint, state struct<{cleaned_schema(source.contract)}>"
        self.table = MergedTable(spark, folders.table, schema, final_states)
        self._set_aside = BatchOutput(
            spark, folders.set_aside, f"{entry_schema(source)}, after_errors string"
        )

    def load(self, raw: DataFrame) -> None:
        """Bootstrap the replica from the current rows of a full extract. Subsequent calls are no-ops."""
        states_df = get_current_rows(raw, self._source).selectExpr(
            f"{serialize_key(map(quoted, self._source.key_columns))} AS record_id",
            "bigint(NULL) AS log_offset",
            "struct(*) AS state",
        )
        self.table.merge(NO_OFFSET, states_df)

    def applied_offset(self) -> int:
        """Return the last offset applied by `catch_up`. It is the latest batch ID, so it is committed with the data."""
        return max(self.table.batch_ids(), default=NO_OFFSET)

    def catch_up(self, entries: DataFrame) -> None:
        """Merge the entries after the applied offset as one batch."""
        new_entries_df = entries.where(f"log_offset > {literal(self.applied_offset())}")
        last_offset = summarize(new_entries_df, last_offset="max(log_offset)")[
            "last_offset"
        ]
        if last_offset is not None:
            self.apply(last_offset, new_entries_df)

    def apply(self, batch_id: int, entries: DataFrame) -> None:
        """Idempotently merge entries, which may be out of order, and write invalid ones to the dead-letter output."""
        validated_df = validate_after_images(entries, self._source.contract).selectExpr(
            "*", f"{IS_USABLE} AS usable"
        )
        dead_letter_expr = f"IF(usable, NULL, struct({', '.join(ENTRY_COLUMNS)}, after_errors)) AS unusable"
        with cached(
            validated_df.selectExpr(
                "record_id", "log_offset", "state", "usable", dead_letter_expr
            )
        ) as batch_df:
            self._set_aside.append(
                batch_id, batch_df.where("NOT usable").selectExpr("unusable.*")
            )
            self.table.merge(batch_id, batch_df.where("usable"))

    def states(self) -> DataFrame:
        """Return non-deleted records: `record_id`, `state` and the last applied `log_offset` (null if unchanged)."""
        return self.table.read().where("state IS NOT NULL")

    def unusable_entries(self) -> DataFrame:
        """Return the dead-letter entries of committed batches, excluding interrupted batches."""
        return self._set_aside.read(
            sorted({*self._set_aside.batch_ids()} & {*self.table.batch_ids()})
        )
