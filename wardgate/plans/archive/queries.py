"""Audit and maintenance queries for the envelopes written by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from wardgate.jobs import archive_upkeep
from wardgate.operators import archive_audit
from wardgate.plans.hospital import AS_OF, CATALOG, READINGS, create_scratch_outputs
from wardgate.sources.archive import parse_lines, read_archive
from wardgate.sources.tables import resolve_input_path


def _read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, resolve_input_path(spark, data_dir, "envelope_archive"))


def envelope_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-blank archive line with its origin and its envelope fields, if any."""
    return archive_audit.build_line_index(
        parse_lines(_read_archive_lines(spark, data_dir))
    )


def trace_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes whose trace id is missing, incorrect or unverifiable."""
    return archive_audit.find_invalid_trace_ids(
        parse_lines(_read_archive_lines(spark, data_dir))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields observed for each source and schema version, to detect schema drift."""
    return archive_audit.payload_fields(
        parse_lines(_read_archive_lines(spark, data_dir))
    )


def ingestion_latency_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency, lag and throughput of each earlier run from its output file."""
    return archive_audit.compute_run_timings(
        parse_lines(_read_archive_lines(spark, data_dir))
    )


def archive_replay_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the readings table from the archive, deduplicated to one row per reading."""
    return archive_upkeep.rebuild_table(
        _read_archive_lines(spark, data_dir),
        READINGS,
        create_scratch_outputs(spark, "rebuilt_readings"),
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive by dataset and month, and return file and envelope counts before and after."""
    return archive_upkeep.compact_archive(
        _read_archive_lines(spark, data_dir),
        create_scratch_outputs(spark, "compacted_archive"),
    )


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive without its expired envelopes, and return purged and retained counts per dataset."""
    outputs = create_scratch_outputs(spark, "retained_archive")
    return archive_upkeep.purge_expired(
        _read_archive_lines(spark, data_dir), CATALOG.datasets.values(), AS_OF, outputs
    )
