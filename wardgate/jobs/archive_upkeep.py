"""Envelope archive maintenance: compaction, retention and table rebuilds.

Each job writes a new archive or table under the output root without modifying its input. Blank lines
are dropped, and corrupt lines are quarantined with their source location.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Dataset, Source
from wardgate.errors import ConfigurationError
from wardgate.execution import cached, run_concurrently, materialize
from wardgate.functions.sql import literal
from wardgate.functions.times import month_start
from wardgate.operators.archive_audit import INGESTION_TIME, get_latest_payloads
from wardgate.operators.rows import aggregate
from wardgate.sources.archive import ARCHIVE_COLUMNS, parse_lines
from wardgate.sources.folders import JobFolders
from wardgate.sources.formats import PARQUET, TEXT

TARGET_FILE_BYTES = 256 * 2**20

_PARTITION_COLUMNS = ["dataset", "month"]

# Dataset IDs come from the data, so any ID that is not a safe directory name is replaced by its hash.
_DATASET_PARTITION_EXPR = """
    CASE WHEN dataset_id IS NULL THEN '-none'
         WHEN dataset_id RLIKE r'^[a-z0-9][a-z0-9_.-]{0,99}\\z' THEN dataset_id
         ELSE concat('-', sha2(dataset_id, 256)) END"""


def _parse_archive_metadata(lines_df: DataFrame) -> DataFrame:
    return (
        parse_lines(lines_df)
        .where("NOT blank")
        .selectExpr(
            *ARCHIVE_COLUMNS,
            "envelope IS NULL AS corrupt",
            "envelope.dataset_id",
            f"{INGESTION_TIME} AS ingested_at",
        )
    )


def _check_not_overwriting_input(lines_df: DataFrame, target_path: str) -> None:
    if not storage.exists(lines_df.sparkSession, target_path):
        return
    target_prefix = f"{storage.absolute_path(lines_df.sparkSession, target_path)}/"
    reads_from_target = any(target_prefix in file for file in lines_df.inputFiles())
    if (
        reads_from_target
        or not lines_df.where(
            f"contains(file_path, {literal(target_prefix)})"
        ).isEmpty()
    ):
        raise ConfigurationError(
            f"The job would overwrite its own input {target_path}; choose another output"
        )


def _set_aside(corrupt_df: DataFrame, folders: JobFolders) -> None:
    PARQUET.write(
        corrupt_df.selectExpr(*ARCHIVE_COLUMNS), folders.set_aside, "overwrite"
    )


def compact_archive(
    lines_df: DataFrame, folders: JobFolders, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Deduplicate envelope lines and rewrite them partitioned by dataset and ingestion month.

    A partition's file count scales with its size, so large months are written in parallel, but is capped at its
    input file count. Returns per-partition file and envelope counts for the input and as read back from the output.
    """
    spark = lines_df.sparkSession
    _check_not_overwriting_input(lines_df, folders.archive)
    with cached(_parse_archive_metadata(lines_df)) as parsed_df:
        envelopes_df = (
            parsed_df.where("NOT corrupt")
            .selectExpr("*", f"{month_start('ingested_at')} AS ingestion_month")
            .selectExpr(
                "*",
                f"{_DATASET_PARTITION_EXPR} AS dataset",
                "coalesce(string(ingestion_month), '-none') AS month",
            )
        )
        input_stats_df = aggregate(
            envelopes_df,
            [*_PARTITION_COLUMNS, "dataset_id", "ingestion_month"],
            files_before="count(DISTINCT file_path)",
            envelopes_before="count(*)",
            size="sum(octet_length(line_text))",
        )
        input_stats_df = materialize(input_stats_df, "archive-folders")
        file_counts_df = input_stats_df.selectExpr(
            *_PARTITION_COLUMNS,
            f"least(files_before, ceil(size / {target_bytes})) AS files",
        )
        writes = [
            lambda: _write_compacted(envelopes_df, file_counts_df, folders.archive),
            lambda: _set_aside(parsed_df.where("corrupt"), folders),
        ]
        run_concurrently(spark, writes)
    return input_stats_df.join(
        _read_partition_stats(spark, folders.archive), _PARTITION_COLUMNS, "left"
    ).drop(*_PARTITION_COLUMNS, "size")


def _read_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    lines_df = TEXT.read(spark, path, "line_text string", recursiveFileLookup="true")
    file_stats_df = aggregate(
        lines_df.selectExpr("_metadata.file_path"), ["file_path"], lines="count(*)"
    )
    partition_exprs = [
        f"regexp_extract(file_path, '.*/{name}=([^/]+)/', 1) AS {name}"
        for name in _PARTITION_COLUMNS
    ]
    return aggregate(
        file_stats_df,
        partition_exprs,
        envelopes_after="sum(lines)",
        files_after="count(*)",
    )


def _write_compacted(
    envelopes_df: DataFrame, file_counts_df: DataFrame, path: str
) -> None:
    deduped_df = envelopes_df.selectExpr(*_PARTITION_COLUMNS, "line_text").distinct()
    salted_df = deduped_df.join(file_counts_df, _PARTITION_COLUMNS).selectExpr(
        "*", "pmod(xxhash64(line_text), files) AS file_no"
    )
    num_partitions = int(
        envelopes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    output_df = salted_df.repartition(
        num_partitions, *_PARTITION_COLUMNS, "file_no"
    ).selectExpr(*_PARTITION_COLUMNS, "line_text")
    TEXT.write(
        output_df,
        path,
        "overwrite",
        _PARTITION_COLUMNS,
        partitionOverwriteMode="static",
    )


def retained_archive(folders: JobFolders) -> str:
    """Return the path of the table written by `purge_expired`, which can be read with `read_archive`."""
    return f"{folders.archive}.parquet"


def purge_expired(
    lines_df: DataFrame,
    datasets: Iterable[Dataset],
    as_of: datetime,
    folders: JobFolders,
) -> DataFrame:
    """Write a copy of the archive, excluding envelopes older than their dataset's retention period.

    Envelopes with no valid ingestion timestamp or no retention policy are retained. Returns counts per dataset.
    """
    target_path = retained_archive(folders)
    _check_not_overwriting_input(lines_df, target_path)
    dataset_cutoffs = [
        f"IF(dataset_id = {literal(dataset.dataset_id)}, {literal(as_of)} - INTERVAL {dataset.retention}, NULL)"
        for dataset in datasets
        if dataset.retention
    ]
    cutoff_expr = f"coalesce({', '.join([*dataset_cutoffs, 'timestamp(NULL)'])})"
    parsed_df = _parse_archive_metadata(lines_df).selectExpr(
        "*", f"{cutoff_expr} AS cutoff"
    )
    with cached(
        parsed_df.selectExpr("*", "coalesce(ingested_at < cutoff, FALSE) AS expired")
    ) as parsed_df:
        envelopes_df = parsed_df.where("NOT corrupt")
        retained_df = envelopes_df.where("NOT expired").selectExpr(*ARCHIVE_COLUMNS)
        PARQUET.write(retained_df, target_path, "overwrite")
        report_df = aggregate(
            envelopes_df,
            ["dataset_id", "cutoff"],
            purged_count="count_if(expired)",
            kept_count="count_if(NOT expired)",
            oldest_kept="min(ingested_at) FILTER (WHERE NOT expired)",
        )
        actions = [
            lambda: materialize(report_df, "retention"),
            lambda: _set_aside(parsed_df.where("corrupt"), folders),
        ]
        return run_concurrently(lines_df.sparkSession, actions)[0]


def rebuild_table(
    lines_df: DataFrame, source: Source, folders: JobFolders
) -> DataFrame:
    """Write and return a source's typed table, deduplicated to the latest archived payload per record."""
    parsed_df = parse_lines(lines_df).where("NOT blank")
    pruned_df = parsed_df.selectExpr(
        "file_path",
        "line_no",
        "IF(envelope IS NULL, line_text, NULL) AS line_text",
        "envelope",
    )
    with cached(pruned_df) as parsed_df:
        latest_df = get_latest_payloads(parsed_df, source)
        PARQUET.write(latest_df, folders.table, "overwrite")
        _set_aside(parsed_df.where("envelope IS NULL"), folders)
    return PARQUET.read(lines_df.sparkSession, folders.table, latest_df.schema)
