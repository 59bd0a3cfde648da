"""CLI command handlers. Each runs a job and returns a short summary to print."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardgate import storage
from wardgate.catalog import Catalog, JobKind, Scenario
from wardgate.catalog.model import look_up
from wardgate.execution import summarize
from wardgate.full_run import PHASES, FullRun
from wardgate.jobs import archive_upkeep, profiling
from wardgate.jobs.capture_scenarios import (
    STRATEGIES,
    create_capture,
    compare_strategies,
)
from wardgate.jobs.deliveries import UpsertTable
from wardgate.jobs.delivery_load import DeliveryLoad
from wardgate.jobs.initial_load import InitialLoad, load_all_sources
from wardgate.jobs.quarantine import Quarantine
from wardgate.jobs.replica import Replica
from wardgate.jobs.republish import republish_extract
from wardgate.jobs.telemetry import consolidate_telemetry
from wardgate.jobs.yearly_export import YearlyExport
from wardgate.operators.clinical import STAY_COLUMNS
from wardgate.operators.synthesis import DEFAULT_MULTIPLIER, DEFAULT_SEED
from wardgate.operators.versions import get_current_rows
from wardgate.plans.registry import discover_queries
from wardgate.sources.archive import read_archive
from wardgate.sources.change_logs import parse_trigger_log, wal_entries
from wardgate.sources.deliveries import read_deliveries
from wardgate.sources.folders import JobFolders, telemetry_folder
from wardgate.sources.formats import CSV, EVENT_PARQUET, JSON_LINES, PARQUET
from wardgate.sources.tables import read_extract, read_source, read_sources, read_table
from wardgate.sources.telemetry import read_telemetry
from wardgate.streaming.deduplication import FirstArrivals
from wardgate.streaming.feeds import delivery_feed, source_feed
from wardgate.streaming.file_intake import FileIntake
from wardgate.streaming.ingest import run_scenarios
from wardgate.streaming.monitoring import (
    HourlyQuality,
    MonitoringSessions,
    StayEnrichment,
)

FORMATS = {"parquet": PARQUET, "json": JSON_LINES, "csv": CSV}
EVENT_FORMATS = {"parquet": EVENT_PARQUET, "json": JSON_LINES}
LIVE_VIEWS = {
    "first_arrivals": FirstArrivals,
    "hourly_quality": HourlyQuality,
    "sessions": MonitoringSessions,
}


@dataclass(frozen=True)
class Site:
    """The Spark session, catalog and paths shared by all commands."""

    spark: SparkSession
    catalog: Catalog
    data_dir: str
    output_root: str

    def folders(self, name: str) -> JobFolders:
        return JobFolders(self.output_root, name)

    def extracts(self) -> profiling.Extracts:
        return read_sources(self.spark, self.data_dir, self.catalog.sources.values())

    def raw(self, source_id: str, table: str | None = None) -> DataFrame:
        return read_source(
            self.spark, self.data_dir, self.catalog.source(source_id), table
        )

    def archive(self, path: str) -> DataFrame:
        """Read an archive, failing on a missing path so a typo cannot overwrite valid outputs with empty data."""
        return read_archive(self.spark, storage.require_path(self.spark, path))


Handler = Callable[[Site, Namespace], Any]
Argument = tuple[str, dict[str, Any]]

COMMANDS: dict[str, tuple[Handler, tuple[Argument, ...]]] = {}


def argument(name: str, **options: Any) -> Argument:
    """Define a command argument using the options of `ArgumentParser.add_argument`."""
    return name, options


def command(*arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a handler as a command named after the function, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, arguments
        return handler

    return register


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


_JOB = argument("job", help="id of a job in the catalog")
_SOURCE = argument("source", help="id of a source in the catalog")
_SNAPSHOT = argument(
    "--snapshot",
    action="store_true",
    help="then store the whole merged table as plain Parquet",
)
_FILES = argument("files", help="folder of CSV files, or .parquet table of them")
_ARCHIVE = argument(
    "archive", help="folder of JSON-lines files, or .parquet table of their lines"
)


@command(
    argument(
        "--phase",
        action="append",
        choices=PHASES,
        help="run only this phase; may be repeated",
    ),
    argument(
        "--run-id", default="initial", help="repeat an id to complete a stopped run"
    ),
)
def run(site: Site, args: Namespace) -> Any:
    """Run all phases in order."""
    full_run = FullRun(
        site.spark, site.catalog, site.data_dir, site.output_root, args.run_id
    )
    return [asdict(summary) for summary in full_run.run(args.phase or PHASES)]


@command(
    argument("--multiplier", type=int, default=DEFAULT_MULTIPLIER),
    argument("--seed", type=int, default=DEFAULT_SEED),
)
def profile(site: Site, args: Namespace) -> Any:
    """Profile every source, generate synthetic data from it and compare the two."""
    return profiling.profile_and_synthesize(
        site.spark, site.extracts(), site.output_root, args.multiplier, args.seed
    )


@command()
def propose_contracts(site: Site, args: Namespace) -> Any:
    """Infer a data contract for every source from its data."""
    contracts = profiling.propose_contracts(
        site.spark, site.extracts(), site.output_root
    )
    return {
        contract.contract_id: contract.to_document() for contract in contracts.values()
    }


@command(
    argument("job", nargs="?", help="id of one initial load; all if left out"),
    argument(
        "--ingested-at",
        type=utc_time,
        help="time to stamp on the envelopes; now if left out",
    ),
    argument(
        "--strict", action="store_true", help="fail if a required column is missing"
    ),
)
def load(site: Site, args: Namespace) -> Any:
    """Load full extracts and write envelopes, quarantined rows and error reports."""
    options = {"ingested_at": args.ingested_at, "strict": args.strict}
    if args.job is None:
        return load_all_sources(
            site.spark, site.catalog, site.data_dir, site.output_root, **options
        )
    job = site.catalog.job(args.job, JobKind.INITIAL_LOAD)
    extract = read_extract(site.spark, site.data_dir, job.source)
    return InitialLoad(site.spark, job, site.output_root).run(extract, **options)


@command(_JOB, _FILES)
def load_files(site: Site, args: Namespace) -> Any:
    """Load CSV files with all their columns, rejecting files that are missing a required column."""
    job = site.catalog.job(args.job, JobKind.INITIAL_LOAD)
    return DeliveryLoad(site.spark, job, site.output_root).run(
        read_deliveries(site.spark, args.files)
    )


@command(_JOB)
def reprocess(site: Site, args: Namespace) -> Any:
    """Clean the quarantined rows of an initial load and release those that pass validation."""
    outcomes_df = Quarantine(
        site.spark, site.catalog.job(args.job, JobKind.INITIAL_LOAD), site.output_root
    ).reprocess()
    return summarize(
        outcomes_df,
        released="count_if(outcome = 'released')",
        held="count_if(outcome = 'held')",
    )


@command(_SOURCE)
def export(site: Site, args: Namespace) -> Any:
    """Export the accepted rows of a source as JSON Lines, one batch per year."""
    job = YearlyExport(site.spark, site.catalog.source(args.source), site.output_root)
    job.run(site.raw(args.source))
    return {"years": job.output.batch_ids()}


@command(
    _JOB,
    argument(
        "--scenario",
        nargs="+",
        choices=list(map(str, Scenario)),
        default=["steady"],
        help="each is its own job",
    ),
)
def stream(site: Site, args: Namespace) -> Any:
    """Ingest the files added to a source table since the last run."""
    job = site.catalog.job(args.job, JobKind.STREAM)
    feed = source_feed(site.spark, site.data_dir, job.source)
    return [
        summary
        for _, summary in run_scenarios(
            site.spark, job, feed, site.output_root, args.scenario
        )
    ]


@command(
    _SOURCE,
    argument("view", choices=[*LIVE_VIEWS, "with_stays"]),
    argument(
        "--stays",
        default="encounter_master",
        help="the source of encounters for with_stays",
    ),
    _SNAPSHOT,
)
def monitor(site: Site, args: Namespace) -> Any:
    """Refresh a streaming view of the readings."""
    source = site.catalog.source(args.source)
    folders = site.folders(f"{args.source}_{args.view}")
    if args.view in LIVE_VIEWS:
        job = LIVE_VIEWS[args.view](site.spark, source, folders)
    else:
        stays_df = get_current_rows(
            site.raw(args.stays), site.catalog.source(args.stays), STAY_COLUMNS
        )
        job = StayEnrichment(site.spark, source, folders, stays_df)
    job.drain(source_feed(site.spark, site.data_dir, source))
    if args.snapshot and isinstance(job, HourlyQuality | MonitoringSessions):
        job.table.snapshot()
    return {"updated": folders.name}


@command(_SOURCE, argument("folder", help="where the CSV files land"))
def take_in_files(site: Site, args: Namespace) -> Any:
    """Ingest the CSV files that have landed since the last run and record them in the ledger."""
    intake = FileIntake(
        site.spark,
        site.catalog.source(args.source),
        site.folders(f"{args.source}_intake"),
    )
    intake.drain(delivery_feed(site.spark, args.folder))
    return summarize(
        intake.ledger.read(), files="count(*)", accepted_records="sum(accepted_records)"
    )


@command(
    _SOURCE,
    _FILES,
    argument(
        "batch_id", type=int, help="counts up from 0; a repeated batch is ignored"
    ),
    _SNAPSHOT,
)
def upsert_files(site: Site, args: Namespace) -> Any:
    """Upsert a batch of CSV files into a source's current-state table."""
    files = read_deliveries(site.spark, args.files)
    target = UpsertTable(site.spark, site.catalog.source(args.source), site.output_root)
    target.load(site.raw(args.source))
    target.merge(args.batch_id, files)
    if args.snapshot:
        target.table.snapshot()
    return {"merged": args.batch_id}


@command(
    _JOB,
    argument("--reset", action="store_true", help="read all input again"),
    argument("--event-format", choices=EVENT_FORMATS, default="parquet"),
)
def capture(site: Site, args: Namespace) -> Any:
    """Emit CDC events for changes since the job's checkpoint."""
    event_format = EVENT_FORMATS[args.event_format]
    job = create_capture(
        site.spark,
        site.catalog.job(args.job),
        site.output_root,
        event_format=event_format,
    )
    if args.reset:
        job.reset()
    return asdict(job.run_on(site.data_dir))


@command()
def compare_capture(site: Site, args: Namespace) -> Any:
    """Run the regular CDC jobs under the steady and burst scenarios."""
    return compare_strategies(
        site.spark,
        site.catalog.regular_jobs(*STRATEGIES),
        site.data_dir,
        site.output_root,
    )


@command(_JOB, _SNAPSHOT)
def replicate(site: Site, args: Namespace) -> Any:
    """Update a source's replica from the change log of a trigger-based or log-based CDC job."""
    job = site.catalog.job(args.job, JobKind.TRIGGER_CDC, JobKind.LOG_CDC)
    log_df = read_table(site.spark, site.data_dir, job.input_table)
    replica = Replica(site.spark, job.source, site.folders(f"{job.job_id}_replica"))
    replica.load(site.raw(job.source.source_id))
    replica.catch_up(
        wal_entries(log_df, job.source)
        if job.kind is JobKind.LOG_CDC
        else parse_trigger_log(log_df)
    )
    if args.snapshot:
        replica.table.snapshot()
    return {"applied_offset": replica.applied_offset()}


@command(
    _SOURCE,
    argument("new_table", help="table of the next extract"),
    argument("--start-offset", type=int, default=0, help="offset of the first event"),
)
def republish(site: Site, args: Namespace) -> Any:
    """Emit change events that retract a source's extract and publish the next one."""
    extracts = site.raw(args.source), site.raw(args.source, args.new_table)
    events_df = republish_extract(
        *extracts, site.catalog.source(args.source), site.output_root, args.start_offset
    )
    return summarize(events_df, events="count(*)", last_offset="max(offset)")


@command(_ARCHIVE)
def compact_archive(site: Site, args: Namespace) -> Any:
    """Compact an archive into a small number of files per dataset and month."""
    report_df = archive_upkeep.compact_archive(
        site.archive(args.archive), site.folders("compacted_archive")
    )
    return summarize(
        report_df,
        before="sum(envelopes_before)",
        after="sum(envelopes_after)",
        files="sum(files_after)",
    )


@command(_ARCHIVE, argument("--as-of", type=utc_time, help="now if left out"))
def purge_archive(site: Site, args: Namespace) -> Any:
    """Write a copy of an archive, excluding envelopes past their retention period."""
    as_of = args.as_of or datetime.now(UTC)
    folders = site.folders(f"retained_archive_{as_of:%Y%m%dT%H%M%S}")
    archive_df = site.archive(args.archive)
    report_df = archive_upkeep.purge_expired(
        archive_df, site.catalog.datasets.values(), as_of, folders
    )
    counts = summarize(report_df, purged="sum(purged_count)", kept="sum(kept_count)")
    return {"archive": archive_upkeep.retained_archive(folders), **counts}


@command(_ARCHIVE, _SOURCE)
def rebuild_table(site: Site, args: Namespace) -> Any:
    """Rebuild a source's typed table from archived envelopes."""
    archive_df = site.archive(args.archive)
    folders = site.folders(f"{args.source}_rebuilt")
    return {
        "rows": archive_upkeep.rebuild_table(
            archive_df, site.catalog.source(args.source), folders
        ).count()
    }


@command()
def telemetry(site: Site, args: Namespace) -> Any:
    """Consolidate the telemetry of all jobs under the output root."""
    return consolidate_telemetry(
        read_telemetry(site.spark, telemetry_folder(site.output_root)), site.output_root
    )


@command(
    argument("name", help="one of the named queries"),
    argument("--format", choices=FORMATS, default="parquet"),
)
def query(site: Site, args: Namespace) -> Any:
    """Run a named query on the hospital tables and write the result."""
    result_df = look_up("query", args.name, discover_queries())(
        site.spark, site.data_dir
    )
    path = site.folders(args.name).of("reports")
    FORMATS[args.format].write(result_df, path, "overwrite")
    return {"written": path}
