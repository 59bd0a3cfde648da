"""Catalog data model for datasets, sources and ingestion jobs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self, TypeVar

from wardgate.catalog.contract import Contract, Policy
from wardgate.errors import ConfigurationError

Entry = TypeVar("Entry")

# Allowed values for source metadata settings.
SOURCE_TYPES = ("api", "db", "file", "stream")
EXTRACTION_MODES = ("pull", "push", "query_based")

# Delivery interval in seconds for each frequency. The caller supplies the interval for 'real-time'.
REAL_TIME = "real-time"
DELIVERY_SECONDS = {"hourly": 3600, "daily": 86_400, "weekly": 604_800}

_RETENTION = re.compile(r"[0-9]+ (day|month|year)s?")


class JobKind(StrEnum):
    """A job's ingestion method. The last three are change data capture (CDC) strategies."""

    INITIAL_LOAD = "initial_load"
    STREAM = "stream"
    TIMESTAMP_CDC = "timestamp_cdc"
    TRIGGER_CDC = "trigger_cdc"
    LOG_CDC = "log_cdc"


class Scenario(StrEnum):
    """The arrival pattern of a job's input: incremental or a single burst."""

    STEADY = "steady"
    BURST = "burst"


@dataclass(frozen=True)
class Dataset:
    """A published dataset. `retention` is a period such as '90 days' or '7 years'; None means indefinite."""

    dataset_id: str
    schema_version: str = "v1"
    retention: str | None = None
    domain: str | None = None
    classification: str | None = None

    def __post_init__(self) -> None:
        if self.retention is not None and not _RETENTION.fullmatch(self.retention):
            raise ConfigurationError(
                f"Retention {self.retention!r} is not a count of days, months or years"
            )


@dataclass(frozen=True)
class Source:
    """A data source with rows keyed by `key_columns` and timestamped by `watermark_column`.

    For each key, the row with the latest `version_column` is current. Set `single_line_csv` if
    values never contain line breaks, so that large CSV files can be split and read in parallel.
    """

    source_id: str
    contract: Contract
    dataset: Dataset
    key_columns: tuple[str, ...]
    watermark_column: str = "last_updated_at"
    version_column: str = "last_updated_at"
    source_type: str = "file"
    extraction_mode: str = "query_based"
    change_capture_mode: str = "FULL_SNAPSHOT"
    frequency: str | None = None
    single_line_csv: bool = False

    def __post_init__(self) -> None:
        if not self.key_columns:
            raise ConfigurationError(f"Source {self.source_id} needs a key")
        for column in (*self.key_columns, self.watermark_column, self.version_column):
            self.contract.field(column)
        _check_choice("source type", self.source_type, SOURCE_TYPES)
        _check_choice("extraction mode", self.extraction_mode, EXTRACTION_MODES)

    @property
    def key(self) -> str:
        """The single key column, for jobs that generate keys and do not support composite keys."""
        if len(self.key_columns) > 1:
            raise ConfigurationError(
                f"This job needs a key of one column, which {self.source_id} does not have"
            )
        return self.key_columns[0]

    def allowed_gap_seconds(self, real_time_seconds: int) -> int | None:
        """Return the maximum seconds allowed between deliveries, or None if the frequency is unset or unknown."""
        return {**DELIVERY_SECONDS, REAL_TIME: real_time_seconds}.get(self.frequency)

    def under(self, policy: Policy) -> Self:
        """Return a copy of this source whose contract uses the given policy."""
        return replace(self, contract=self.contract.under(policy))


@dataclass(frozen=True)
class Job:
    """An ingestion job for a single source.

    CDC jobs that read a change log specify its table in `log_table`. Jobs with `on_demand` set are
    excluded from the full run.
    """

    job_id: str
    kind: JobKind
    source: Source
    log_table: str | None = None
    on_demand: bool = False

    @property
    def execution_mode(self) -> str:
        """The execution mode reported in telemetry for this kind of job."""
        return {JobKind.INITIAL_LOAD: "BATCH", JobKind.STREAM: "STREAMING"}.get(
            self.kind, "CDC_CONTINUOUS"
        )

    @property
    def input_table(self) -> str:
        return self.log_table or self.source.source_id


@dataclass(frozen=True)
class Catalog:
    """The datasets, sources and jobs configured for a site, keyed by ID."""

    datasets: Mapping[str, Dataset]
    sources: Mapping[str, Source]
    jobs: Mapping[str, Job]

    def source(self, source_id: str) -> Source:
        return look_up("source", source_id, self.sources)

    def job(self, job_id: str, *kinds: JobKind) -> Job:
        """Return the job with this ID, requiring it to match one of `kinds` if any are given."""
        return look_up(
            "job",
            job_id,
            {
                name: job
                for name, job in self.jobs.items()
                if job.kind in (kinds or JobKind)
            },
        )

    def regular_jobs(self, *kinds: JobKind) -> list[Job]:
        """Return the jobs of the given kinds that are included in a full run."""
        return [
            job for job in self.jobs.values() if job.kind in kinds and not job.on_demand
        ]


def look_up(entry_type: str, name: str, entries: Mapping[str, Entry]) -> Entry:
    """Return the named entry, or raise a ConfigurationError listing the valid names."""
    _check_choice(entry_type, name, tuple(entries))
    return entries[name]


def _check_choice(label: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ConfigurationError(
            f"Unknown {label} '{value}'; choose one of {', '.join(choices)}"
        )
