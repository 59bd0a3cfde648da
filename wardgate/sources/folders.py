"""Directory layout of job outputs under an output root."""

from dataclasses import dataclass


def telemetry_folder(root: str) -> str:
    return f"{root}/telemetry"


@dataclass(frozen=True)
class JobFolders:
    """Output paths for one job, laid out as `<root>/<output type>/<name>`. A job writes only to these paths."""

    root: str
    name: str

    def of(self, output_type: str) -> str:
        return f"{self.root}/{output_type}/{self.name}"

    @property
    def accepted(self) -> str:
        return self.of("accepted")

    @property
    def quarantine(self) -> str:
        """Path for rows that violate their data contract."""
        return self.of("quarantine")

    @property
    def rejected(self) -> str:
        return self.of("rejected")

    @property
    def set_aside(self) -> str:
        """Dead-letter path for unparseable input: corrupt lines, malformed records and invalid log entries."""
        return self.of("set_aside")

    @property
    def error_report(self) -> str:
        return self.of("error_reports")

    @property
    def events(self) -> str:
        return self.of("change_events")

    @property
    def archive(self) -> str:
        return self.of("archives")

    @property
    def table(self) -> str:
        return self.of("tables")

    @property
    def checkpoint(self) -> str:
        return self.of("checkpoints")

    @property
    def run_log(self) -> str:
        """Path for run logs, with one document per CDC run or micro-batch."""
        return self.of("run_logs")

    @property
    def telemetry(self) -> str:
        return f"{telemetry_folder(self.root)}/{self.name}"

    @property
    def summary(self) -> str:
        return f"{self.of('summaries')}.json"
