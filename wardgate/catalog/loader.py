"""Load a catalog from a folder of TOML or JSON files."""

import json
import tomllib
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from wardgate.catalog.contract import Contract
from wardgate.catalog.model import (
    Catalog,
    Dataset,
    Entry,
    Job,
    JobKind,
    Source,
    look_up,
)
from wardgate.errors import ConfigurationError

_PARSERS = {"toml": tomllib.loads, "json": json.loads}


@cache
def hospital_catalog() -> Catalog:
    """Return the built-in catalog of the five hospital feeds."""
    return load_catalog(files(__package__) / "hospital")


def load_catalog(folder: str | Traversable) -> Catalog:
    """Load the `contracts`, `datasets`, `sources` and `jobs` files, each a mapping of IDs to entries."""
    folder = Path(folder) if isinstance(folder, str) else folder
    contracts = _load(folder, "contracts", Contract.from_document)
    datasets = _load(
        folder, "datasets", lambda dataset_id, entry: Dataset(dataset_id, **entry)
    )

    def build_source(source_id: str, entry: dict[str, Any]) -> Source:
        contract = look_up("contract", entry.pop("contract"), contracts)
        dataset = look_up("dataset", entry.pop("dataset"), datasets)
        key = entry.pop("key")
        return Source(
            source_id,
            contract,
            dataset,
            (key,) if isinstance(key, str) else tuple(key),
            **entry,
        )

    sources = _load(folder, "sources", build_source)

    def build_job(job_id: str, entry: dict[str, Any]) -> Job:
        kind = JobKind(entry.pop("kind"))
        return Job(
            job_id, kind, look_up("source", entry.pop("source"), sources), **entry
        )

    return Catalog(datasets, sources, _load(folder, "jobs", build_job))


def _load(
    folder: Traversable, name: str, build_entry: Callable[[str, dict[str, Any]], Entry]
) -> dict[str, Entry]:
    for suffix, parse in _PARSERS.items():
        file = folder / f"{name}.{suffix}"
        if file.is_file():
            try:
                entries = parse(file.read_text(encoding="utf-8"))
                return {
                    entry_id: build_entry(entry_id, entry)
                    for entry_id, entry in entries.items()
                }
            except KeyError as error:
                raise ConfigurationError(
                    f"{file}: an entry lacks the setting {error}"
                ) from error
            except (TypeError, ValueError) as error:
                raise ConfigurationError(f"{file}: {error}") from error
    raise ConfigurationError(f"{folder} holds neither {name}.toml nor {name}.json")
