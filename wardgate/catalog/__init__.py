"""Ingestion catalog: definitions of data contracts, datasets, sources and jobs."""

from wardgate.catalog.contract import Contract, Field, LogicalType, Policy, UnitRule
from wardgate.catalog.loader import hospital_catalog, load_catalog
from wardgate.catalog.model import Catalog, Dataset, Job, JobKind, Scenario, Source

__all__ = [
    "Catalog",
    "Contract",
    "Dataset",
    "Field",
    "Job",
    "JobKind",
    "LogicalType",
    "Policy",
    "Scenario",
    "Source",
    "UnitRule",
    "hospital_catalog",
    "load_catalog",
]
