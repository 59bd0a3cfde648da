import json
import shutil
from importlib.resources import files

import pytest

from wardgate.catalog import Contract, JobKind, Policy, hospital_catalog, load_catalog
from wardgate.errors import ConfigurationError


@pytest.fixture
def folder(tmp_path):
    return shutil.copytree(files("wardgate.catalog") / "hospital", tmp_path / "catalog")


def test_job_resolves_contract_and_dataset():
    job = hospital_catalog().job("job_initial_load_labs")
    assert job.source.contract.policy is Policy.QUARANTINE
    assert (job.source.dataset.dataset_id, job.execution_mode) == (
        "lab_results_dataset",
        "BATCH",
    )


def test_regular_jobs_excludes_on_demand_jobs():
    regular_jobs = hospital_catalog().regular_jobs(JobKind.TIMESTAMP_CDC)
    assert [job.job_id for job in regular_jobs] == ["job_timestamp_cdc_vitals"]


def test_job_lookup_rejects_mismatched_kind():
    with pytest.raises(ConfigurationError, match="choose one of job_stream_vitals"):
        hospital_catalog().job("job_trigger_cdc", JobKind.STREAM)


def test_contracts_round_trip_through_json():
    for source in hospital_catalog().sources.values():
        document = json.loads(json.dumps(source.contract.to_document()))
        assert (
            Contract.from_document(source.contract.contract_id, document)
            == source.contract
        )


@pytest.mark.parametrize(
    ("file", "right", "wrong", "complaint"),
    [
        ("contracts", '"QUARANTINE"', '"IGNORE"', "IGNORE"),
        ("contracts", "required = true", "requierd = true", "requierd"),
        ("contracts", 'name = "patient_id"', 'name = "encounter_id"', "distinct names"),
        ("sources", 'key = "event_id"', 'key = "reading_id"', "no column 'reading_id'"),
        ("sources", 'dataset = "mortality_dataset"', "", "lacks the setting 'dataset'"),
        ("datasets", "90 days", "a while", "Retention"),
        ("jobs", 'source = "lab_results"', 'source = "labs"', "Unknown source 'labs'"),
    ],
)
def test_configuration_errors_include_file_name(folder, file, right, wrong, complaint):
    path = folder / f"{file}.toml"
    path.write_text(path.read_text().replace(right, wrong))
    with pytest.raises(ConfigurationError, match=f"{file}.toml.*{complaint}"):
        load_catalog(str(folder))
