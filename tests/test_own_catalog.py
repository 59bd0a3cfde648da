"""Test a custom catalog and CSV source that are independent of the built-in ones. The data is synthetic."""

import json
from pathlib import Path

import pytest

from tests.samples import raw, wal
from tests.support import sorted_tuples
from wardgate.catalog import load_catalog
from wardgate.cli import main
from wardgate.jobs.capture_scenarios import create_capture
from wardgate.jobs.deliveries import UpsertTable
from wardgate.jobs.initial_load import InitialLoad
from wardgate.operators.versions import get_extract_states

FILES = {
    "contracts.toml": """
        [scale_contract]
        fields = [
            { name = "weighing no", type = "int", required = true },
            { name = "weight.kg", type = "float", required = true },
            { name = "order", upper = true, allowed = ["BED", "NURSE'S CHAIR"], bad_tokens = ["UNSET"] },
            { name = "saved at", type = "datetime", required = true },
        ]
    """,
    "datasets.json": '{"weights": {"schema_version": "v7"}}',
    "sources.toml": """
        [scales]
        contract = "scale_contract"
        dataset = "weights"
        key = "weighing no"
        watermark_column = "saved at"
        version_column = "saved at"
        single_line_csv = true
    """,
    "jobs.toml": """
        load = { kind = "initial_load", source = "scales" }
        stream = { kind = "stream", source = "scales" }
        by_time = { kind = "timestamp_cdc", source = "scales" }
        by_log = { kind = "log_cdc", source = "scales", log_table = "wal_entries", on_demand = true }
    """,
    "scales.csv": (
        "weighing no,weight.kg,order,saved at\n"
        "1,70.5,bed,2025-03-01\n"
        "2.0,81, nurse's chair ,2025-03-02T10:00:00Z\n"
        "3,64,unset,2025-03-03\n"
        "4,heavy,SOFA,2025-03-04\n"
    ),
}


@pytest.fixture
def site(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    return str(tmp_path)


@pytest.fixture
def wardgate(spark, site, out, capsys):
    def run_cli(*args):
        assert main([*args, "--catalog", site, "--data", site, "--output", out]) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_pipeline_runs_end_to_end(spark, site, out, wardgate):
    assert [
        (summary["phase"], summary["records_written"], summary["records_failed"])
        for summary in wardgate("run")
    ] == [
        ("profile", 8, 0),
        ("initial_load", 3, 1),
        ("stream", 3, 1),
        ("timestamp_cdc", 3, 1),
        ("telemetry", 9, 3),
    ]
    catalog = load_catalog(site)
    initial_load = InitialLoad(spark, catalog.job("load"), out)
    payloads = sorted_tuples(initial_load.envelopes().select("payload.*"))
    assert [payload[:3] for payload in payloads] == [
        (1, 70.5, "BED"),
        (2, 81.0, "NURSE'S CHAIR"),
        (3, 64.0, None),
    ]
    assert sorted_tuples(initial_load.quarantined().select("errors")) == [
        ("order:invalid_enum,weight.kg:null_required",)
    ]
    assert (
        sorted_tuples(
            create_capture(spark, catalog.job("by_time"), out)
            .events()
            .select("after.*")
        )
        == payloads
    )


def test_capture_and_replication_from_write_ahead_log(spark, site, wardgate):
    after_image = {"weighing no": "1", "weight.kg": "71", "saved at": "2025-03-05"}
    entries = [
        (0, "UPDATE", "1", after_image),
        (1, "UPDATE", "1", {**after_image, "order": "SOFA"}),
        (2, "DELETE", "3", None),
    ]
    wal(spark, load_catalog(site).source("scales"), entries).write.parquet(
        f"{site}/wal_entries.parquet"
    )
    run_log = wardgate("capture", "by_log")
    assert (run_log["events_emitted"], run_log["quarantined"]) == (3, 1)
    assert wardgate("replicate", "by_log") == {"applied_offset": 2}


def test_composite_keys_are_supported(spark, site, out, wardgate):
    sources_path = Path(site, "sources.toml")
    sources_path.write_text(
        sources_path.read_text().replace(
            '"weighing no"', '["weighing no", "weight.kg"]'
        )
    )
    source = load_catalog(site).source("scales")
    table = UpsertTable(spark, source, out)
    rows = [
        ("1", "70", "bed", "2025-03-02"),
        ("1.0", " 70.0", None, "2025-03-01"),
        ("1", "71", None, "2025-03-01"),
    ]
    for batch_id in (0, 1, 2, 1):
        table.merge_rows(
            batch_id,
            raw(spark, source, [rows[batch_id], (None, "70", None, "2025-03-01")]),
        )
    assert sorted(row[:3] for row in sorted_tuples(table.read())) == [
        (1, 70.0, "BED"),
        (1, 71.0, None),
    ]
    assert table.quarantine.read().count() == 3
    assert sorted_tuples(
        get_extract_states(raw(spark, source, rows), source).select("record_id")
    ) == [
        ('["1","70.0"]',),
        ('["1","71.0"]',),
    ]
    assert wardgate("load", "load")["records_ingested"] == 3
