import csv
import gzip
import io
import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import utc_datetime, lab, raw, stay
from tests.support import failing, sort_rows, sorted_tuples
from wardgate import storage
from wardgate.catalog import Policy
from wardgate.errors import MissingColumnError, MissingInputError
from wardgate.jobs.initial_load import InitialLoad, load_all_sources
from wardgate.jobs.quarantine import Quarantine
from wardgate.jobs.yearly_export import YearlyExport
from wardgate.plans.hospital import CATALOG, ENCOUNTERS, LABS
from wardgate.sources.csv_tables import CsvTable
from wardgate.sources.folders import telemetry_folder
from wardgate.sources.tables import read_extract, read_source
from wardgate.sources.telemetry import read_telemetry

ENCOUNTER_JOB = CATALOG.job("job_initial_load_encounter")
LAB_JOB = CATALOG.job("job_initial_load_labs")


def output_counts(load):
    return [
        df.count()
        for df in (
            load.envelopes(),
            load.quarantined(),
            load.rejected(),
            load.error_report(),
        )
    ]


def test_summary_and_telemetry_match_outputs(spark, out):
    rows = [
        stay("a"),
        stay("a"),
        stay("b", last_updated_at="2025-03-01T09:00:30Z"),
        stay("c", age="?", gender="X"),
    ]
    load = InitialLoad(spark, ENCOUNTER_JOB, out)
    summary = load.run(
        raw(spark, ENCOUNTERS, rows), utc_datetime("2025-03-01T09:01:00")
    )
    assert output_counts(load) == [3, 1, 0, 2]
    assert [
        summary[name]
        for name in ("records_ingested", "records_quarantined", "error_count")
    ] == [3, 1, 2]
    assert (
        summary["ingestion_latency_seconds"],
        summary["processing_lag_seconds"],
    ) == (50, 30)
    assert (
        json.loads(Path(load.folders.summary).read_text())["records_total_input"] == 4
    )
    (run,) = read_telemetry(spark, telemetry_folder(out)).collect()
    assert (run.job_id, run.records_ingested, run.records_failed) == (
        ENCOUNTER_JOB.job_id,
        3,
        1,
    )
    assert run.throughput_rps > 0


def test_rerun_overwrites_previous_outputs(spark, out):
    raw_df = raw(
        spark, ENCOUNTERS, [stay("a"), stay("b", gender="f"), stay("c", gender="X")]
    )
    InitialLoad(spark, ENCOUNTER_JOB, out).run(raw_df)
    reject_load = InitialLoad(
        spark, replace(ENCOUNTER_JOB, source=ENCOUNTERS.under(Policy.REJECT)), out
    )
    summary = reject_load.run(raw_df)
    assert output_counts(reject_load) == [1, 0, 2, 2]
    assert (summary["records_rejected"], summary["records_failed"]) == (2, 2)
    assert read_telemetry(spark, telemetry_folder(out)).count() == 1


def test_strict_load_raises_on_missing_column(spark, out):
    with pytest.raises(MissingColumnError, match="age"):
        InitialLoad(spark, ENCOUNTER_JOB, out).run(
            raw(spark, ENCOUNTERS, [stay()]).drop("age"), strict=True
        )
    assert not Path(out).exists()


def test_missing_source_aborts_all_loads_before_writing(spark, tmp_path, out):
    with pytest.raises(MissingInputError, match="encounter_master"):
        load_all_sources(spark, CATALOG, str(tmp_path), out)
    assert not Path(out).exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_csv_extracts_map_columns_by_header_and_preserve_quoted_newlines(
    spark, tmp_path, line_end
):
    rows = [
        lab("a", result_comment='rack B\\12, "urgent"\nsigned\r\nagain '),
        lab(" b", test_name="Na"),
    ]
    with open(
        tmp_path / "lab_results.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.DictWriter(
            file,
            [*reversed(LABS.contract.columns), "analyser"],
            lineterminator=line_end,
        )
        writer.writeheader()
        writer.writerows(rows)
    assert sorted_tuples(read_source(spark, str(tmp_path), LABS)) == sorted_tuples(
        raw(spark, LABS, rows)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_arbitrary_text_round_trips_and_records_with_extra_fields_are_malformed(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", '"', "\\", "\n", "\r\n", "#", "x" * 300]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randint(1, 5)))
            for _ in range(rng.choice([2, 3, 3, 3, 4]))
        ]
        for _ in range(8000)
    ]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([["a", "b", "c"], *records])
    table = CsvTable(spark, [str(tmp_path / "t.csv")])
    assert sorted_tuples(table.rows("abc")) == sort_rows(
        (*record, None)[:3] for record in records if len(record) <= 3
    )
    malformed = [
        next(csv.reader(io.StringIO(text, newline="")))
        for _, text in sorted_tuples(table.malformed())
    ]
    assert sorted(malformed) == sorted(record for record in records if len(record) > 3)


@pytest.mark.parametrize("single_line", [False, True])
def test_load_handles_reordered_headers_malformed_records_and_undeclared_columns(
    spark, tmp_path, out, single_line
):
    folder = tmp_path / "lab_results.csv"
    columns = LABS.contract.columns
    folder.mkdir()
    # Synthetic malformed record: the unquoted comma adds an extra field.
    lines = [
        columns,
        lab("a").values(),
        lab("long", result_comment="hemolysed, repeat").values(),
    ]
    (folder / "first [1].csv").write_text(
        "".join(",".join(value or "" for value in line) + "\n" for line in lines)
    )
    lines = [
        ["analyser", *reversed(columns)],
        ["X1", *(value or "" for value in reversed(lab("b").values()))],
    ]
    (folder / "second.csv.gz").write_bytes(
        gzip.compress("\r\n".join(map(",".join, lines)).encode())
    )
    (folder / "empty.csv").touch()
    extract = read_extract(
        spark, str(tmp_path), replace(LABS, single_line_csv=single_line)
    )
    assert extract.rows.count() == 2
    assert sorted_tuples(extract.rows) == sorted_tuples(
        raw(spark, LABS, [lab("a"), lab("b")])
    )
    load = InitialLoad(spark, LAB_JOB, out)
    summary = load.run(extract)
    assert (summary["records_ingested"], summary["malformed_records"]) == (2, 1)
    assert summary["undeclared_columns"] == ["analyser"]
    assert (
        "hemolysed, repeat,2025-03-01T11:00:00+00:00"
        in load.malformed().first().record_text
    )
    assert (
        load.run(extract.rows.limit(0))["records_total_input"]
        == load.malformed().count()
        == 0
    )


@pytest.fixture
def lab_load(spark, out):
    rows = [
        lab("fine"),
        lab("curable", unit=" mmol/L"),
        lab("worse", unit=" mmol/L", result_timestamp="?"),
    ]
    load = InitialLoad(spark, LAB_JOB, out)
    load.run(raw(spark, LABS, rows))
    return load


def assert_only_fixable_row_released(load):
    assert sorted_tuples(
        load.envelopes().select("payload.lab_result_id", "payload.unit")
    ) == [
        ("curable", "mmol/L"),
        ("fine", "mmol/L"),
    ]
    quarantined_df = load.quarantined().select(
        "lab_result_id", "result_timestamp", "errors"
    )
    assert sorted_tuples(quarantined_df) == [
        ("worse", "?", "result_timestamp:null_required")
    ]


def test_reprocessing_releases_row_only_once(spark, out, lab_load):
    quarantine = Quarantine(spark, LAB_JOB, out)
    assert sorted_tuples(quarantine.reprocess().select("outcome")) == [
        ("held",),
        ("released",),
    ]
    assert sorted_tuples(quarantine.reprocess().select("outcome")) == [("held",)]
    assert_only_fixable_row_released(lab_load)


def test_repeated_export_and_reprocess_releases_only_new_rows(spark, out):
    rows = [lab("twice", unit=" mmol/L")] * 2
    for extract in (rows, rows, [*rows, lab("new", unit=" mmol/L")]):
        quarantine = Quarantine(spark, LAB_JOB, out)
        quarantine.export(raw(spark, LABS, extract))
        assert quarantine.reprocess().count() == len(extract)
    released_df = (
        InitialLoad(spark, LAB_JOB, out).envelopes().select("payload.lab_result_id")
    )
    assert sorted_tuples(released_df) == [("new",), ("twice",), ("twice",)]


def test_interrupted_reprocessing_completes_on_retry(spark, out, lab_load):
    with failing(storage, "write_document"):
        Quarantine(spark, LAB_JOB, out).reprocess()
    assert Quarantine(spark, LAB_JOB, out).reprocess().count() == 2
    assert_only_fixable_row_released(lab_load)


def test_yearly_export_is_idempotent(spark, out):
    raw_df = raw(
        spark,
        ENCOUNTERS,
        [stay("a"), stay("a"), stay("b", last_updated_at="2025-01-01T01:00:00+05:30")],
    )
    export = YearlyExport(spark, ENCOUNTERS, out)
    export.run(raw_df)
    export.run(raw_df)
    assert sorted_tuples(
        export.summary().select("batch_id", "row_count", "key_count")
    ) == [(2024, 1, 1), (2025, 2, 1)]
