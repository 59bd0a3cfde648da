"""Tests for CSV file ingestion, using Python's CSV reader as the reference. The malformed files are synthetic."""

import csv
import io
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.samples import lab, raw, table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    records,
    sorted_tuples,
)
from wardgate.functions.csv_text import split_csv_chunks
from wardgate.functions.parsing import MISSING_TOKENS
from wardgate.jobs.deliveries import UpsertTable, unpack_files
from wardgate.jobs.delivery_load import DeliveryLoad
from wardgate.plans.check_sql import build_standalone_sql
from wardgate.plans.deliveries import queries
from wardgate.plans.hospital import CATALOG, LABS
from wardgate.plans.streams.queries import stream_lab_files
from wardgate.sources.deliveries import (
    parse_delivery_records,
    find_header_mismatches,
    read_deliveries,
)
from wardgate.sources.folders import JobFolders
from wardgate.streaming.feeds import FeedReplay, delivery_feed
from wardgate.streaming.file_intake import FileIntake

COLUMNS = LABS.contract.columns
REQUIRED = set(LABS.contract.required_columns)
HEADERS = st.lists(st.sampled_from([*COLUMNS, "Unit", "a,b"]), min_size=1, max_size=4)
RECORDS = st.lists(
    st.lists(st.text(' ,"\\\r\nNAé', max_size=4), max_size=5), max_size=4
)


def make_csv_content(rows, line_end="\n", quoting=csv.QUOTE_MINIMAL, start=""):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return start + buffer.getvalue()


def records_to_csv(*rows, without=None):
    columns = [name for name in COLUMNS if name != without]
    return make_csv_content(
        [columns, *([row[name] for name in columns] for row in rows)]
    )


def parse(content, columns=COLUMNS):
    """Return the header and the records as dicts keyed by column, with None for each malformed record."""
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]

    def get_value(row, name):
        text = row[header.index(name)] if name in header[: len(row)] else None
        return None if text in MISSING_TOKENS else text

    return header, [
        (
            None
            if len(row) > len(header)
            else {name: get_value(row, name) for name in columns}
        )
        for row in rows
    ]


def deliveries(spark, **contents):
    return table(spark, contents.items(), "file_name string, content string")


@st.composite
def csv_files(draw):
    line_end = draw(st.sampled_from(["\n", "\r\n"]))
    quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    prefix = draw(st.sampled_from(["", "\ufeff", "\n"]))
    content = make_csv_content(
        [draw(HEADERS), *draw(RECORDS)], line_end, quoting, prefix
    )
    return content.removesuffix(draw(st.sampled_from(["", line_end])))


@given(st.lists(csv_files(), min_size=15, max_size=15))
def test_parsed_records_match_python_csv_reader(spark, contents):
    files = {
        f"f{number}": content
        for number, content in enumerate([*contents, "", "\ufeff", "\r\n"])
    }
    actual = records(parse_delivery_records(deliveries(spark, **files), LABS.contract))
    assert {
        (row["file_name"], row["record_no"]): (
            None if row["malformed"] else {name: row[name] for name in COLUMNS}
        )
        for row in actual
    } == {
        (name, number): row
        for name, content in files.items()
        for number, row in enumerate(parse(content)[1], 1)
    }


def test_unpack_preserves_long_fields_and_separates_malformed_records(spark, out):
    comment = 'a "quoted",\nline ' * 50_000
    files_df = deliveries(
        spark, f=make_csv_content([["result_comment"], [comment], ["one", "too many"]])
    )
    written_df, malformed_df = unpack_files(files_df, LABS, out)
    assert sorted_tuples(written_df.select("result_comment")) == [(comment,)]
    assert sorted_tuples(malformed_df) == [("f", 2, "one,too many")]


@given(st.lists(csv_files(), min_size=15, max_size=15))
def test_chunks_contain_header_and_complete_records(contents):
    for content in [
        *contents,
        'unit,test_name\n5",a\r\n\r\n"b""\n\n",c"\n"d\n","\ne"\nf',
    ]:
        header, rows = parse(content)
        chunks = split_csv_chunks(
            content.removeprefix("\ufeff").encode().split(b"\n"), 1
        )
        expected = [(offset, (header, [row])) for offset, row in enumerate(rows)] or [
            (0, (header, []))
        ]
        assert [(offset, parse(chunk.decode())) for offset, chunk in chunks] == expected


def test_large_file_is_read_in_chunks_and_counted_once(spark, setting, tmp_path, out):
    setting("spark.sql.files.maxPartitionBytes", "1m")
    rows = [
        ["lab_result_id", "result_comment"],
        *([n, f'a "b",\r\n\n{"é" * 2000}'] for n in range(1200)),
    ]
    content = (
        make_csv_content(rows[:600], "\r\n", start="\ufeff\n")
        + make_csv_content(rows[600:])
        + "one,too,many"
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "large.csv").write_bytes(content.encode())
    (landing_dir / "small.csv").write_text(records_to_csv(lab("a")))
    files_df = read_deliveries(spark, str(landing_dir))
    assert files_df.where("length(content) > 100000").isEmpty()
    actual_df = parse_delivery_records(files_df, LABS.contract).where(
        "endswith(file_name, 'large.csv')"
    )
    assert [
        (
            row["record_no"],
            None if row["malformed"] else {name: row[name] for name in COLUMNS},
        )
        for row in sorted(records(actual_df), key=lambda row: row["record_no"])
    ] == list(enumerate(parse(content)[1], 1))
    assert find_header_mismatches(files_df, LABS.contract).count() == len(COLUMNS) - 2
    assert (
        DeliveryLoad(spark, CATALOG.job("job_load_lab_files"), out).run(files_df)[
            "refused_files"
        ]
        == 1
    )
    intake = FileIntake(spark, LABS, JobFolders(out, "labs"))
    FeedReplay(delivery_feed(spark, str(landing_dir)), min_slices=2).run_with_restart(
        intake.drain
    )
    assert [row[1:3] for row in sorted_tuples(intake.ledger.read())] == [
        (1201, 1),
        (1, 0),
    ]


def test_header_mismatches_are_reported(spark):
    renamed_header = make_csv_content(
        [[name for name in COLUMNS if name != "unit"] + ["Unit", "Unit"]]
    )
    files_df = deliveries(
        spark,
        sound=records_to_csv(),
        lean=records_to_csv(without="normal_range"),
        odd=renamed_header,
        empty="",
    )
    mismatches = sorted_tuples(find_header_mismatches(files_df, LABS.contract))
    assert sum(name == "empty" for name, *_ in mismatches) == 10
    assert mismatches[10:] == [
        ("lean", "normal_range", "missing_optional", False),
        ("odd", "Unit", "unknown_column", True),
        ("odd", "unit", "missing_column", True),
    ]


def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, out):
    target = UpsertTable(spark, LABS, out)
    target.load(raw(spark, LABS, [lab("same"), lab("newer"), lab("older")]))
    later = {"last_updated_at": "2025-04-01"}
    earlier = {"last_updated_at": "2025-01-01"}
    first_df = deliveries(
        spark,
        a=records_to_csv(
            lab("same"), lab("newer", result_value="2", **later), lab("new", **later)
        ),
    )
    second_df = deliveries(
        spark,
        b=records_to_csv(
            lab("older", result_value="3", **earlier),
            lab("new", result_value="4"),
            lab("bad", unit="?"),
        ),
        keyless=records_to_csv(lab(), without="lab_result_id"),
    )
    for batch_id, files_df in [
        (1, first_df),
        (0, second_df),
        (1, first_df),
        (2, first_df),
    ]:
        target.merge(batch_id, files_df)
    assert sorted_tuples(
        target.read().select("lab_result_id", "result_value", "merge_result")
    ) == [
        ("new", 1.5, "inserted"),
        ("newer", 2.0, "updated"),
        ("older", 1.5, "unchanged"),
        ("same", 1.5, "unchanged"),
    ]
    assert sorted_tuples(target.quarantine.read().select("file_name", "errors")) == [
        ("b", "unit:invalid_unit"),
        ("keyless", "lab_result_id:null_required"),
    ]


def test_landed_files_are_ingested_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    intake = FileIntake(spark, LABS, JobFolders(out, "labs"))
    (landing_dir / "first.csv").write_text(
        records_to_csv(lab("a"), lab("b", result_value="clotted")) + "," * 10
    )
    intake.drain(delivery_feed(spark, str(landing_dir)))
    (landing_dir / "second.csv").write_text(
        records_to_csv(lab("c"), lab("d"), without="patient_id")
    )
    intake.drain(delivery_feed(spark, str(landing_dir)))
    assert [row[1:5] for row in sorted_tuples(intake.ledger.read())] == [
        (3, 1, 1, 1),
        (2, 0, 2, 0),
    ]
    assert sorted_tuples(intake.envelopes.read().select("payload.lab_result_id")) == [
        ("a",),
        ("c",),
        ("d",),
    ]
    assert (intake.quarantine.read().count(), intake.malformed.read().count()) == (1, 1)
    assert sorted_tuples(intake.missing_column_report().select("column_name")) == [
        ("patient_id",)
    ]


def test_envelopes_of_delivered_files_are_compressed(spark, out):
    files_df = deliveries(spark, sound=records_to_csv(lab("a"), lab("b")))
    intake = FileIntake(spark, LABS, JobFolders(out, "labs"))
    intake.process(files_df, 0)
    load = DeliveryLoad(spark, CATALOG.job("job_load_lab_files"), out)
    load.run(files_df)
    assert intake.envelopes.read().count() == load.envelopes().count() == 2
    assert {file.suffix for file in Path(out, "accepted").rglob("part-*")} == {".gz"}


@pytest.fixture(scope="module")
def parsed(medium_data):
    files = pq.read_table(f"{medium_data}/lab_csv_files.parquet").to_pylist()
    return {file["file_name"]: parse(file["content"]) for file in files}


@pytest.fixture(scope="module")
def checked(medium_data, parsed):
    """Return a DuckDB connection with a `sent` table of well-formed records: file name, cleaned values, pass flag."""
    rows = [
        {"file_name": name, "header": header, "raw": row}
        for name, (header, rows) in parsed.items()
        for row in rows
        if row
    ]
    connection = connect_duckdb(medium_data)
    connection.register("parsed", pa.Table.from_pylist(rows))
    statement = """
        SELECT file_name, @lab(raw) AS clean, [
            label FOR label IN @lab_errors(raw) || @no_number(raw.result_value) IF split_part(label, ':', 1) IN header
        ] = [] AS passes
        FROM (SELECT * REPLACE (struct_update(raw, normal_range := raw.normal_range::TEXT) AS raw) FROM parsed)"""
    connection.execute(f"CREATE TABLE sent AS {build_standalone_sql(statement)}")
    return connection


def test_all_lab_files_are_read(spark, medium_data, parsed):
    expected = [
        (name, *row.values())
        for name, (_, rows) in parsed.items()
        for row in rows
        if row
    ]
    assert sorted_tuples(queries.csv_files_read(spark, medium_data)) == sort_rows(
        expected
    )


def test_all_lab_headers_are_validated(spark, medium_data, parsed):
    def classify_mismatch(name):
        return (
            "missing_column"
            if name in REQUIRED
            else "missing_optional" if name in COLUMNS else "unknown_column"
        )

    expected = [
        (file, name, classify_mismatch(name), not REQUIRED <= set(header))
        for file, (header, _) in parsed.items()
        for name in set(header) ^ set(COLUMNS)
    ]
    assert sorted_tuples(queries.csv_header_check(spark, medium_data)) == sort_rows(
        expected
    )


def test_ledger_has_record_counts_for_every_lab_file(
    spark, medium_data, parsed, checked
):
    counts = Counter(checked.sql("SELECT file_name, passes FROM sent").fetchall())
    expected = [
        (
            name,
            len(rows),
            rows.count(None),
            counts[name, True],
            counts[name, False],
            len(REQUIRED - set(header)),
        )
        for name, (header, rows) in parsed.items()
    ]
    assert sorted_tuples(stream_lab_files(spark, medium_data)) == sort_rows(expected)


def test_strict_load_rejects_whole_files_and_preserves_undeclared_columns(spark, out):
    header = [*COLUMNS, "Unit", 'a"b', "Unit", "unit"]
    rows = [
        [*lab("a").values(), "first", "NA", "second", "ignored"],
        [*lab("bad", unit="?").values()],
        ["x"] * 15,
    ]
    invalid_files = {"short": records_to_csv(lab(), without="unit"), "empty": ""}
    files_df = deliveries(
        spark,
        drifted=make_csv_content([header, *rows]),
        plain=records_to_csv(lab("b")),
        **invalid_files,
    )
    load = DeliveryLoad(spark, CATALOG.job("job_load_lab_files"), out)
    load.run(files_df)
    summary = load.run(files_df)
    assert sorted_tuples(
        load.envelopes().select(
            "file_name", "payload.unit", "operation_type", "undeclared"
        )
    ) == [
        ("drifted", "mmol/L", "SNAPSHOT", [("Unit", "first"), ('a"b', None)]),
        ("plain", "mmol/L", "SNAPSHOT", []),
    ]
    assert sorted_tuples(load.refused_files()) == [("empty",), ("short",)]
    assert Counter(
        sorted_tuples(load.error_report().select("file_name", "error_type"))
    ) == {
        ("empty", "missing_column"): len(REQUIRED),
        ("short", "missing_column"): 1,
        ("drifted", "invalid_unit"): 1,
    }
    assert [df.first().record_no for df in (load.quarantined(), load.malformed())] == [
        2,
        3,
    ]
    assert [summary[name] for name in ("refused_files", "malformed_records")] == [2, 1]
    assert summary["undeclared_columns"] == ["Unit", 'a"b']


def test_strict_load_of_all_lab_files_matches_reference(
    spark, medium_data, parsed, checked
):
    source_counts = Counter()
    for file in pq.read_table(f"{medium_data}/lab_csv_files.parquet").to_pylist():
        undeclared_columns = sorted(set(parsed[file["file_name"]][0]) - set(COLUMNS))
        for row in filter(
            None, parse(file["content"], [*COLUMNS, *undeclared_columns])[1]
        ):
            fields = (
                "|".join(f"{name}={row[name] or ''}" for name in undeclared_columns)
                or None
            )
            source_counts[
                file["file_name"],
                *(row[name] for name in COLUMNS if name != "result_value"),
                fields,
            ] += 1
    loaded_rows = sorted_tuples(
        queries.strict_load_lab_files(spark, medium_data).drop("result_value")
    )
    valid_row_files = [
        name
        for (name,) in checked.sql("SELECT file_name FROM sent WHERE passes").fetchall()
    ]
    assert [row[0] for row in loaded_rows] == sorted(
        name for name in valid_row_files if REQUIRED <= set(parsed[name][0])
    )
    assert Counter(loaded_rows) <= source_counts
    assert any(row[-1] for row in loaded_rows)


def test_upsert_of_all_lab_files_matches_reference(spark, medium_data, checked):
    statement = """
        WITH versions AS (
            SELECT * FROM accepted_labs
            UNION ALL SELECT clean.* FROM sent WHERE passes AND clean.lab_result_id IS NOT NULL
        )
        SELECT latest.*, CASE WHEN stored.lab_result_id IS NULL THEN 'inserted'
            WHEN latest IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS merge_result
        FROM @current(versions) latest LEFT JOIN @current(accepted_labs) stored USING (lab_result_id)"""
    expected = checked.sql(build_standalone_sql(statement)).to_arrow_table()
    assert_same_rows(queries.upsert_lab_results(spark, medium_data), expected)
