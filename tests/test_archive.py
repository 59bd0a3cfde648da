"""Tests for the envelope archive. All input lines, including the truncated ones, are synthetic."""

import json

import pytest

from tests.samples import utc_datetime, make_vitals_record, table
from tests.support import sorted_tuples
from wardgate.errors import ConfigurationError
from wardgate.jobs import archive_upkeep
from wardgate.operators import archive_audit
from wardgate.plans.hospital import CATALOG, READINGS
from wardgate.sources.archive import ARCHIVE_SCHEMA, parse_lines, read_archive
from wardgate.sources.folders import JobFolders

TRUNCATED_JSON = '{"dataset_id": "vitals_stream_dataset", "payload": {"eve'


def line(
    dataset_id="vitals_stream_dataset", ingested="2025-12-01T00:00:00+00:00", **fields
):
    return json.dumps(
        {"dataset_id": dataset_id, "ingestion_timestamp": ingested, **fields}
    )


def archive(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return table(spark, rows, ARCHIVE_SCHEMA)


@pytest.fixture
def folders(out):
    return JobFolders(out, "archive")


def test_missing_archive_reads_as_empty(spark, out):
    assert read_archive(spark, out).count() == 0


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        "" if line_no % 7 == 0 else line(event_id=str(line_no))
        for line_no in range(1, 200)
    ]
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "long.jsonl").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.jsonl").write_text(TRUNCATED_JSON)
    index = archive_audit.build_line_index(
        parse_lines(read_archive(spark, str(tmp_path)))
    )
    valid_rows = [
        (False, line_no, str(line_no)) for line_no in range(1, 200) if line_no % 7
    ]
    assert sorted_tuples(index.select("corrupt", "line_no", "event_id")) == [
        *valid_rows,
        (True, 1, None),
    ]


def test_trailing_content_after_envelope_marks_line_corrupt(spark):
    # Suffixes that simulate corrupt lines; the first two leave the line valid.
    suffixes = ["", " ", ",{}] junk", "]", ",{}", ',{"_end_of_text":"0"}]', " junk"]
    index = archive_audit.build_line_index(
        parse_lines(
            archive(spark, a=[line(event_id="e") + suffix for suffix in suffixes])
        )
    )
    assert [
        corrupt for _, corrupt in sorted_tuples(index.select("line_no", "corrupt"))
    ] == [False] * 2 + [True] * 5


def test_compaction_splits_large_partitions_and_can_be_rerun(spark, folders):
    valid_lines = [line(event_id=str(n)) for n in range(60)]
    edge_case_lines = [
        line(None),
        line(""),
        line("../Up"),
        line(ingested="?"),
        TRUNCATED_JSON,
        " ",
        None,
    ]
    lines = archive(
        spark,
        a=valid_lines,
        b=valid_lines,
        c=valid_lines[:5],
        d=valid_lines[:5],
        e=edge_case_lines,
    )
    archive_upkeep.compact_archive(lines, folders)
    report = sorted_tuples(
        archive_upkeep.compact_archive(lines, folders, target_bytes=100)
    )
    ingestion_date = utc_datetime("2025-12-01").date()
    assert report[:4] == [
        (None, ingestion_date, 1, 1, 1, 1),
        ("", ingestion_date, 1, 1, 1, 1),
        ("../Up", ingestion_date, 1, 1, 1, 1),
        ("vitals_stream_dataset", None, 1, 1, 1, 1),
    ]
    assert report[4][2:5] == (4, 130, 60) and 1 < report[4][5] <= 4
    assert sorted_tuples(
        read_archive(spark, folders.archive).select("line_text")
    ) == sorted(zip(valid_lines + edge_case_lines[:4]))
    assert sorted_tuples(spark.read.parquet(folders.set_aside)) == [
        ("e", 5, TRUNCATED_JSON)
    ]
    with pytest.raises(ConfigurationError, match="its own input"):
        archive_upkeep.compact_archive(read_archive(spark, folders.archive), folders)


def test_purge_is_idempotent(spark, out, folders):
    unexpired_lines = [
        line(ingested="2025-11-03T00:00:00Z"),
        line(ingested=None),
        line("unlisted", "1999-01-01"),
    ]
    lines = archive(
        spark,
        a=[
            *unexpired_lines,
            line(ingested="2025-11-02T23:59:59.999999Z"),
            TRUNCATED_JSON,
        ],
    )

    def purge(lines, folders):
        report = archive_upkeep.purge_expired(
            lines, CATALOG.datasets.values(), utc_datetime("2026-02-01"), folders
        )
        return sorted_tuples(report.selectExpr("sum(purged_count)", "sum(kept_count)"))

    assert purge(lines, folders) == [(1, 3)]
    retained = read_archive(spark, archive_upkeep.retained_archive(folders))
    assert sorted_tuples(retained) == sorted_tuples(archive(spark, a=unexpired_lines))
    with pytest.raises(ConfigurationError, match="its own input"):
        purge(retained, folders)
    assert purge(retained, JobFolders(out, "again")) == [(0, 3)]


def test_rebuild_table_uses_latest_envelope(spark, folders):
    def make_envelope(ingested, heart_rate):
        return line(
            ingested=ingested,
            source_id=READINGS.source_id,
            payload={**make_vitals_record(), "heart_rate": heart_rate},
        )

    lines = archive(
        spark,
        a=[make_envelope("2025-02-01", 61), make_envelope("2025-02-01", 62.5)],
        b=[make_envelope("?", 63), TRUNCATED_JSON],
    )
    rebuilt = archive_upkeep.rebuild_table(lines, READINGS, folders)
    assert sorted_tuples(
        rebuilt.select("event_id", "heart_rate", "envelope_count")
    ) == [("EVT1", 62.5, 3)]


def test_payload_fields_ignores_non_object_payloads(spark):
    payloads = [{"a": None, "A": [1]}, {"a": 1}, {}, [1], '{"b": 1}', None]
    fields = archive_audit.payload_fields(
        parse_lines(archive(spark, a=[line(payload=payload) for payload in payloads]))
    )
    assert sorted_tuples(fields.select("field_name", "null_count", "coverage")) == [
        ("A", 0, 1 / 3),
        ("a", 1, 2 / 3),
    ]
