"""Test file formats, batch outputs, merged tables and scratch folders."""

from functools import partial
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.samples import utc_datetime, table
from tests.support import assert_same_rows, sorted_tuples
from wardgate.errors import ConfigurationError
from wardgate.execution import materialize, create_scratch_folder, get_shared_folder
from wardgate.operators.rows import greatest_per_key
from wardgate.sources.batches import BatchOutput, MergedTable
from wardgate.sources.formats import CSV, JSON_LINES

SPECIAL_CHAR_TEXT = st.none() | st.text(" ,\"\\\r\n\t#'aé📞\u2028", max_size=6)


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=["csv", "json"])
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=60)
)
@example(
    [
        (None, None),
        ("", ""),
        ("a\r\nb", "\r"),
        ("#", "x" * 100_000),
        ("first", "second"),
    ]
)
def test_arbitrary_strings_round_trip(spark, file_format, pairs):
    df = table(spark, pairs, "first string, second string").coalesce(1)
    path = f"{create_scratch_folder(spark, 'test')}/rows"
    file_format.write(df, path)
    assert_same_rows(file_format.read(spark, path, df.schema), df)


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=["csv", "json"])
def test_typed_values_round_trip(spark, out, file_format):
    values = [
        (utc_datetime("1969-12-31T23:59:59.000001"), 1e-300, True),
        (utc_datetime("1500-06-01"), None, None),
    ]
    df = table(spark, values, "time timestamp, number double, flag boolean")
    file_format.write(df, out)
    assert_same_rows(file_format.read(spark, out, df.schema), df)


def test_batch_append_is_atomic_and_idempotent(spark, out):
    output = BatchOutput(spark, out, "id bigint", JSON_LINES)
    assert output.read().count() == 0
    assert output.append(1, spark.range(3))
    failing_df = spark.range(3, 9, numPartitions=1).selectExpr(
        "IF(id = 7, raise_error('made up'), id) AS id"
    )
    with pytest.raises(Exception, match="made up"):
        output.append(2, failing_df)
    assert sorted_tuples(output.read()) == [(0, 1), (1, 1), (2, 1)]
    assert output.append(2, spark.range(3, 9))
    assert not output.append(1, spark.range(3))
    assert sorted_tuples(output.read().select("id")) == [(i,) for i in range(9)]


def test_files_without_commit_marker_are_ignored(spark, tmp_path):
    (tmp_path / "batch_id=1").mkdir()
    (tmp_path / "batch_id=1" / "part-0.json").write_text('{"id": 5}\n')
    output = BatchOutput(spark, str(tmp_path), "id bigint", JSON_LINES)
    assert output.read().count() == 0
    output.append(1, spark.range(1))
    assert sorted_tuples(output.read()) == [(0, 1)]


def test_merged_table_handles_snapshots_replays_and_out_of_order_batches(spark, out):
    schema = "key string, version int"
    get_latest = partial(greatest_per_key, keys=["key"], rank=["version"])
    merged_table = MergedTable(spark, out, schema, get_latest, snapshot_every=2)
    batches = {
        20: [("a", 5)],
        10: [("a", 1), ("b", 1), ("b", 2)],
        30: [("a", 2), ("c", 1)],
    }
    for batch_id, rows in batches.items():
        assert merged_table.merge(batch_id, table(spark, rows, schema))
    assert not merged_table.merge(10, table(spark, [("z", 9)], schema))
    assert sorted_tuples(merged_table.read()) == [("a", 5), ("b", 2), ("c", 1)]
    assert not any(
        "changes/batch_id=10" in file for file in merged_table.read().inputFiles()
    )
    with pytest.raises(ConfigurationError, match="not beyond the snapshot"):
        merged_table.merge(15, table(spark, [("z", 9)], schema))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
