"""Tests for storage footprint, shuffle volume and per-task input size. All readings are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.samples import make_vitals_record
from tests.support import assert_same_rows, records
from wardgate.catalog import LogicalType
from wardgate.functions.sql import alias_columns, literal
from wardgate.jobs.capture_scenarios import create_capture
from wardgate.jobs.every_mode import ingest_all_modes
from wardgate.jobs.profiling import profile_and_synthesize
from wardgate.operators import detectability, slot_lookup, value_pools
from wardgate.operators.profiling import value_counts
from wardgate.plans.hospital import CATALOG, READINGS
from wardgate.sources import formats
from wardgate.sources.batches import BatchOutput
from wardgate.streaming.feeds import FeedReplay
from wardgate.streaming.ingest import run_scenarios

ROWS = 4000


@pytest.fixture
def readings(spark):
    column_exprs = {
        name: literal(value) for name, value in make_vitals_record().items()
    }
    column_exprs["event_id"] = "concat('EVT', id)"
    for name in ("event_timestamp", "source_timestamp", "last_updated_at"):
        column_exprs[name] = "string(timestamp_seconds(1740000000 + 60 * id))"
    return spark.range(ROWS, numPartitions=1).selectExpr(*alias_columns(column_exprs))


def parts(folder):
    return list(Path(folder).rglob("part-*"))


def read_gzip_lines(files):
    return [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


def assert_compact_envelopes(folder, expected_count):
    lines = read_gzip_lines(parts(folder))
    assert (
        len({json.loads(line)["event_id"] for line in lines})
        == len(lines)
        == expected_count
    )
    assert sum(file.stat().st_size for file in parts(folder)) < sum(map(len, lines)) / 5


def test_load_and_stream_compress_envelopes_and_leave_no_checkpointed_input(
    spark, readings, out
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    outcomes = ingest_all_modes(readings.drop("dbp"), READINGS, out)
    assert [outcome["records_ingested"] for outcome in outcomes] == [ROWS] * 3
    assert_compact_envelopes(f"{out}/accepted", 2 * ROWS)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_gzip_files_respect_row_limit_and_are_read_with_uncompressed_files(spark, out):
    BatchOutput(spark, out, "id bigint", formats.JSON_LINES).append(1, spark.range(3))
    output = BatchOutput(spark, out, "id bigint", formats.ENVELOPE_LINES)
    max_rows = formats.MAX_ROWS_PER_GZIP_FILE
    output.append(2, spark.range(max_rows + 1, numPartitions=1))
    assert sorted(
        len(read_gzip_lines([file])) for file in parts(f"{out}/batch_id=2")
    ) == [1, max_rows]
    assert output.read().where("id IS NOT NULL").count() == max_rows + 4


def test_change_events_are_stored_with_zstd(spark, readings, out):
    capture = create_capture(spark, CATALOG.job("job_timestamp_cdc_vitals"), out)
    assert capture.run(readings).events_emitted == capture.events().count() == ROWS
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parts(capture.folders.events)
    }
    assert codecs == {"ZSTD"}


@pytest.mark.parametrize("row_count", [3, 5000])
def test_large_pools_yield_same_samples_without_per_pool_joins(
    spark, monkeypatch, row_count
):
    real_df = spark.range(1000).selectExpr(
        "IF(id < 700, 'hot', concat('é', id)) AS `a.text`",
        "string(timestamp_micros(1234567891 * (id - 500))) AS time",
        "IF(id % 3 = 0, NULL, string(id / 8)) AS value",
        "string(NULL) AS empty",
    )
    logical_types = (
        LogicalType.STR,
        LogicalType.DATETIME,
        LogicalType.FLOAT,
        LogicalType.DATETIME,
    )
    column_types = {
        ("t", name): logical_type
        for name, logical_type in zip(real_df.columns, logical_types, strict=True)
    }
    monkeypatch.setattr(value_pools, "ROWS_PER_BUCKET", 100)
    pools = {
        name: pool
        for (_, name), pool in value_pools.value_pools(
            value_counts({"t": real_df}), column_types, 1000
        ).items()
    }

    def sample_rows():
        sampled_df = value_pools.sample_from_pools(spark, pools, row_count, 7)
        return sampled_df.select("_row", "`a.text`", "time", "value", "empty")

    broadcast_df = sample_rows()
    monkeypatch.setattr(value_pools, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(slot_lookup, "TASK_BYTES", 8000)
    sort_merge_df = sample_rows()
    monkeypatch.setattr(slot_lookup, "MIN_PARCEL_ROWS", 0)
    lookup_df = sample_rows()
    plans = [
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (sort_merge_df, lookup_df)
    ]
    assert [plan.count("SortMergeJoin") for plan in plans] == [3, 0]
    assert lookup_df.dtypes == sort_merge_df.dtypes == broadcast_df.dtypes
    assert_same_rows(sort_merge_df, broadcast_df)
    assert_same_rows(lookup_df, broadcast_df)


def test_training_partitions_are_bounded_and_cover_all_training_rows(
    spark, monkeypatch
):
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, train_df):
        partition_sizes.append(
            [
                count
                for _, count in train_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(detectability, "MAX_VALUES_PER_TASK", 1000)
    real_df, synthetic_df = (
        spark.range(2000).selectExpr("double(id) AS a", f"double(id * {n} % 2000) AS b")
        for n in (1, 37)
    )
    report = records(
        detectability.evaluate_detectability(real_df, synthetic_df, ["a", "b"], [], 1)
    )
    for metrics, row_counts in zip(report, partition_sizes, strict=True):
        assert sum(row_counts) == metrics["train_rows"] == 4000 - metrics["test_rows"]
        assert max(row_counts) * metrics["feature_count"] <= 1050


def test_synthetic_data_is_stored_once_as_compressed_csv(spark, readings, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("numbers-*"))
    report = profile_and_synthesize(spark, [(READINGS, readings)], out)
    assert {entry["synthetic_rows"] for entry in report} == {2 * ROWS}
    files = parts(f"{out}/synthetic")
    header = ",".join(readings.columns).encode()
    lines = [line for line in read_gzip_lines(files) if line != header]
    assert (
        len(lines) == 2 * ROWS
        and sum(file.stat().st_size for file in files) < sum(map(len, lines)) / 3
    )
    assert set(checkpoint_dir.glob("numbers-*")) == checkpoints_before


def test_each_stream_scenario_stores_all_envelopes_compressed(spark, readings, out):
    replay = FeedReplay.of(readings)
    replay.land()
    (steady, _), (burst, _) = run_scenarios(
        spark, CATALOG.job("job_stream_vitals"), replay, out
    )
    for job in (steady, burst):
        assert_compact_envelopes(job.folders.accepted, ROWS)
