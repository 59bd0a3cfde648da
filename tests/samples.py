"""Builders for small test inputs. All patients, values and data corruption are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardgate.catalog import Source
from wardgate.plans.hospital import READINGS
from wardgate.sources.schemas import raw_schema

Record = dict[str, str | None]


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(
    spark: SparkSession, rows: Iterable[tuple | Mapping[str, Any]], schema: str
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def raw(spark: SparkSession, source: Source, rows: Iterable[Record]) -> DataFrame:
    return table(spark, rows, raw_schema(source.contract))


def stay(encounter_id: str | None = "ENC1", **overrides: str | None) -> Record:
    return {
        "encounter_id": encounter_id,
        "patient_id": "PAT1",
        "admit_datetime": "2025-03-01T08:00:00+00:00",
        "discharge_datetime": None,
        "age": "54",
        "gender": "F",
        "admission_type": "URGENT",
        "admission_service": "MEDICINE",
        "discharge_disposition": None,
        "expired_flag": "False",
        "los_days": None,
        "location": "WARD_A",
        "last_updated_at": "2025-03-01T09:00:00+00:00",
        **overrides,
    }


def lab(lab_result_id: str | None = "LAB1", **overrides: str | None) -> Record:
    return {
        "lab_result_id": lab_result_id,
        "encounter_id": "ENC1",
        "patient_id": "PAT1",
        "result_timestamp": "2025-03-01T10:00:00+00:00",
        "test_name": "Lactate",
        "result_value": "1.5",
        "unit": "mmol/L",
        "normal_range": None,
        "result_comment": None,
        "last_updated_at": "2025-03-01T11:00:00+00:00",
        **overrides,
    }


def make_vitals_record(
    event_id: str | None = "EVT1", **overrides: str | None
) -> Record:
    return {
        "event_id": event_id,
        "encounter_id": "ENC1",
        "event_timestamp": "2025-03-01T10:00:00+00:00",
        "heart_rate": "72",
        "respiratory_rate": "16",
        "spo2": "97",
        "sbp": "120",
        "dbp": "75",
        "signal_quality": "GOOD",
        "device_status": "ACTIVE",
        "source_timestamp": "2025-03-01T10:00:00+00:00",
        "last_updated_at": "2025-03-01T10:00:05+00:00",
        **overrides,
    }


def trigger_log(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    """Build a trigger log from (offset, operation, record ID, before image, after image) tuples."""
    image_type = f"struct<{raw_schema(READINGS.contract)}>"
    schema = f"""trigger_offset bigint, operation string, record_id string, before_row {image_type},
        after_row {image_type}, trigger_timestamp timestamp"""
    return table(
        spark, [(*entry, utc_datetime("2025-03-01")) for entry in entries], schema
    )


def wal(spark: SparkSession, source: Source, entries: Iterable[tuple]) -> DataFrame:
    """Build a WAL from (position, operation, record ID, after image) tuples. String images are used as raw JSON."""
    rows = [
        {
            "log_position": position,
            "txn_id": f"txn{position}",
            "operation": operation,
            "table_name": source.source_id,
            "record_id": record_id,
            "committed_at": datetime.fromtimestamp(position, UTC),
            "new_row": (
                json.dumps(after_image)
                if isinstance(after_image, dict)
                else after_image
            ),
        }
        for position, operation, record_id, after_image in entries
    ]
    schema = """log_position bigint, txn_id string, operation string, table_name string, record_id string,
        committed_at timestamp, old_row string, new_row string"""
    return table(spark, rows, schema)
