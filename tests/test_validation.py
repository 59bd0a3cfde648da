import hashlib
import json

from tests.samples import utc_datetime, lab, raw, stay
from tests.support import records, sorted_tuples
from wardgate.catalog import Policy
from wardgate.operators.envelopes import payload_json, wrap_in_envelopes
from wardgate.operators.validation import validate
from wardgate.operators.versions import get_current_rows, diff_extracts
from wardgate.plans.hospital import ENCOUNTERS, LABS, READINGS
from wardgate.sources.archive import ENVELOPE_FIELDS
from wardgate.sources.tables import read_source


def errors_by_key(spark, source, rows):
    return dict(
        sorted_tuples(
            validate(raw(spark, source, rows), source.contract)
            .failed()
            .select(source.key, "errors")
        )
    )


def test_coercion_normalizes_values_and_nulls_invalid_optional_values(spark):
    dirty = stay(
        " ENC1\xa0",
        gender=" f",
        age="6e1",
        admission_type="emergncy_bad",
        admission_service="Gériatrie",
    )
    (row,) = records(
        validate(
            raw(spark, ENCOUNTERS, [{**dirty, "los_days": "3d"}]), ENCOUNTERS.contract
        ).accepted()
    )
    assert (
        row["encounter_id"],
        row["gender"],
        row["age"],
        row["admission_service"],
    ) == ("ENC1", "F", 60, "GÉRIATRIE")
    assert row["admission_type"] is None and row["los_days"] is None


def test_unparseable_required_value_reports_null_required_not_type_mismatch(spark):
    rows = [
        stay("a", age="54.5"),
        stay("b", expired_flag="maybe", gender="X"),
        stay("c", gender="  "),
        stay(None),
    ]
    assert errors_by_key(spark, ENCOUNTERS, rows) == {
        "a": "age:null_required",
        "b": "expired_flag:null_required,gender:invalid_enum",
        "c": "gender:invalid_enum",
        None: "encounter_id:null_required",
    }


def test_reject_policy_validates_raw_values_without_coercion(spark):
    rows = [
        stay("a", age="54.5", admit_datetime="soon"),
        stay("b", gender="f"),
        stay("c", expired_flag="no", age="x"),
    ]
    assert errors_by_key(spark, ENCOUNTERS.under(Policy.REJECT), rows) == {
        "b": "gender:invalid_enum",
        "c": "age:type_mismatch,expired_flag:type_mismatch",
    }


def test_units_are_validated_only_for_listed_lab_tests(spark):
    rows = [
        lab("a", unit="mmol/L "),
        lab("b", test_name="lactate", unit="?"),
        lab("c", unit="NA"),
    ]
    assert errors_by_key(spark, LABS, rows) == {
        "a": "unit:invalid_unit",
        "c": "unit:null_required",
    }


def test_failed_rows_preserve_raw_values(spark):
    (row,) = records(
        validate(
            raw(spark, ENCOUNTERS, [stay(age=" adult ")]), ENCOUNTERS.contract
        ).failed()
    )
    assert row["age"] == " adult "


def test_missing_column_is_reported_once_without_failing_rows(spark):
    validated = validate(
        raw(spark, ENCOUNTERS, [stay("a"), stay("b")]).drop("age", "location"),
        ENCOUNTERS.contract,
    )
    assert validated.accepted().count() == 2
    assert sorted_tuples(validated.error_report("encounter_id").drop("message")) == [
        (None, "age", "missing_column", None)
    ]


def test_plan_parses_each_value_once_and_prunes_unused_columns(spark, small_data):
    def get_optimized_plan(source):
        df = validate(read_source(spark, small_data, source), source.contract).cleaned()
        return (
            df.select(source.key, "last_updated_at")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert get_optimized_plan(READINGS).count("RLIKE") == 3
    assert "los_days" not in get_optimized_plan(ENCOUNTERS).split("Relation")[0]


def test_envelope_trace_id_uses_first_available_timestamp(spark):
    rows = [
        lab("a", last_updated_at="2025-03-01 16:30:00.25+05:30"),
        lab("b", last_updated_at="pending"),
    ]
    rows.append(lab("c", last_updated_at="pending", result_timestamp="?"))
    accepted_df = validate(raw(spark, LABS, rows * 2), LABS.contract).accepted()
    envelopes = records(
        wrap_in_envelopes(accepted_df, LABS, "SNAPSHOT", utc_datetime("2026-02-01"))
    )
    timestamps = {
        "a": "2025-03-01T11:00:00.250000+00:00",
        "b": "2025-03-01T10:00:00+00:00",
        "c": None,
    }
    for envelope in envelopes:
        key = envelope["payload"]["lab_result_id"]
        hash_input = (
            f"lab_results|{key}|{timestamps[key] or '2026-02-01T00:00:00+00:00'}"
        )
        assert list(envelope) == [*ENVELOPE_FIELDS, "payload"]
        assert envelope["source_timestamp"] == timestamps[key]
        assert envelope["trace_id"] == hashlib.sha256(hash_input.encode()).hexdigest()
    assert len({envelope["event_id"] for envelope in envelopes}) == 6


def test_json_payloads_are_typed_and_include_null_fields(spark):
    accepted_df = validate(
        raw(spark, ENCOUNTERS, [stay(los_days=".5")]), ENCOUNTERS.contract
    ).accepted()
    payload = json.loads(
        accepted_df.selectExpr(payload_json(accepted_df, accepted_df.columns)).first()[
            0
        ]
    )
    assert list(payload.items()) == list(
        {**stay(), "age": 54, "los_days": 0.5, "expired_flag": False}.items()
    )


def test_current_row_is_latest_version_with_ties_broken_by_greatest_value(spark):
    later = "2025-04-01"
    rows = [
        stay(age="99"),
        stay(age="9", last_updated_at=later, location="WARD_C"),
        stay(age="10", last_updated_at=later, location=None),
        stay(age="x", last_updated_at="2025-05-01"),
    ]
    assert sorted_tuples(
        get_current_rows(raw(spark, ENCOUNTERS, rows), ENCOUNTERS, ["age", "location"])
    ) == [("ENC1", 10, None)]


def test_diff_does_not_delete_key_when_all_new_rows_are_invalid(spark):
    old_df = raw(
        spark,
        ENCOUNTERS,
        [stay("gone"), stay("broken"), stay("respelled"), stay("moved")],
    )
    new_rows = [
        stay("broken", age="x"),
        stay("respelled", gender="f"),
        stay("moved", location=None),
        stay("new"),
    ]
    changes_df = diff_extracts(
        old_df, raw(spark, ENCOUNTERS, new_rows), ENCOUNTERS
    ).drop("before", "after")
    assert sorted_tuples(changes_df) == [
        ("gone", "DELETE", None),
        ("moved", "UPDATE", "location"),
        ("new", "INSERT", None),
    ]
