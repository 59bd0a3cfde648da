import random

from tests.samples import raw, make_vitals_record, stay, trigger_log, wal
from tests.support import failing, sort_rows, sorted_tuples
from wardgate.jobs.replica import Replica
from wardgate.operators import changes, history, log_health
from wardgate.plans.hospital import ENCOUNTERS, READINGS
from wardgate.sources.batches import MergedTable
from wardgate.sources.change_logs import parse_trigger_log, wal_entries
from wardgate.sources.folders import JobFolders


def encounter_wal_entries(spark, entries):
    return wal_entries(wal(spark, ENCOUNTERS, entries), ENCOUNTERS)


def replica_locations(replica):
    return sorted_tuples(
        replica.states().select("record_id", "state.location", "log_offset")
    )


def test_replica_resumes_from_applied_offset(spark, out):
    entries = [
        (10, "UPDATE", "moved", stay("moved", location=None)),
        (20, "DELETE", "gone", None),
        (30, "UPDATE", "kept", stay("kept", age="?")),
        (40, "UPDATE", "new", stay("new")),
    ]
    replica = Replica(spark, ENCOUNTERS, JobFolders(out, "stays"))
    replica.load(raw(spark, ENCOUNTERS, [stay("moved"), stay("gone"), stay("kept")]))
    replica.catch_up(encounter_wal_entries(spark, entries[:2]))
    with failing(MergedTable, "merge"):
        replica.catch_up(encounter_wal_entries(spark, entries[:3]))
    restarted = Replica(spark, ENCOUNTERS, JobFolders(out, "stays"))
    assert restarted.applied_offset() == 20
    restarted.catch_up(encounter_wal_entries(spark, entries))
    restarted.catch_up(encounter_wal_entries(spark, entries))
    assert replica_locations(restarted) == [
        ("kept", "WARD_A", None),
        ("moved", None, 10),
        ("new", "WARD_A", 40),
    ]
    assert sorted_tuples(
        restarted.unusable_entries().select("log_offset", "after_errors")
    ) == [(30, "age:null_required")]


def test_stale_entries_do_not_overwrite_updates_or_restore_deleted_rows(spark, out):
    replica = Replica(spark, ENCOUNTERS, JobFolders(out, "stays"))
    replica.apply(
        0,
        encounter_wal_entries(
            spark,
            [(5, "DELETE", "a", None), (6, "UPDATE", "b", stay(location="ICU_1"))],
        ),
    )
    replica.apply(
        1,
        encounter_wal_entries(
            spark, [(1, "INSERT", "a", stay()), (2, "INSERT", "b", stay())]
        ),
    )
    assert replica_locations(replica) == [("b", "ICU_1", 6)]


def test_version_history_of_hot_key_spans_blocks(spark, many_partitions):
    rng = random.Random(3)
    events = [
        (
            offset,
            rng.choice(["hot"] * 4 + ["a", "z"]),
            rng.choice(["DELETE", None, "ICU_1"] + ["WARD_A"] * 6),
        )
        for offset in range(400)
    ]
    versions, open_versions = [], {}
    for offset, key, ward in events:
        current = open_versions.get(key)
        if current and current[2] != ward:
            open_versions.pop(key)[4] = offset
        if ward != "DELETE" and key not in open_versions:
            open_versions[key] = [
                key,
                sum(version[0] == key for version in versions) + 1,
                ward,
                offset,
                None,
            ]
            versions.append(open_versions[key])
    entries = [
        (offset, "DELETE" if ward == "DELETE" else "UPDATE", key, stay(location=ward))
        for offset, key, ward in events
    ]
    states_df = changes.get_logged_states(
        encounter_wal_entries(spark, entries * 2), ENCOUNTERS.contract
    )
    history_df = history.build_version_history(states_df, ["location"]).drop(
        "valid_from", "valid_to", "is_current"
    )
    assert sorted_tuples(history_df) == sort_rows(map(tuple, versions))


def test_net_changes_omit_insert_followed_by_delete(spark):
    entries = [
        (1, "INSERT", "brief", None, make_vitals_record()),
        (2, "DELETE", "brief", make_vitals_record(), None),
        (3, "DELETE", "reborn", make_vitals_record(), None),
        (4, "INSERT", "reborn", None, make_vitals_record()),
        (4, "INSERT", "reborn", None, make_vitals_record()),
        (5, "SNAPSHOT", "new", make_vitals_record(), make_vitals_record()),
    ]
    net_changes_df = changes.compute_net_changes(
        parse_trigger_log(trigger_log(spark, entries))
    )
    actual_df = net_changes_df.selectExpr(
        "record_id", "net_operation", "entry_count", "before IS NOT NULL"
    )
    assert sorted_tuples(actual_df) == [
        ("new", "INSERT", 1, False),
        ("reborn", "UPDATE", 2, True),
    ]


def test_changed_columns_compares_cleaned_values(spark):
    before = make_vitals_record(
        heart_rate="72", spo2="NA", sbp="120", event_timestamp="2025-03-01T10:00:00Z"
    )
    after = make_vitals_record(
        heart_rate=" 72.0",
        spo2="96",
        sbp="?",
        dbp="80",
        event_timestamp="2025-03-01T06:00:00-04:00",
    )
    entries_df = parse_trigger_log(
        trigger_log(spark, [(1, "UPDATE", "a", before, after)] * 2)
    )
    diff_df = changes.changed_columns(entries_df, READINGS.contract).select(
        "column_name", "old_value", "change_kind"
    )
    assert sorted_tuples(diff_df) == [
        ("dbp", "75", "changed"),
        ("sbp", "120", "cleared"),
        ("spo2", None, "filled"),
    ]


def test_offset_anomalies_include_large_gaps_and_duplicates(spark, many_partitions):
    log_df = trigger_log(
        spark, [(offset, None, None, None, None) for offset in (5, 6, 6, 6, 8, 10**15)]
    )
    assert sorted_tuples(
        log_health.find_offset_anomalies(parse_trigger_log(log_df))
    ) == [
        ("gap", 7, 7, 1),
        ("gap", 9, 10**15 - 1, 10**15 - 9),
        ("repeat", 6, 6, 2),
    ]
