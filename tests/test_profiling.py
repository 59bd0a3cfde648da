import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.samples import utc_datetime, raw, stay, table
from tests.support import run_duckdb_query, records, sorted_tuples
from wardgate.catalog import Contract
from wardgate.jobs.monthly_profiles import MonthlyProfiles
from wardgate.jobs.profiling import propose_contracts
from wardgate.operators import distributions, profiling
from wardgate.operators.validation import validate
from wardgate.plans.hospital import ENCOUNTERS
from wardgate.plans.profiles import queries


def texts(spark, values):
    return table(
        spark,
        [(None if value is None else str(value),) for value in values],
        "x string",
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_statistics_are_numerically_stable_for_large_values(spark):
    values = [10**12 + offset for offset in (1, 1, 1, 2, 2, 7, 8, 9)]
    tables = {"t": texts(spark, [*values, "junk", None])}
    (profile,) = records(
        profiling.build_column_profiles(profiling.value_counts(tables), tables)
    )
    assert (profile["kind"], profile["unique_count"], profile["null_fraction"]) == (
        "numeric",
        6,
        0.1,
    )
    assert profile["std_value"] == pytest.approx(np.std(values), rel=1e-6)


def test_top_values_group_nulls_with_null_placeholder(spark):
    tables = {"t": texts(spark, [None, None, "<NULL>", "<NULL>", *"aaabbbcccddd"])}
    counts_df = profiling.value_counts(tables)
    top_df = profiling.top_values(
        counts_df, profiling.build_column_profiles(counts_df, tables), limit=2
    )
    assert sorted_tuples(top_df.select("value_rank", "value_text", "fraction")) == [
        (1, "<NULL>", 0.25),
        (2, "a", 3 / 16),
    ]


def test_kl_divergence_matches_numpy(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(0, 1e4, 300)
    other = rng.exponential(2e4, 200)
    bin_edges = np.histogram_bin_edges(np.concatenate([base, other]), 20)
    p, q = (
        np.histogram(sample, bin_edges, density=True)[0] + 1e-9
        for sample in (base, other)
    )
    (actual,) = records(
        distributions.compare_tables(texts(spark, [*base, "n/a"]), texts(spark, other))
    )
    assert (actual["base_rows"], actual["base_numbers"]) == (301, 300)
    assert actual["kl_divergence"] == pytest.approx(
        np.average(np.log(p / p.sum() / (q / q.sum())), weights=p)
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [(range(30), [(0.0,)]), ([5] * 10, [(0.0,)]), (range(9), [])],
)
def test_identical_tables_have_no_kl_divergence(spark, values, expected):
    df = texts(spark, values)
    assert (
        sorted_tuples(distributions.compare_tables(df, df).select("kl_divergence"))
        == expected
    )


def test_constant_column_histogram_has_unit_range(spark):
    counts_df = distributions.get_numeric_value_counts(
        profiling.value_counts({"t": texts(spark, [3, "3.0"])})
    )
    bins = sorted_tuples(
        distributions.compute_histograms(counts_df, ["column_name"]).select(
            "bin_no", "bin_low", "density"
        )
    )
    assert (len(bins), bins[0], bins[10]) == (20, (0, 2.5, 0.0), (10, 3.0, 20.0))


def test_proposed_contract_can_be_loaded_and_enforced(spark, out):
    df = raw(
        spark, ENCOUNTERS, [stay(f"ENC{i}", gender="mf"[i % 2]) for i in range(40)]
    )
    propose_contracts(spark, [(ENCOUNTERS, df)], out)
    ((name, document),) = json.loads(
        Path(f"{out}/proposed/contracts.json").read_text()
    ).items()
    contract = Contract.from_document(name, document)
    validated = validate(
        raw(spark, ENCOUNTERS, [stay(), stay(gender="X", age="?")]), contract
    )
    assert sorted_tuples(validated.failed().select("errors")) == [
        ("age:null_required,gender:invalid_enum",)
    ]


def test_profiling_new_month_preserves_earlier_months(spark, out):
    profiles = MonthlyProfiles(spark, out)
    for day, values in (
        ("2025-01-05", [1.0, 2.0]),
        ("2025-03-05", [9.0]),
        ("2025-03-05", [2.0, 7.0]),
    ):
        df = table(
            spark,
            [("e", utc_datetime(day), value) for value in values],
            "stay string, time timestamp, x double",
        )
        profiles.update(df, ["x"], "time", "stay")
    actual_df = profiles.running().select(
        "value_count", "distinct_estimate", "entity_estimate", "mean_value"
    )
    assert sorted_tuples(actual_df) == [(2, 2, 1, 1.5), (4, 3, 1, 3.0)]


@pytest.fixture(scope="module")
def exact_counts(medium_data):
    counts = defaultdict(Counter)
    cells = run_duckdb_query(
        medium_data,
        "SELECT *, count(*) FROM source_cells WHERE value_text IS NOT NULL GROUP BY ALL",
    )
    for source_id, column, value, count in sorted_tuples(cells):
        counts[source_id, column][value] = count
    return counts


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data, exact_counts):
    estimates = sorted_tuples(queries.profile_distinct_approx(spark, medium_data))
    assert len(estimates) == 52
    for source_id, column, non_null_count, estimate in estimates:
        assert estimate <= non_null_count == exact_counts[source_id, column].total()
        assert is_close_count(estimate, len(exact_counts[source_id, column]))


def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(
    spark, medium_data, exact_counts
):
    heavy_hitters = {
        row[:3]: row[3:]
        for row in sorted_tuples(
            queries.profile_heavy_hitters_approx(spark, medium_data)
        )
    }
    for column_key, counts in exact_counts.items():
        total = counts.total()
        for value, count in counts.items():
            if (*column_key, value) in heavy_hitters:
                non_null_count, estimate = heavy_hitters.pop((*column_key, value))
                assert (
                    non_null_count == total
                    and count >= 0.005 * total
                    and abs(estimate - count) <= 0.005 * total
                )
            else:
                assert count < 0.01 * total
    assert not heavy_hitters


def test_incremental_profiles_match_full_recomputation(spark, medium_data):
    query = "SELECT *, date_trunc('month', last_updated_at)::DATE AS month_start FROM accepted_readings"
    readings_pdf = run_duckdb_query(medium_data, query).to_pandas()
    profiles = records(queries.incremental_profile_merge(spark, medium_data))
    assert len(profiles) == 5 * readings_pdf.month_start.nunique()
    for profile in profiles:
        cumulative_pdf = readings_pdf[
            readings_pdf.month_start <= profile["month_start"]
        ]
        values = cumulative_pdf[profile["column_name"]]
        exact_stats = [
            profile[name]
            for name in (
                "value_count",
                "mean_value",
                "std_value",
                "min_value",
                "max_value",
            )
        ]
        assert exact_stats == pytest.approx(
            [len(values), values.mean(), values.std(ddof=0), values.min(), values.max()]
        )
        assert is_close_count(profile["distinct_estimate"], values.nunique())
        assert is_close_count(
            profile["encounter_estimate"], cumulative_pdf.encounter_id.nunique()
        )
