"""Verify that each named query matches its DuckDB reference SQL, where one exists."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    connect_duckdb,
    records,
    sorted_tuples,
)
from wardgate.plans import check_sql
from wardgate.plans.registry import discover_queries

QUERIES = discover_queries()
STATEMENTS = check_sql.load_statements()


@pytest.fixture(scope="module")
def results(request, spark, medium_data):
    """Run the selected queries concurrently, since no single query saturates the cores at this data size."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]

    def run_query(name):
        return QUERIES[name](spark, medium_data).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_statement(medium_data, results, name):
    expected = connect_duckdb(medium_data).sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_error_report_lists_all_violations(spark, medium_data):
    reference_sql = """
        SELECT source_id, checked ->> key_column AS row_key, split_part(label, ':', 1) AS column_name,
            split_part(label, ':', 2) AS error_type, checked ->> column_name AS bad_value
        FROM (SELECT *, if(coerces, clean, raw) AS checked, unnest(own_errors) AS label FROM checked_rows)"""
    report_df = QUERIES["contract_error_report"](spark, medium_data)
    assert_same_rows(
        report_df.drop("message"), run_duckdb_query(medium_data, reference_sql)
    )
    assert all(
        column in message
        for column, message in sorted_tuples(report_df.select("column_name", "message"))
    )


def test_exported_json_payloads_match_cleaned_rows(spark, medium_data):
    expected = records(
        run_duckdb_query(medium_data, "SELECT * FROM accepted_encounters")
    )
    payloads = [
        json.loads(row["payload"])
        for row in records(QUERIES["payload_json_export"](spark, medium_data))
    ]
    expected_json = [
        json.dumps(row, default=lambda value: value.isoformat()) for row in expected
    ]
    assert sorted(map(json.dumps, payloads)) == sorted(expected_json)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())
