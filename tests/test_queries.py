"""Test that queries expressible in plain SQL return the same results as their reference SQL."""

from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_inputs
from tests.support import collect_dicts, write_input_file, run_sql
from windsock.cli import QUERIES
from windsock.crosscheck import build_query_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if build_query_sql(query)]
REPORTS_AND_AUDITS = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.split(".")[1] in ("reports", "quality")
]
ORDERED_QUERIES = [
    "hourly_weather_summary",
    "daily_climate_summary",
    "latest_weather_by_city",
    "city_benchmarks",
    "latest_flight_status",
    "flight_route_summary",
    "api_usage_summary",
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_inputs().items():
        write_input_file(data_dir, name, rows[::2])
        write_input_file(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_ordered_queries_match_sql_row_order(spark, sample_dir, name):
    expected = run_sql(sample_dir, build_query_sql(QUERIES[name]))
    assert collect_dicts(QUERIES[name](spark, sample_dir)) == expected
