"""Tests that catalog queries match their reference SQL and handle empty tables."""

import pytest

from tallyhall.queries.catalog import QUERIES, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(spark, small_sample, name):
    assert_matches_sql(
        QUERIES[name](spark, small_sample), get_reference_sql(name), small_sample
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), get_reference_sql(name), awkward)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), get_reference_sql(name), empty)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "daily_volume_forecast"]
)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
