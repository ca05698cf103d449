"""Tests for queries against their SQL definitions on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorframe.catalog import all_queries
from sensorframe.definitions import has_definition
from tests.compare import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = [name for name in all_queries() if has_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if not has_definition(name)]
# Concurrent runs of these queries would conflict on catalog table names.
CATALOG_QUERIES = ["named_warehouse_tables"]


def run_query_on_folders(spark, name: str, *data_dirs: str):
    """Return the query result for each directory. Planning dominates small jobs, so run them concurrently where safe."""
    with ThreadPoolExecutor(1 if name in CATALOG_QUERIES else None) as pool:
        return list(
            pool.map(
                lambda data_dir: all_queries()[name](spark, data_dir).toArrow(),
                data_dirs,
            )
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, fleet, awkward_fleet, empty_fleet, name):
    realistic_result, edge_case_result, empty_result = run_query_on_folders(
        spark, name, fleet, awkward_fleet, empty_fleet
    )
    assert realistic_result.num_rows and edge_case_result.num_rows
    assert_same_rows(realistic_result, run_reference_query(fleet, name))
    assert_same_rows(edge_case_result, run_reference_query(awkward_fleet, name))
    assert_same_rows(empty_result, run_reference_query(empty_fleet, name))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_small_edge_case_and_empty_inputs(
    spark, small_fleet, awkward_fleet, empty_fleet, name
):
    small_result, edge_case_result, empty_result = run_query_on_folders(
        spark, name, small_fleet, awkward_fleet, empty_fleet
    )
    assert edge_case_result.num_rows and not empty_result.num_rows
    assert (
        small_result.schema.names
        == edge_case_result.schema.names
        == empty_result.schema.names
    )
    assert (
        small_result.schema.types
        == edge_case_result.schema.types
        == empty_result.schema.types
    )
