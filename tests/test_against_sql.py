"""Compare each query that has a SQL equivalent against its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from songwire.queries import discover_queries
from songwire.statements import load_statement, list_statement_names
from tests.building import as_large
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
# These queries report on outputs and batches, which exist even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"land_raw_and_clean": 17, "batch_progress_report": 3}


def run_selected(request, spark: SparkSession, data_dir: Path) -> dict[str, Future]:
    """Run the queries whose tests use this fixture, concurrently since small ones mostly wait."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with as_large(spark):
        return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, name):
    assert_matches_sql(on_sample[name].result(), load_statement(name), sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_table_code_paths_match_sql_on_edge_cases(on_awkward, awkward_dir, name):
    assert (
        assert_matches_sql(on_awkward[name].result(), load_statement(name), awkward_dir)
        > 0
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_row_count_on_empty_tables(on_empty, name):
    assert on_empty[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
