"""Check audits and reports against expected results derived independently of their code and SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from songwire.queries import discover_queries
from tests.building import add_rows
from tests.worked_examples import AUDITS, REPORTS

EXAMPLES = AUDITS | REPORTS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    queries = discover_queries()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[dict]:
        for table, rows in EXAMPLES[name].tables.items():
            add_rows(base_dir / name, table, rows)
        return queries[name](spark, str(base_dir / name)).toArrow().to_pylist()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    actual_rows = (tuple(row.values()) for row in results[name].result())
    assert Counter(actual_rows) == Counter(EXAMPLES[name].expected)
