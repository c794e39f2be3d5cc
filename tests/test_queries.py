"""Every query with a SQL equivalent matches it on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright.plans.directory import discover_queries, get_query_sql
from tests.comparison import assert_tables_equal, run_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if get_query_sql(query)]
ML_QUERY_NAMES = [name for name in QUERIES if name not in SQL_QUERY_NAMES]


@pytest.fixture(scope="module")
def folders(realistic_folder, awkward_folder, empty_folder):
    return {
        "realistic": realistic_folder,
        "awkward": awkward_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def answers(request, spark, spread_spark, folders):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name, tables):
        session = spread_spark if tables == "awkward" else spark
        return QUERIES[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(answers, folders, name, tables):
    expected = run_sql(folders[tables], get_query_sql(QUERIES[name]))
    assert expected.num_rows or tables == "empty"
    assert_tables_equal(answers[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", ML_QUERY_NAMES)
def test_ml_query_handles_empty_tables(answers, name, tables):
    assert answers[name, tables].result().num_rows == (
        1 if name == "anomaly_rate" else 0
    )
