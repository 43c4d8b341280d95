"""Check every named query that has reference SQL against DuckDB.

Each query runs on the sample data, and on edge-case data with broadcasts disabled to exercise large-table plans.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewscope.plans.catalogue import QUERIES
from reviewscope.session import get_shared_folder
from tests.comparing import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    get_executed_plan,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def compare(session, name: str, data_dir: str, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each is a sequence of small jobs that leaves cores idle."""
    cases = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, NO_BROADCAST_SETTINGS),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["data"]): pool.submit(
            compare, spark.newSession(), params["name"], *cases[params["data"]]
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
