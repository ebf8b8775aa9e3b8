"""Test each predefined run against its reference SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from daytally.plans.definitions import load_sql_definition
from daytally.plans.listing import RUNS
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_DEFINED_RUN_NAMES = [name for name, run in RUNS.items() if load_sql_definition(run)]


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Execute the selected runs concurrently, since each uses only one core on small tables."""

    def execute_run(name: str):
        result_df = RUNS[name](spark, tables)
        result_df.collect()
        return result_df

    tests = (
        t
        for t in request.session.items
        if t.function is test_run_matches_its_definition
    )
    run_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(execute_run, name) for name in run_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_RUN_NAMES)
def test_run_matches_its_definition(results, tables, name):
    result_df = results[name].result()
    assert not re.search(
        "Cartesian|NestedLoopJoin|Python|Pandas", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, load_sql_definition(RUNS[name]), tables)
