"""Check that each job matches its equivalent SQL query and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_all_jobs, load_equivalent_sql
from tallyhouse.session import settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    physical_plan,
    plans_of_writes,
)

JOBS = {name: job for name, job in get_all_jobs().items() if load_equivalent_sql(job)}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(plan):
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def compare(job, spark, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, load_equivalent_sql(job), data_dir)
    assert_scalable(physical_plan(result_df))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    large_data_session = spark.newSession()
    setups = {
        "realistic": (spark, sample_dir),
        "hostile_and_split": (large_data_session, hostile_dir),
    }
    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_agrees_with_its_sql
    ]
    with (
        settings(large_data_session, LARGE_DATA_CONF),
        plans_of_writes(assert_scalable),
        ThreadPoolExecutor(4) as pool,
    ):
        yield {
            (name, data): pool.submit(compare, JOBS[name], *setups[data])
            for name, data in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "hostile_and_split"])
@pytest.mark.parametrize("name", JOBS)
def test_job_agrees_with_its_sql(comparisons, name, data):
    comparisons[name, data].result()
