"""Check every plan that has reference SQL against DuckDB, running plans concurrently in a shared Spark session."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from rillcast.cli import discover_plans

SQL_BY_PLAN = {
    plan: statement
    for name, plan in discover_plans().items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans, four at a time."""
    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(plan, spark, data_dir) for plan in selected_plans}
    assert not spark.streams.active


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(results, database, plan):
    database.assert_matches(results[plan].result(), SQL_BY_PLAN[plan])
