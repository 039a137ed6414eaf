"""Every job with an SQL definition exactly matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, SQL, assert_matches_sql, settings
from tillscope.plans.catalog import JOBS

ORDERED_JOBS = {
    "at_risk_customers",
    "category_revenue",
    "city_revenue",
    "cohort_retention",
    "customer_lifetime_value",
    "days_between_orders",
    "monthly_refunds",
    "monthly_retention",
    "monthly_revenue",
    "repeat_customers",
    "retention_by_first_spend",
    "revenue_growth",
    "top_customers",
    "value_by_first_spend",
    "year_over_year_growth",
}


@pytest.fixture(scope="module", params=["small_shop", "awkward_shop", "empty_shop"])
def comparisons(request, spark):
    """Return a comparison future per selected job. The jobs are tiny, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, folder), folder, name, name in ORDERED_JOBS
        )

    conf = LARGE_DATA_CONF if request.param == "awkward_shop" else {}
    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in selected_jobs}


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL])
def test_jobs_without_sql_handle_empty_input(spark, empty_shop, name):
    fixed_row_counts = {"analysis_report": 23, "retention_uplift_interval": 1}
    assert len(JOBS[name](spark, empty_shop).collect()) == fixed_row_counts.get(name, 0)
