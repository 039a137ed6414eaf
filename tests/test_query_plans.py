"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from tillscope.operators import retention, revenue
from tillscope.plans.catalog import JOBS
from tillscope.sources.shop import Shop


def get_executed_nodes(df):
    """Execute the query and return its plan nodes, including subqueries but not reused nodes."""
    df.collect()

    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        elif not name.startswith("Reused"):
            yield node
            for child_plans in (node.children(), node.subqueries()):
                for index in range(child_plans.size()):
                    yield from walk(child_plans.apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_parquet_scans(plan):
    return [node for node in plan if node.nodeName().startswith("Scan parquet")]


@pytest.mark.parametrize(
    "name, columns, shuffles_by_customer",
    [
        ("total_orders", "", 0),
        ("total_revenue", "order_amount", 0),
        ("revenue_growth", "order_date order_amount", 0),
        ("approx_heavy_buyers", "customer_id", 0),
        ("order_count_funnel", "customer_id", 1),
        ("days_between_orders", "customer_id order_date", 1),
        ("cohort_retention", "customer_id order_date", 1),
        ("monthly_retention", "customer_id order_date", 1),
        ("second_order_survival", "customer_id order_date", 1),
        ("revenue_concentration", "customer_id order_amount", 1),
        ("growth_lever_comparison", "customer_id order_amount", 1),
        ("at_risk_customers", "customer_id order_date order_amount", 1),
        ("cohort_matrix", "customer_id order_date order_amount", 2),
        ("value_by_first_spend", "customer_id order_date order_amount", 2),
    ],
)
def test_job_scans_once_with_column_pruning(
    spark, as_if_large, small_shop, name, columns, shuffles_by_customer
):
    plan = get_executed_nodes(JOBS[name](spark, small_shop))
    (scan,) = get_parquet_scans(plan)
    assert list(scan.requiredSchema().fieldNames()) == columns.split()
    plan_text = "\n".join(node.simpleString(100) for node in plan)
    shuffles = re.findall(r"Exchange hashpartitioning\(\S*customer_id", plan_text)
    assert len(shuffles) == shuffles_by_customer
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


def test_bootstrap_passes_only_distinct_revenues_to_python(spark, small_shop):
    plan = get_executed_nodes(JOBS["retention_uplift_interval"](spark, small_shop))
    (scan,) = get_parquet_scans(plan)
    assert list(scan.requiredSchema().fieldNames()) == ["customer_id", "order_amount"]
    (python_node,) = (
        node for node in plan if re.search("Python|Arrow", node.nodeName())
    )
    assert list(python_node.child().schema().fieldNames()) == ["cents", "customers"]
    plan_text = "\n".join(node.simpleString(100) for node in plan)
    assert plan_text.count("Exchange hashpartitioning(customer_id") == 1
    assert not re.search("Cartesian|NestedLoop", plan_text)


def test_executive_summary_scans_orders_once(spark, small_shop):
    summary_df = retention.executive_summary(Shop(spark, small_shop).orders())
    assert len(get_parquet_scans(get_executed_nodes(summary_df))) == 1


def test_caller_filter_is_pushed_down_to_parquet_scan(spark, small_shop):
    Shop(spark, small_shop).create_views()
    orders_df = spark.sql("SELECT * FROM orders WHERE order_date >= DATE '2025-01-01'")
    (scan,) = get_parquet_scans(get_executed_nodes(revenue.monthly_revenue(orders_df)))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in scan.metadata().apply(
        "PushedFilters"
    )


def test_repeat_purchase_funnel_applies_window_group_limit_before_shuffle(
    spark, small_shop
):
    plan = get_executed_nodes(JOBS["repeat_purchase_ladder"](spark, small_shop))
    limits = [
        node.simpleString(100) for node in plan if node.nodeName() == "WindowGroupLimit"
    ]
    assert any("Partial" in limit for limit in limits)
