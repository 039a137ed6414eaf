"""Hand-calculated results for twelve orders that cover edge cases in the metric definitions."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_df, format_rows
from tillscope.operators import (
    cohorts,
    concentration,
    customers,
    first_purchase,
    retention,
    revenue,
    win_back,
)
from tillscope.sources.schemas import CUSTOMERS, ORDERS


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 1, "2023-12-31", "999.99"),
        (2, 1, "2024-01-01", "1000.02"),
        (3, 2, "2024-01-10", "400.00"),
        (4, 2, "2024-01-10", "600.00"),
        (5, 3, "2024-01-05", "1000.00"),
        (6, 3, "2024-01-20", "2000.00"),
        (7, 4, "2024-01-31", "3000.01"),
        (8, 4, "2024-02-29", "4000.00"),
        (9, 4, "2024-04-01", "100.00"),
        (10, 5, "2024-02-01", "2000.01"),
        (11, 6, "2024-02-10", None),
        (12, None, "2024-04-15", "500.00"),
    ]
    return make_df(spark, ORDERS.schema, rows)


@pytest.fixture(scope="module")
def accounts(spark):
    cities = ["X", "X", "Y", "Y", None, "Z", "Z"]
    rows = [
        (customer_id, None, None, city) for customer_id, city in enumerate(cities, 1)
    ]
    return make_df(spark, CUSTOMERS.schema, rows)


def test_totals(orders):
    assert format_rows(revenue.total_revenue(orders)) == ["15600.03"]
    assert format_rows(revenue.total_orders(orders)) == ["12"]
    assert format_rows(revenue.average_order_value(orders)) == ["1418.18"]


def test_growth_skips_empty_month(orders):
    assert format_rows(revenue.revenue_growth(orders)) == [
        "2023-12-01 999.99 None None",
        "2024-01-01 8000.03 999.99 700.01",
        "2024-02-01 6000.01 8000.03 -25.00",
        "2024-04-01 600.00 6000.01 -90.00",
    ]


def test_monthly_retention_does_not_skip_empty_month(orders):
    assert format_rows(cohorts.monthly_retention(orders)) == [
        "2023-12-01 0.00",
        "2024-01-01 25.00",
        "2024-02-01 33.33",
        "2024-04-01 0.00",
    ]


def test_city_shares_exclude_orders_with_null_customer_id(orders, accounts):
    assert format_rows(revenue.city_revenue(orders, accounts)) == [
        "Z None None",
        "Y 10100.01 66.89",
        "X 3000.01 19.87",
        "None 2000.01 13.25",
    ]


def test_top_customers_breaks_ties_and_concentration_includes_them(orders, accounts):
    top = customers.top_customers(orders, accounts, n=4)
    assert [row.customer_id for row in top.collect()] == [6, 4, 3, 1]
    assert format_rows(concentration.revenue_concentration(orders, n=4)) == [
        "14100.03 15600.03 90.38"
    ]


def test_same_day_orders_have_zero_day_gap(orders):
    gaps = customers.days_between_orders(orders)
    assert format_rows(gaps) == ["2 0.00", "1 1.00", "3 15.00", "4 30.50"]


def test_same_day_orders_do_not_count_as_retention(orders):
    result = first_purchase.retention_by_first_spend(orders)
    assert format_rows(result) == ["high_spend 1", "low_spend 1", "mid_spend 1"]


def test_mid_spend_band_bounds_are_inclusive(orders):
    assert format_rows(first_purchase.value_by_first_spend(orders)) == [
        "high_first_spend 7100.01",
        "low_first_spend 2000.01",
        "mid_first_spend 2000.00",
    ]


def test_null_customer_id_counts_as_one_customer(orders):
    assert format_rows(retention.early_churn(orders)) == ["3 100.00 42.86"]
    assert format_rows(retention.order_count_funnel(orders)) == ["3 3 1"]
    assert format_rows(retention.retention_uplift(orders)) == ["4 7 57.14 1146.25"]


def test_revenue_uplift_scales_with_retention_lift(orders):
    assert format_rows(retention.retention_uplift(orders, Decimal("0.125"))) == [
        "4 7 57.14 2865.63"
    ]


def test_single_increase_counts_as_rising_spend(orders):
    assert sorted(format_rows(customers.rising_spend_customers(orders))) == ["1", "4"]


def test_at_risk_excludes_exactly_sixty_inactive_days(orders):
    assert format_rows(win_back.at_risk_customers(orders, date(2024, 5, 31))) == [
        "3 3000.00 132"
    ]
    next_day_result = win_back.at_risk_customers(orders, date(2024, 6, 1))
    assert format_rows(next_day_result) == ["4 7100.01 61", "3 3000.00 133"]


def test_at_risk_defaults_to_current_date(orders):
    assert [
        row.customer_id for row in win_back.at_risk_customers(orders).collect()
    ] == [4, 3]
