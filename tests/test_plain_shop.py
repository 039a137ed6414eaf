"""Hand-computed results for a synthetic eight-customer shop, and cross-job reconciliation tests."""

from datetime import date, datetime

import pytest

from tests.support import NOON, format_rows, collect_rows, write_shop
from tillscope.operators import concentration, win_back
from tillscope.plans import AS_OF
from tillscope.plans.catalog import JOBS
from tillscope.sources.shop import Shop

CITIES = [
    "Delhi",
    "Mumbai",
    "Delhi",
    "Bangalore",
    "Mumbai",
    "Delhi",
    "Pune",
    "Bangalore",
]
# One line item per order: (customer_id, order_date, product_category, quantity, price).
SALES = [
    (1, "2023-01-15", "Electronics", 1, 2500),
    (2, "2023-01-20", "Fashion", 2, 900),
    (1, "2023-02-05", "Electronics", 1, 3200),
    (3, "2023-02-10", "Home", 1, 1500),
    (4, "2023-02-20", "Electronics", 2, 2000),
    (2, "2023-03-01", "Beauty", 2, 1100),
    (5, "2023-03-15", "Fashion", 3, 900),
    (1, "2023-04-02", "Electronics", 1, 3500),
    (6, "2023-04-10", "Home", 1, 1600),
    (7, "2023-04-20", "Sports", 2, 1450),
    (2, "2023-05-01", "Electronics", 1, 3100),
    (8, "2023-05-10", "Fashion", 2, 1300),
]

# Rows are separated by semicolons. Jan to May are placeholders for the first day of each month.
EXPECTED = {
    "customer_profile": """1 3 9200.00 3 2023-01-15 2023-04-02; 2 3 7100.00 3 2023-01-20 May;
        3 1 1500.00 1 2023-02-10 2023-02-10; 4 1 4000.00 1 2023-02-20 2023-02-20;
        5 1 2700.00 1 2023-03-15 2023-03-15; 6 1 1600.00 1 2023-04-10 2023-04-10;
        7 1 2900.00 1 2023-04-20 2023-04-20; 8 1 2600.00 1 2023-05-10 2023-05-10""",
    "customer_months": """1 Jan 2500.00; 1 Feb 3200.00; 1 Apr 3500.00; 2 Jan 1800.00; 2 Mar 2200.00;
        2 May 3100.00; 3 Feb 1500.00; 4 Feb 4000.00; 5 Mar 2700.00; 6 Apr 1600.00; 7 Apr 2900.00;
        8 May 2600.00""",
    "first_month_spend": """1 Jan 2500.00; 2 Jan 1800.00; 3 Feb 1500.00; 4 Feb 4000.00;
        5 Mar 2700.00; 6 Apr 1600.00; 7 Apr 2900.00; 8 May 2600.00""",
    "total_revenue": "31600.00",
    "total_orders": "12",
    "average_order_value": "2633.33",
    "monthly_revenue": "Jan 4300.00; Feb 8700.00; Mar 4900.00; Apr 8000.00; May 5700.00",
    "revenue_growth": """Jan 4300.00 None None; Feb 8700.00 4300.00 102.33;
        Mar 4900.00 8700.00 -43.68; Apr 8000.00 4900.00 63.27; May 5700.00 8000.00 -28.75""",
    "top_customers": """1 C1 9200.00; 2 C2 7100.00; 4 C4 4000.00; 7 C7 2900.00; 5 C5 2700.00;
        8 C8 2600.00; 6 C6 1600.00; 3 C3 1500.00""",
    "repeat_customers": "1 3; 2 3",
    "revenue_by_customer_type": "repeat_customer 16300.00; one_time_customer 15300.00",
    "days_between_orders": "1 38.50; 2 50.50",
    "early_churn": "6 100.00 75.00",
    "monthly_retention": "Jan 0.00; Feb 33.33; Mar 0.00; Apr 0.00; May 0.00",
    "retention_by_first_spend": "mid_spend 2",
    "customer_lifetime_value": """1 3 3066.67 9200.00; 2 3 2366.67 7100.00; 4 1 4000.00 4000.00;
        7 1 2900.00 2900.00; 5 1 2700.00 2700.00; 8 1 2600.00 2600.00; 6 1 1600.00 1600.00;
        3 1 1500.00 1500.00""",
    "retention_value": "retained_customers 2 8150.00; one_time_customers 6 2550.00",
    "category_revenue": """Electronics 16300.00; Fashion 7100.00; Home 3100.00; Sports 2900.00;
        Beauty 2200.00""",
    "city_revenue": """Delhi 12300.00 38.92; Mumbai 9800.00 31.01; Bangalore 6600.00 20.89;
        Pune 2900.00 9.18""",
    "order_count_funnel": "6 0 2",
    "cohort_retention": """Jan Jan 2; Jan Feb 1; Jan Mar 1; Jan Apr 1; Jan May 1;
        Feb Feb 2; Mar Mar 1; Apr Apr 2; May May 1""",
    "rising_spend_customers": "1; 2",
    "retention_uplift": "2 8 25.00 3260.00",
    "value_by_first_spend": "high_first_spend 4000.00; mid_first_spend 3942.86",
    "revenue_concentration": "31600.00 31600.00 100.00",
    "customer_type_summary": """retained_customer 2 8150.00 16300.00;
        one_time_customer 6 2550.00 15300.00""",
    "monthly_concentration": """Jan 2 4300.00 100.00 1 0.0814; Feb 3 8700.00 100.00 2 0.1916;
        Mar 2 4900.00 100.00 1 0.0510; Apr 3 8000.00 100.00 2 0.1583;
        May 2 5700.00 100.00 1 0.0439""",
    "cohort_matrix": """Jan 0 2 2 4300.00 100.00 2150.00; Jan 1 2 1 3200.00 50.00 3750.00;
        Jan 2 2 1 2200.00 50.00 4850.00; Jan 3 2 1 3500.00 50.00 6600.00;
        Jan 4 2 1 3100.00 50.00 8150.00; Feb 0 2 2 5500.00 100.00 2750.00;
        Feb 1 2 0 0.00 0.00 2750.00; Feb 2 2 0 0.00 0.00 2750.00; Feb 3 2 0 0.00 0.00 2750.00;
        Mar 0 1 1 2700.00 100.00 2700.00; Mar 1 1 0 0.00 0.00 2700.00; Mar 2 1 0 0.00 0.00 2700.00;
        Apr 0 2 2 4500.00 100.00 2250.00; Apr 1 2 0 0.00 0.00 2250.00;
        May 0 1 1 2600.00 100.00 2600.00""",
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    sales = list(enumerate(SALES, 101))
    return write_shop(
        tmp_path_factory.mktemp("plain"),
        shop_customers=[(n, f"C{n}", None, city) for n, city in enumerate(CITIES, 1)],
        shop_orders=[(n, *sale[:2], sale[3] * sale[4], "Card") for n, sale in sales],
        shop_order_items=[(n - 100, n, *sale[2:]) for n, sale in sales],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop, name):
    expected = EXPECTED[name]
    for month_number, month_name in enumerate(["Jan", "Feb", "Mar", "Apr", "May"], 1):
        expected = expected.replace(month_name, f"2023-0{month_number}-01")
    assert sorted(format_rows(JOBS[name](spark, shop))) == sorted(
        map(str.strip, expected.split(";"))
    )


def test_at_risk_customers_and_backtest(spark, shop):
    at_risk_df = JOBS["at_risk_customers"](spark, shop, date(2023, 6, 30))
    assert format_rows(at_risk_df) == ["1 9200.00 89", "4 4000.00 130"]
    assert sorted(format_rows(JOBS["at_risk_backtest"](spark, shop)))[2:6] == [
        "2023-03-31 5 0 0.00 0 None",
        "2023-04-30 7 1 4000.00 0 0.00",
        "2023-05-31 8 1 4000.00 0 0.00",
        "2023-06-30 8 2 13200.00 0 0.00",
    ]
    cutoff = date(2023, 4, 30)
    low_threshold_df = win_back.at_risk_backtest(
        Shop(spark, shop).orders(), cutoff, cutoff, idle_days=59
    )
    assert format_rows(low_threshold_df) == ["2023-04-30 7 2 8000.00 1 50.00"]


def test_revenue_cube_counts_distinct_buyers_per_subtotal(spark, shop):
    cells = format_rows(JOBS["revenue_cube"](spark, shop))
    assert len(cells) == 2 * (1 + 5 + 4 + 9)
    assert set(cells) > {
        "False False False None None None 12 8 31600.00 2633.33",
        "False True False None Delhi None 5 3 12300.00 2460.00",
        "True True True 2023-02-01 Delhi Card 2 2 4700.00 2350.00",
    }


def test_yoy_growth_refunds_duplicate_orders_and_tier_migration(spark, tmp_path):
    orders_2024 = [(1, 1, "2024-03-01", 100), (2, 2, "2024-03-02", 300)]
    orders_2025 = [(n, 1, "2025-03-05", 200) for n in (3, 4, 5)] + [
        (6, 3, "2025-03-06", -150)
    ]
    shop = write_shop(tmp_path, shop_orders=orders_2024 + orders_2025)
    assert format_rows(JOBS["year_over_year_growth"](spark, shop)) == [
        "2024-03-01 2 400.00 None None None None",
        "2025-03-01 4 450.00 2 400.00 100.00 12.50",
    ]
    assert format_rows(JOBS["monthly_refunds"](spark, shop)) == [
        "2024-03-01 2 400.00 200.00 0 0.00 0.00",
        "2025-03-01 3 600.00 200.00 1 150.00 25.00",
    ]
    duplicates_df = JOBS["double_submitted_orders"](spark, shop)
    assert format_rows(duplicates_df) == ["1 2025-03-05 200.00 None 3 3 400.00"]
    migration_df = concentration.value_tier_migration(
        Shop(spark, shop).orders(), AS_OF, tiers=2
    )
    assert sorted(format_rows(migration_df)) == [
        "2024 1 2 1 100.00 600.00 100.00",
        "2024 2 0 1 300.00 0.00 100.00",
    ]


def test_spelling_variants_normalize_case_and_unicode_but_preserve_accents(
    spark, tmp_path
):
    variants = [" Décor", "Décor", "dÉCOR"]
    items = [
        (n, 1, name) for n, name in enumerate(["Décor", "Décor", "Decor", *variants])
    ]
    result_df = JOBS["spelling_variants"](
        spark, write_shop(tmp_path, shop_order_items=items)
    )
    assert sorted(collect_rows(result_df)) == [
        ("product_category", name, 1, "Décor") for name in variants
    ]


def test_customers_and_order_items_are_conformed_to_schema(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        incoming_customers=[(1, 1, NOON, 7, "n" * 51, " 2024-02-29", "c" * 30)],
        incoming_order_items=[(1, 1, NOON, 8, 9, "Tea", "1.0", "-0.005")],
    )
    (customer,) = JOBS["conform_customers"](spark, shop).collect()
    (item,) = JOBS["conform_order_items"](spark, shop).collect()
    assert customer[-4:] == (None, date(2024, 2, 29), "c" * 30, "customer_name")
    assert (item.quantity, str(item.price), item.bad_columns) == (
        None,
        "-0.01",
        "quantity",
    )


def test_orders_are_attributed_to_customer_city_as_of_order_date(spark, tmp_path):
    city_updates = [(1, "Rye"), (2, "Ely"), (2, "Wye"), (3, "x" * 31), (4, None)]
    order_dates = ["2026-01-01", "2026-01-02", "2026-01-03", None]
    shop = write_shop(
        tmp_path,
        shop_customers=[(1, None, None, "Rye")],
        shop_orders=[
            (n, 1, order_date, 10) for n, order_date in enumerate(order_dates)
        ],
        incoming_customers=[
            (n, n, datetime(2026, 1, day, 23), 1, None, "never", city)
            for n, (day, city) in enumerate(city_updates)
        ],
    )
    for _ in range(2):
        assert sorted(
            format_rows(JOBS["customer_city_history"](spark, shop, f"{tmp_path}/out"))
        ) == [
            "1 1 Rye None 2026-01-02 1 10.00",
            "1 2 Wye 2026-01-02 2026-01-04 2 20.00",
            "1 3 None 2026-01-04 None 0 0.00",
        ]


def test_totals_reconcile_across_jobs(spark, shop, small_shop):
    def sum_columns(job_name, *columns, data_dir=small_shop):
        return (
            JOBS[job_name](spark, data_dir)
            .selectExpr(f"sum({' + '.join(columns)})")
            .first()[0]
        )

    assert (
        sum_columns("total_revenue", "total_revenue")
        == sum_columns("monthly_revenue", "monthly_revenue")
        == sum_columns("revenue_by_customer_type", "total_revenue")
        == sum_columns("customer_lifetime_value", "lifetime_value")
        == sum_columns("revenue_concentration", "total_revenue")
        == sum_columns("customer_type_summary", "total_revenue")
    )
    buckets = (f"{count}_order_customers" for count in ("one", "two", "three_plus"))
    assert sum_columns("order_count_funnel", *buckets) == sum_columns(
        "retention_uplift", "total_customers"
    )
    assert sum_columns("repeat_customers", "1") == sum_columns(
        "retention_uplift", "retained_customers"
    )
    cohort_size_expr = "if(cohort_month = activity_month, active_customers, 0)"
    assert sum_columns("cohort_retention", cohort_size_expr, data_dir=shop) == len(
        CITIES
    )
