"""Tests for the distributions and seeded reproducibility of synthetic data and holdout sampling."""

import math
from collections import Counter
from datetime import date

import pytest

from tests.support import SQL, make_df, in_order, collect_rows, run_sql
from tillscope.operators import generators, win_back
from tillscope.plans import AS_OF, reports, stand_ins

NUM_ROWS = 200_000


def assert_proportions(values, weights):
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        expected_share = weight / total_weight
        standard_error = math.sqrt(expected_share * (1 - expected_share) / len(values))
        assert abs(counts[value] / len(values) - expected_share) < 5 * standard_error


def assert_uniform(values, low, high):
    assert low <= values.min() and values.max() <= high
    assert abs(values.mean() - (low + high) / 2) < 5 * (high - low) / math.sqrt(
        12 * len(values)
    )


def assert_independent(pdf):
    ranks = pdf.rank(method="dense")
    assert (
        (ranks.corr().abs() < 5 / math.sqrt(len(pdf))).sum().eq(pdf.shape[1] - 1).all()
    )


def test_generated_orders_match_expected_distributions(spark):
    orders = generators.generate_orders(spark, NUM_ROWS, 1003).toPandas()
    orders["order_amount"] = orders.order_amount.astype(float)
    orders["order_date"] = orders.order_date.map(date.toordinal)
    assert sorted(orders.order_id) == list(range(1, NUM_ROWS + 1))
    assert_proportions(orders.customer_id <= 200, {True: 60, False: 40})
    assert_uniform(orders.customer_id[orders.customer_id <= 200], 1, 200)
    assert_uniform(orders.customer_id[orders.customer_id > 200], 201, 1003)
    assert_uniform(
        orders.order_date, date(2023, 1, 1).toordinal(), date(2023, 6, 30).toordinal()
    )
    assert_uniform(orders.order_amount, 700, 5700)
    assert_proportions(
        orders.payment_method, {"UPI": 45, "Card": 44, "Wallet": 10.45, "COD": 0.55}
    )
    assert_independent(orders)


def test_generated_order_items_match_expected_distributions(spark):
    items = generators.generate_order_items(
        spark.range(NUM_ROWS // 2).toDF("order_id")
    ).toPandas()
    items["price"] = items.price.astype(float)
    assert items.order_item_id.nunique() == len(items) == NUM_ROWS
    categories = {
        "Electronics": 40,
        "Fashion": 42,
        "Home": 15.3,
        "Beauty": 2.565,
        "Sports": 0.135,
    }
    assert_proportions(items.product_category, categories)
    assert_proportions(items.quantity, {1: 25, 2: 50, 3: 25})
    assert_uniform(items.price, 300, 3300)
    assert_independent(items.drop(columns="order_item_id"))


def test_generated_orders_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate_rows(rows_per_task, seed):
        monkeypatch.setattr(generators, "_ROWS_PER_TASK", rows_per_task)
        return in_order(
            collect_rows(generators.generate_orders(spark, 500, 20, seed=seed))
        )

    assert generate_rows(500, 42) == generate_rows(7, 42) != generate_rows(500, 43)


def test_generated_order_items_depend_on_seed_not_partitioning(spark):
    orders_df = spark.range(500).toDF("order_id")

    def generate_rows(source_df, seed):
        return in_order(
            collect_rows(generators.generate_order_items(source_df, 3, seed))
        )

    assert (
        generate_rows(orders_df.coalesce(1), 42)
        == generate_rows(orders_df.repartition(7), 42)
        != generate_rows(orders_df, 43)
    )


def test_seed_determines_items_per_order_when_unspecified(spark):
    orders_df = spark.range(4).toDF("order_id")
    row_counts = {
        generators.generate_order_items(orders_df, None, seed).count()
        for seed in range(6)
    }
    assert row_counts == {4, 8, 12}


def test_order_item_ids_are_unique_for_extreme_order_ids(spark, as_if_large):
    orders_df = make_df(
        spark, "order_id long", [(-(2**63),), (-1,), (0,), (2**62,), (2**63 - 1,)]
    )
    items = generators.generate_order_items(orders_df).collect()
    assert len({item.order_item_id for item in items}) == len(items) == 10


def test_synthetic_tables_are_sized_from_source_order_count(spark, small_shop):
    ((order_count,),) = collect_rows(run_sql(small_shop, SQL["total_orders"]))
    assert stand_ins.generate_orders(spark, small_shop).count() == order_count
    assert stand_ins.generate_order_items(spark, small_shop).count() == 2 * order_count


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_holdout_samples_ten_percent_of_each_city(spark, as_if_large, request, shop):
    data_dir = request.getfixturevalue(shop)
    rows = reports.win_back_holdout(spark, data_dir).collect()
    at_risk_sql = SQL["at_risk_customers"]
    audience_sql = (
        f"SELECT customer_id, city FROM ({at_risk_sql}) NATURAL JOIN shop_customers"
    )
    assert in_order(row[:2] for row in rows) == in_order(
        collect_rows(run_sql(data_dir, audience_sql))
    )
    city_sizes = Counter(row.city for row in rows)
    control_counts = Counter(row.city for row in rows if row.is_control)
    assert all(row.city_size == city_sizes[row.city] for row in rows)
    assert all(
        abs(control_counts[city] - size / 10) < 1 for city, size in city_sizes.items()
    )


def test_holdout_probability_is_uniform_in_small_cities(spark):
    customers_df = spark.range(30_000).selectExpr(
        "id AS customer_id", "string(id div 3) AS city"
    )
    orders_df = spark.range(30_001).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "DATE '2025-01-01' AS order_date",
        "CAST(if(id < 30000, 100, 0) AS DECIMAL(10, 2)) AS order_amount",
    )
    assignments = in_order(
        collect_rows(win_back.win_back_holdout(customers_df, orders_df, AS_OF))
    )
    for index_in_city in range(3):
        assert_proportions(
            [row[-1] for row in assignments[index_in_city::3]], {True: 1, False: 9}
        )
    rerun_df = win_back.win_back_holdout(
        customers_df.repartition(3), orders_df.repartition(5), AS_OF
    )
    assert in_order(collect_rows(rerun_df)) == assignments
