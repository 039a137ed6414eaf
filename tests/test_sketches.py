"""Tests that estimates stay within their error bounds, even when input exceeds sketch capacity."""

import numpy as np
import pytest

from tests.support import collect_rows
from tillscope.operators import sketches
from tillscope.sources.scratch import materialize
from tillscope.sources.shop import Shop


@pytest.fixture(scope="module", params=["awkward", "large"])
def orders(request, spark, awkward_shop):
    if request.param == "awkward":
        return Shop(spark, awkward_shop).orders()
    # About 200,000 buyers per month, with a few dozen customers near the heavy-hitter threshold.
    return spark.range(1_200_000).selectExpr(
        "id AS order_id",
        "if(id % 20 = 0, -int(sqrt(pmod(hash(id), 3600))), pmod(xxhash64(id), 500000))"
        " AS customer_id",
        "date_add(DATE '2024-11-01', int(id / 10000)) AS order_date",
        "CAST(pmod(hash(id, 1), 1000000) / 100 - 50 AS DECIMAL(10, 2)) AS order_amount",
    )


@pytest.fixture(scope="module")
def by_month(orders):
    """Return (customer_id, order_amount) pairs grouped by month."""
    orders_by_month = {}
    dated_df = orders.dropna(subset="order_date")
    for order_date, *order in collect_rows(
        dated_df.select("order_date", "customer_id", "order_amount")
    ):
        orders_by_month.setdefault(order_date.replace(day=1), []).append(order)
    return orders_by_month


def test_active_buyer_and_month_overlap_estimates_are_within_error_bounds(
    orders, by_month
):
    buyers = {
        month: [c for c, _ in rows if c is not None] for month, rows in by_month.items()
    }
    buyers_by_period = {}
    for month, customers in buyers.items():
        quarter = month.replace(month=(month.month - 1) // 3 * 3 + 1)
        starts = {
            "month": month,
            "quarter": quarter,
            "year": month.replace(month=1),
            "all": None,
        }
        for period in starts.items():
            buyers_by_period.setdefault(period, []).extend(customers)

    estimates = collect_rows(
        sketches.approx_active_buyers(sketches.monthly_buyer_hll_sketches(orders))
    )
    assert len(estimates) == len(buyers_by_period)
    for grain, start, order_count, estimate in estimates:
        assert order_count == len(buyers_by_period[grain, start])
        assert estimate == pytest.approx(
            len(set(buyers_by_period[grain, start])), rel=0.02
        )

    theta_sketches_df = materialize(sketches.monthly_buyer_theta_sketches(orders))
    overlaps = collect_rows(sketches.approx_month_overlap(theta_sketches_df))
    assert len(overlaps) == len(buyers) * (len(buyers) - 1) // 2
    for earlier, later, months_apart, estimate in overlaps:
        earlier_ids = set(buyers[earlier])
        later_ids = set(buyers[later])
        assert (
            months_apart
            == (later.year - earlier.year) * 12 + later.month - earlier.month
            > 0
        )
        assert abs(estimate - len(earlier_ids & later_ids)) <= 0.01 * len(
            earlier_ids | later_ids
        )


def test_approx_quantiles_are_within_rank_error(orders, by_month):
    amounts = {
        month: np.array([float(amount) for _, amount in rows if amount is not None])
        for month, rows in by_month.items()
    }
    result = collect_rows(sketches.approx_order_value_quantiles(orders))
    assert len(result) == 6 * len(amounts)
    for month, percentile, order_count, estimate in result:
        values = amounts[month]
        assert order_count == len(values) and float(estimate) in values
        assert 100 * np.mean(values < float(estimate)) <= percentile + 0.1
        assert 100 * np.mean(values <= float(estimate)) >= percentile - 0.1


def test_heavy_buyers_are_detected_within_error_bounds(orders):
    counts = dict(
        collect_rows(orders.dropna(subset="customer_id").groupBy("customer_id").count())
    )
    expected_total = sum(counts.values())
    estimates = collect_rows(sketches.approx_heavy_buyers(orders))
    assert {row[0] for row in estimates} >= {
        c for c, n in counts.items() if n >= 0.001 * expected_total
    }
    for customer, estimate, total_orders in estimates:
        assert total_orders == expected_total
        assert counts[customer] >= 0.0005 * expected_total
        assert abs(estimate - counts[customer]) <= 0.00025 * expected_total
