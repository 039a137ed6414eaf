"""The descriptive models match reference implementations in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.support import SQL, make_df, in_order, read_shop, collect_rows, run_sql
from tillscope.models import bootstrap, first_spend, segments, still_active
from tillscope.plans import AS_OF, predictions
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillscope.sources.shop import Shop


def load_purchase_histories(folder):
    """Return each customer's (date, amount) pairs on or before `AS_OF`."""
    histories = defaultdict(list)
    for _, customer, day, amount, _ in read_shop(folder)["shop_orders"]:
        if customer is not None and day is not None and day <= AS_OF:
            histories[customer].append((day, amount or 0))
    return histories


@pytest.fixture(params=["awkward_shop", "medium_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_frequent_itemsets_match_reference(spark, folder):
    category_orders = defaultdict(set)
    for _, order, category, _, _ in read_shop(folder)["shop_order_items"]:
        if order is not None and category is not None:
            category_orders[category].add(order)
    n_orders = len(set().union(*category_orders.values()))
    expected, itemsets = {}, {
        (name,): orders for name, orders in category_orders.items()
    }
    while itemsets:
        itemsets = {
            (*first, second[-1]): common_orders
            for first, second in combinations(sorted(itemsets), 2)
            if first[:-1] == second[:-1]
            and len(common_orders := itemsets[first] & itemsets[second])
            >= max(5, n_orders / 1000)
        }
        for names, orders in itemsets.items():
            baseline = n_orders * math.prod(
                len(category_orders[name]) / n_orders for name in names
            )
            lift = pytest.approx(len(orders) / baseline)
            expected["|".join(names)] = (len(names), len(orders), lift)
    result = collect_rows(predictions.frequent_category_sets(spark, folder))
    assert max(row[1] for row in result) > 2
    assert {row[0]: row[1:] for row in result} == expected


def test_state_values_satisfy_bellman_equations(spark, awkward_shop):
    transitions = defaultdict(list)
    current_counts = Counter()
    for orders in load_purchase_histories(awkward_shop).values():
        months = [(day.year * 12 + day.month, amount) for day, amount in orders]
        state = None
        for month in range(min(months)[0], AS_OF.year * 12 + AS_OF.month + 1):
            history = [m for m, _ in months if m <= month]
            previous, state = state, (
                min(len(history), 3),
                min(month - max(history), 12),
            )
            if previous:
                transitions[previous].append(
                    (float(sum(a for m, a in months if m == month)), state)
                )
        current_counts[state] += 1
    rows = predictions.lifecycle_state_value(spark, awkward_shop).collect()
    result = {row[:2]: row for row in rows}
    assert set(result) == set(transitions) | set(current_counts)
    for state, row in result.items():
        assert (row.move_count, row.customers_now) == (
            len(transitions[state]),
            current_counts[state],
        )
        returns = [
            reward + 0.95 * result[target].state_value
            for reward, target in transitions[state]
        ]
        assert row.state_value == pytest.approx(np.mean(returns) if returns else 0)


def test_bootstrap_matches_analytic_standard_error(spark, folder):
    orders = Shop(spark, folder).orders()
    result = bootstrap.retention_uplift_interval(orders).first()
    profiles = collect_rows(run_sql(folder, SQL["customer_profile"]))
    revenues = [float(row[2]) for row in profiles if row[1] > 1 and row[2] is not None]
    analytic_se = 0.05 * len(profiles) * np.std(revenues) / math.sqrt(len(revenues))
    assert (
        result.revenue_uplift
        == collect_rows(run_sql(folder, SQL["retention_uplift"]))[0][-1]
    )
    assert result.standard_error == pytest.approx(analytic_se, rel=0.1)
    assert result.lower_bound < result.revenue_uplift < result.upper_bound
    assert 2.5 < (result.upper_bound - result.lower_bound) / result.standard_error < 5
    repartitioned_result = bootstrap.retention_uplift_interval(
        orders.repartition(3)
    ).first()
    assert repartitioned_result[1:] == pytest.approx(result[1:])


def test_segments_are_compact_and_ordered_by_revenue(spark, folder):
    rows = predictions.customer_segments(spark, folder).toPandas()
    expected_rfm = collect_rows(run_sql(folder, SQL["rfm_scores"]).select(range(4)))
    assert in_order(map(tuple, rows.values[:, :4])) == in_order(expected_rfm)
    revenue = rows.revenue.astype(float).to_numpy()
    segment = rows.segment.to_numpy() - 1
    features = np.log([1 + rows.recency_days, rows.order_count, 1 + revenue.clip(0)]).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(labels):
        return squared_distances(labels)[np.arange(len(features)), labels].sum()

    assert np.all(
        np.diff([revenue[segment == cluster].mean() for cluster in range(5)]) > 0
    )
    assert np.mean(squared_distances(segment).argmin(axis=1) == segment) >= 0.98
    assert inertia(segment) < inertia(revenue.argsort().argsort() * 5 // len(features))


def test_identical_customers_share_a_segment(spark):
    rows = [(n, n, "2025-01-01", "5.00" if n < 7 else "900.00") for n in range(10)]
    result = segments.customer_segments(make_df(spark, ORDERS.schema, rows), AS_OF)
    assert [row[-1] for row in in_order(collect_rows(result))] == [1] * 7 + [2] * 3


def test_single_outlier_does_not_collapse_segments(spark):
    rows = [
        (n, n, "2025-01-01", f"{50_000 + n / 100:.2f}" if n else "0")
        for n in range(1200)
    ]
    result = segments.customer_segments(make_df(spark, ORDERS.schema, rows), AS_OF)
    assert {row.segment for row in result.collect()} == {1, 2, 3, 4, 5}


def log_likelihood(purchase_stats, r, alpha, a, b):
    """Compute the BG/NBD log-likelihood using the standard formula."""

    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    result = 0.0
    for x, t_x, age in purchase_stats:
        active = log_beta(a, b + x) - (r + x) * math.log(alpha + age)
        churned = (
            log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + t_x)
            if x
            else -math.inf
        )
        common_term = (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        result += common_term + np.logaddexp(active, churned)
    return result


def test_purchase_model_maximizes_likelihood(spark, folder):
    result = predictions.still_active_probability(spark, folder)
    purchase_stats = {}
    for customer, orders in load_purchase_histories(folder).items():
        days = sorted({day for day, _ in orders})
        purchase_stats[customer] = (
            len(days) - 1,
            (days[-1] - days[0]).days,
            (AS_OF - days[0]).days,
        )
    rows = collect_rows(result)
    assert {row[0]: row[1:4] for row in rows} == purchase_stats

    fitted = r, alpha, a, b = still_active.fit_parameters(result)
    maximum = log_likelihood(purchase_stats.values(), *fitted)
    for direction in [
        *np.eye(4),
        *-np.eye(4),
        *np.random.default_rng(1).normal(size=(30, 4)),
    ]:
        assert (
            log_likelihood(purchase_stats.values(), *fitted * np.exp(0.002 * direction))
            < maximum
        )
    for _, x, t_x, age, probability in rows:
        odds = a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x) if x else 0
        assert probability == pytest.approx(1 / (1 + odds))


def test_purchase_model_warns_when_not_converged(spark, awkward_shop, monkeypatch):
    monkeypatch.setattr(still_active, "_MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="not settled"):
        predictions.still_active_probability(spark, awkward_shop)


@pytest.mark.parametrize("days", [["2025-03-01"], ["2025-03-01", "2025-12-31"]])
def test_purchase_model_handles_likelihood_without_maximum(spark, days):
    orders = make_df(spark, ORDERS.schema, [(n, 1, day) for n, day in enumerate(days)])
    assert 0.5 < still_active.still_active_probability(orders, AS_OF).first()[-1] <= 1


def test_regression_handles_zero_variance_cohorts(spark):
    rows = [
        *[
            (1, 1, "2024-01-01", "0.10"),
            (2, 2, "2024-01-01", "0.10"),
            (3, 2, "2024-03-01", "5"),
        ],
        *[
            (4, 3, "2024-02-01", "1"),
            (5, 4, "2024-02-01", "2"),
            (6, 4, "2025-03-01", "9"),
        ],
    ]
    result = first_spend.first_spend_regression(
        make_df(spark, ORDERS.schema, rows), AS_OF
    )
    assert in_order(collect_rows(result)) == [
        (date(2024, 1, 1), 2, None, None, None),
        (date(2024, 2, 1), 2, 0.0, 0.0, None),
    ]


def test_recovers_known_effect_despite_confounding(spark):
    # Synthetic customers. City and category are confounders that raise both first spend and later
    # revenue; the true effect of a high first spend is 200.
    rng = np.random.default_rng(7)
    customers, orders, items = [], [], []
    for customer_id in range(6000):
        wealthy_city, premium_category = rng.random(2) < 0.5
        is_high = rng.random() < 0.15 + 0.4 * wealthy_city + 0.3 * premium_category
        amount = (
            500
            + 1000 * wealthy_city
            + 600 * premium_category
            + 200 * is_high
            + rng.normal(0, 100)
        )
        customers.append((customer_id, None, None, "Rye" if wealthy_city else None))
        orders.append(
            (
                2 * customer_id,
                customer_id,
                "2024-01-10",
                "4000" if is_high else "100",
                "card",
            )
        )
        orders.append(
            (2 * customer_id + 1, customer_id, "2024-05-10", f"{amount:.2f}", "card")
        )
        items.append(
            (
                customer_id,
                2 * customer_id,
                "Rugs" if premium_category else "Tea",
                1,
                "1.00",
            )
        )
    result = first_spend.first_spend_causal_effect(
        make_df(spark, CUSTOMERS.schema, customers),
        make_df(spark, ORDERS.schema, orders),
        make_df(spark, ORDER_ITEMS.schema, items),
        AS_OF,
    )
    effects = {row.outcome: row for row in result.collect()}
    revenue = effects["later_revenue"]
    assert revenue.high_spenders + revenue.other_customers == 6000
    assert revenue.raw_difference > 700
    assert 185 < revenue.lower_bound < 200 < revenue.upper_bound < 215
    assert effects["returned"].causal_effect == pytest.approx(0, abs=1e-9)


def test_recovers_known_effect_with_high_cardinality_confounder(spark):
    # Synthetic cities of five customers: four have a high first spend in each wealthy city, and
    # only one in each of the others.
    population = spark.range(25_000).selectExpr(
        "id", "id div 5 AS city", "city % 2 AS rich"
    )
    population = population.selectExpr("*", "int(id % 5 <= 3 * rich) AS high")
    customers = population.selectExpr("id AS customer_id", "string(city) AS city")
    orders_expr = """stack(2, 2 * id, DATE '2024-01-10', 100 + 4000 * high,
        2 * id + 1, DATE '2024-05-10', int(500 + 1000 * rich + 200 * high))
        AS (order_id, order_date, order_amount)"""
    orders = population.selectExpr("id AS customer_id", orders_expr).to(ORDERS.schema)
    items = make_df(spark, ORDER_ITEMS.schema, [])
    result = first_spend.first_spend_causal_effect(customers, orders, items, AS_OF)
    revenue = result.where("outcome = 'later_revenue'").first()
    assert (revenue.raw_difference, revenue.causal_effect) == pytest.approx(
        (800, 200), abs=2
    )


def test_raw_difference_includes_all_complete_cohorts(spark, awkward_shop):
    outcomes = {True: [], False: []}
    for orders in load_purchase_histories(awkward_shop).values():
        first = min(day for day, _ in orders)
        ages = [
            ((day.year - first.year) * 12 + day.month - first.month, a)
            for day, a in orders
        ]
        if first.year < AS_OF.year:
            is_high = sum(amount for age, amount in ages if age == 0) > 3000
            outcomes[is_high].append(
                float(sum(amount for age, amount in ages if 1 <= age <= 12))
            )
    result = predictions.first_spend_causal_effect(spark, awkward_shop)
    row = result.where("outcome = 'later_revenue'").first()
    assert (row.high_spenders, row.other_customers) == (
        len(outcomes[True]),
        len(outcomes[False]),
    )
    assert row.raw_difference == pytest.approx(
        np.mean(outcomes[True]) - np.mean(outcomes[False])
    )
    assert row.lower_bound < row.causal_effect < row.upper_bound
