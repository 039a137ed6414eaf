"""Tests that predictive models beat naive baselines on holdout data without temporal leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support import (
    roc_auc,
    make_df,
    in_order,
    read_shop,
    collect_rows,
    run_sql,
    write_shop,
)
from tillscope.models import affinity, forecasts, propensity
from tillscope.plans import predictions
from tillscope.plans.catalog import JOBS
from tillscope.plans.predictions import HALF_YEAR_AGO, QUARTER_AGO, YEAR_AGO
from tillscope.sources.schemas import ORDER_ITEMS, ORDERS
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse

PURCHASES_SQL = """(
    SELECT *, coalesce(order_amount, 0) AS amount, date_trunc('month', order_date)::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)"""

# Reference SQL for each job's output, excluding the prediction in the last column.
FACTS_SQL = {
    "repeat_purchase_model": f"""
        SELECT customer_id, cohort, sum(amount) FILTER (month = cohort),
            bool_or(datediff('month', cohort, month) BETWEEN 1 AND 6)
        FROM {PURCHASES_SQL} WHERE cohort BETWEEN '2025-01-01' AND '2025-06-01' GROUP BY ALL""",
    "churn_risk_model": f"""
        SELECT customer_id, -max(ahead) FILTER (ahead <= 0), count(*) FILTER (ahead <= 0),
            NOT bool_or(ahead BETWEEN 1 AND 60)
        FROM (SELECT *, order_date - DATE '2025-06-30' AS ahead FROM {PURCHASES_SQL})
        GROUP BY ALL HAVING min(ahead) <= 0""",
    "future_value_forecast": f"""
        SELECT customer_id, sum(if(month BETWEEN '2025-01-01' AND '2025-06-01', amount, 0)),
            sum(if(month BETWEEN '2025-07-01' AND '2025-12-01', amount, 0))
        FROM {PURCHASES_SQL} WHERE cohort <= '2025-06-01' GROUP BY ALL""",
    "city_revenue_forecast": f"""
        SELECT city, target, sum(if(month = target, amount, 0))
        FROM (SELECT *, make_date(2025, unnest([10, 11, 12]), 1) AS target FROM {PURCHASES_SQL})
        JOIN shop_customers USING (customer_id)
        GROUP BY city, target HAVING min(month) <= '2025-09-01'""",
}


@pytest.fixture(scope="module")
def predicted(spark, medium_shop):
    return {name: JOBS[name](spark, medium_shop).toArrow() for name in FACTS_SQL}


@pytest.mark.parametrize("name", FACTS_SQL)
def test_actuals_match_reference_sql_and_predictions_are_bounded(
    spark, awkward_shop, name
):
    rows = collect_rows(JOBS[name](spark, awkward_shop))
    expected = collect_rows(run_sql(awkward_shop, FACTS_SQL[name]))
    assert rows and in_order(row[:-1] for row in rows) == in_order(expected)
    upper_bound = 1 if name.endswith("model") else 1e12
    assert all(0 <= row[-1] <= upper_bound for row in rows)


def test_repeat_purchase_model_auc_and_calibration(predicted):
    scores = predicted["repeat_purchase_model"].to_pandas()
    auc = roc_auc(scores.return_probability, scores.returned)
    assert auc > max(0.5, roc_auc(scores.first_month_spend, scores.returned) - 0.03)
    assert abs(scores.return_probability.mean() - scores.returned.mean()) < 0.07


def test_churn_model_beats_recency_baseline_and_is_calibrated(predicted):
    scores = predicted["churn_risk_model"].to_pandas()
    baseline_auc = roc_auc(scores.recency_days, scores.churned)
    assert roc_auc(scores.churn_probability, scores.churned) > baseline_auc
    assert abs(scores.churn_probability.mean() - scores.churned.mean()) < 0.07


def test_future_value_forecast_approximates_total_and_ranks_top_customers(predicted):
    scores = (
        predicted["future_value_forecast"]
        .to_pandas()
        .astype(float)
        .sort_values("customer_id")
    )

    def sum_top_quintile_revenue(column):
        return scores.nlargest(len(scores) // 5, column).actual_revenue.sum()

    assert scores.predicted_revenue.sum() == pytest.approx(
        scores.actual_revenue.sum(), rel=0.2
    )
    assert sum_top_quintile_revenue(
        "predicted_revenue"
    ) > 0.95 * sum_top_quintile_revenue("recent_revenue")


def test_city_forecasts_beat_last_month_baseline(predicted, medium_shop):
    last_month_sql = f"""SELECT city, sum(amount) FROM {PURCHASES_SQL} NATURAL JOIN shop_customers
        WHERE month = '2025-09-01' GROUP BY ALL"""
    baseline = dict(collect_rows(run_sql(medium_shop, last_month_sql)))
    rows = collect_rows(predicted["city_revenue_forecast"])
    total_abs_error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in rows
    )
    assert total_abs_error < sum(
        abs(actual - baseline.get(city, 0)) for city, _, actual, _ in rows
    )


def test_forecast_extrapolates_linear_trend_with_seasonality():
    def simulate_sales(month):
        return (500 + 10 * month) * (2 if month % 12 == 2 else 1)

    history = {month: simulate_sales(month) for month in range(-30, 1)}
    forecast = [forecasts.forecast_total(history, month) for month in (1, 2, 3)]
    assert forecast == pytest.approx([simulate_sales(month) for month in (1, 2, 3)])
    assert forecasts.forecast_total({-1: 10.0, 0: 20.0}, 2) == 15


@pytest.mark.parametrize(
    "name, cutoff, key_width",
    [
        ("repeat_purchase_model", date(2025, 3, 31), 1),
        ("churn_risk_model", HALF_YEAR_AGO, 1),
        ("future_value_forecast", HALF_YEAR_AGO, 1),
        ("city_revenue_forecast", QUARTER_AGO, 2),
    ],
)
def test_orders_after_cutoff_do_not_affect_predictions(
    spark, predicted, medium_shop, tmp_path, name, cutoff, key_width
):
    tables = read_shop(medium_shop)
    tables["shop_orders"] = [
        row for row in tables["shop_orders"] if row[2] and row[2] <= cutoff
    ]
    expected = {row[:key_width]: row[-1] for row in collect_rows(predicted[name])}
    actual = collect_rows(JOBS[name](spark, write_shop(tmp_path, **tables)))
    assert len(actual) > 300
    assert [row[-1] for row in actual] == pytest.approx(
        [expected[row[:key_width]] for row in actual]
    )


def test_repeat_purchase_model_encodes_all_cities_without_leakage(spark, medium_shop):
    shop = Shop(spark, medium_shop)

    def fit_coefficients(orders_df):
        scored = propensity.repeat_purchase_model(
            shop.customers(), orders_df, YEAR_AGO, HALF_YEAR_AGO
        )
        encoder, assembler, regression = scored.model.stages
        names = [*assembler.getInputCols()[:-1], *encoder.vocabulary, "intercept"]
        return dict(
            zip(names, [*regression.coefficients, regression.intercept], strict=True)
        )

    full_coefs = fit_coefficients(shop.orders())
    truncated_coefs = fit_coefficients(
        shop.orders().where(col("order_date") <= lit(YEAR_AGO))
    )
    assert truncated_coefs == pytest.approx(full_coefs, abs=1e-9)
    cities_sql = f"""SELECT DISTINCT city FROM {PURCHASES_SQL} LEFT JOIN shop_customers USING (customer_id)
        WHERE cohort <= '2024-06-01'"""
    assert sum(name.startswith("city") for name in full_coefs) == len(
        run_sql(medium_shop, cities_sql)
    )


def test_fit_logistic_separates_classes_on_small_scale_feature(spark):
    train_df = spark.range(400).selectExpr("id % 2 / 100 AS x", "id % 2 = 1 AS y")
    model = propensity.fit_logistic(train_df, "y", ["x"], precision=1e-6)
    assert model.transform(train_df).where("y = (prediction = 1)").count() == 400


def test_saved_model_reproduces_scores(spark, small_shop, tmp_path):
    scores_df = predictions.churn_risk_model(spark, small_shop, str(tmp_path))
    (model_dir,) = Warehouse(spark, str(tmp_path)).folders("churn_risk_model")
    features_df = propensity.churn_features(
        Shop(spark, small_shop).orders(), [HALF_YEAR_AGO]
    )
    rescored_df = PipelineModel.load(model_dir).transform(features_df)
    actual_df = rescored_df.select("customer_id", propensity.predicted_probability())
    expected = dict(collect_rows(scores_df.select("customer_id", "churn_probability")))
    assert dict(collect_rows(actual_df)) == pytest.approx(expected)


def test_single_class_training_data_yields_valid_probabilities(spark):
    orders_df = make_df(
        spark, ORDERS.schema, [(n, n, "2024-01-01", "5.00") for n in range(20)]
    )
    scores_df = propensity.churn_risk_model(orders_df, HALF_YEAR_AGO).scores
    assert all(0.5 < row.churn_probability < 1 for row in scores_df.collect())


def test_churn_model_is_stable_with_many_identical_customers(spark, small_shop):
    orders_df = Shop(spark, small_shop).orders()
    replica_id = explode(sequence(lit(0), lit(199)))
    orders_df = orders_df.withColumn("twin", replica_id).withColumn(
        "customer_id", col("customer_id") * 200 + col("twin")
    )
    scores = (
        propensity.churn_risk_model(orders_df, HALF_YEAR_AGO)
        .scores.toArrow()
        .to_pandas()
    )
    baseline_auc = roc_auc(scores.recency_days, scores.churned)
    assert roc_auc(scores.churn_probability, scores.churned) > baseline_auc - 0.01
    assert abs(scores.churn_probability.mean() - scores.churned.mean()) < 0.07


def categories_by_customer(data_dir, date_operator):
    query = f"""SELECT customer_id, list(DISTINCT product_category)
        FROM {PURCHASES_SQL} JOIN shop_order_items USING (order_id)
        WHERE product_category IS NOT NULL AND order_date {date_operator} '2025-06-30' GROUP BY ALL"""
    return {
        customer: set(categories)
        for customer, categories in collect_rows(run_sql(data_dir, query))
    }


def validate_recommendations(result_df, histories):
    """Check that each customer gets as many new categories as exist (max 3), and return them."""
    all_categories = set().union(*histories.values())
    recommendations = {customer: [] for customer in histories}
    for customer, rank, category, num_purchased in in_order(collect_rows(result_df)):
        recommendations[customer].append(category)
        assert (rank, num_purchased) == (
            len(recommendations[customer]),
            len(histories[customer]),
        )
    for customer, categories in recommendations.items():
        candidates = all_categories - histories[customer]
        assert (
            len(categories)
            == len(candidates.intersection(categories))
            == min(3, len(candidates))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    histories, holdout = (categories_by_customer(medium_shop, op) for op in ("<=", ">"))
    result_df = predictions.category_recommendations(spark, medium_shop)
    buyer_counts = Counter(name for names in histories.values() for name in names)
    ranking = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    baseline = {
        c: [n for n in ranking if n not in purchased][:3]
        for c, purchased in histories.items()
    }

    def count_hits(recommendations):
        return np.sum(
            [
                len(holdout.get(c, set()) & set(names))
                for c, names in recommendations.items()
            ]
        )

    assert count_hits(
        validate_recommendations(result_df, histories)
    ) > 1.5 * count_hits(baseline)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, as_if_large, awkward_shop
):
    result_df = predictions.category_recommendations(spark, awkward_shop)
    validate_recommendations(result_df, categories_by_customer(awkward_shop, "<="))


def test_recommends_cooccurring_category_for_long_tail_purchase(spark):
    purchases = [(n, f"Common {n % 1500:04}") for n in range(4502)]
    purchases += [(9001, "Lutes"), (9001, "Strings"), (9002, "Lutes")]
    orders_df = make_df(
        spark, ORDERS.schema, [(n, n, "2025-01-01") for n in dict(purchases)]
    )
    items_df = make_df(
        spark, ORDER_ITEMS.schema, [(i, *item) for i, item in enumerate(purchases)]
    )
    result_df = affinity.category_recommendations(orders_df, items_df, HALF_YEAR_AGO)
    recommended = [
        row[2] for row in in_order(collect_rows(result_df.where("customer_id = 9002")))
    ]
    assert recommended == ["Strings", "Common 0000", "Common 0001"]


def test_purchases_after_cutoff_do_not_affect_recommendations(spark):
    orders = [(1, 1, "2025-06-30"), (2, 2, "2025-06-30"), (3, 1, "2025-07-01")]
    items = [
        (1, 1, "Tea"),
        (2, 2, "Tea"),
        (3, 2, "Rugs"),
        (4, 3, "Rugs"),
        (5, 3, "Maps"),
    ]
    result_df = affinity.category_recommendations(
        make_df(spark, ORDERS.schema, orders),
        make_df(spark, ORDER_ITEMS.schema, items),
        HALF_YEAR_AGO,
    )
    assert collect_rows(result_df) == [(1, 1, "Rugs", 1)]
