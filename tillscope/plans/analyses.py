"""Read-only analysis jobs over the shop tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import month_end
from tillscope.operators import (
    cohorts,
    concentration,
    customers,
    first_purchase,
    identity,
    products,
    retention,
    revenue,
    rollups,
    sequences,
    sketches,
    win_back,
)
from tillscope.plans import AS_OF
from tillscope.sources.shop import Shop


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue, and first and last order dates per customer."""
    return rollups.customer_profile(Shop(spark, data_dir).orders())


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer and active month."""
    return rollups.customer_months(Shop(spark, data_dir).orders())


def first_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase month and their spend in that month."""
    return rollups.first_month_spend(Shop(spark, data_dir).orders())


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue across all orders."""
    return revenue.total_revenue(Shop(spark, data_dir).orders())


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders."""
    return revenue.total_orders(Shop(spark, data_dir).orders())


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value."""
    return revenue.average_order_value(Shop(spark, data_dir).orders())


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month."""
    return revenue.monthly_revenue(Shop(spark, data_dir).orders())


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth, skipping months without orders."""
    return revenue.revenue_growth(Shop(spark, data_dir).orders())


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's orders and revenue with the same month of the previous year."""
    return revenue.year_over_year_growth(Shop(spark, data_dir).orders())


def monthly_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue and refunds by month."""
    return revenue.monthly_refunds(Shop(spark, data_dir).orders())


def monthly_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into order volume and order value effects."""
    return revenue.monthly_growth_drivers(Shop(spark, data_dir).orders())


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's revenue and share of the total."""
    shop = Shop(spark, data_dir)
    return revenue.city_revenue(shop.orders(), shop.customers())


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product category."""
    return products.category_revenue(Shop(spark, data_dir).order_items())


def category_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, share and rank."""
    shop = Shop(spark, data_dir)
    return products.category_monthly_mix(shop.orders(), shop.order_items())


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount does not match their line items."""
    shop = Shop(spark, data_dir)
    return products.order_item_reconciliation(shop.orders(), shop.order_items())


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` known customers by total spend."""
    shop = Shop(spark, data_dir)
    return customers.top_customers(shop.orders(), shop.customers(), n)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with more than one order."""
    return customers.repeat_customers(Shop(spark, data_dir).orders())


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, average order value and spend to date."""
    return customers.customer_lifetime_value(Shop(spark, data_dir).orders())


def days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days between orders for each repeat customer."""
    return customers.days_between_orders(Shop(spark, data_dir).orders())


def rising_spend_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose monthly spend increased at least once."""
    return customers.rising_spend_customers(Shop(spark, data_dir).orders())


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope and consistency of each regular customer's monthly spend trend."""
    return customers.spend_trend(Shop(spark, data_dir).orders())


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Shop(spark, data_dir).orders(), as_of)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to the same person (entity resolution)."""
    shop = Shop(spark, data_dir)
    return identity.linked_customer_accounts(shop.customers(), shop.orders())


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top ten customers, including ties."""
    return concentration.revenue_concentration(Shop(spark, data_dir).orders())


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute their cumulative share."""
    return concentration.revenue_pareto(Shop(spark, data_dir).orders())


def monthly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across customers for each month."""
    return concentration.monthly_concentration(Shop(spark, data_dir).orders())


def value_tier_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute year-over-year buyer transitions between annual spend quintiles."""
    return concentration.value_tier_migration(Shop(spark, data_dir).orders(), as_of)


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue between repeat and one-time customers."""
    return retention.revenue_by_customer_type(Shop(spark, data_dir).orders())


def retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean lifetime revenue of retained and one-time customers."""
    return retention.retention_value(Shop(spark, data_dir).orders())


def customer_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean lifetime value and total revenue of retained and one-time customers."""
    return retention.customer_type_summary(Shop(spark, data_dir).orders())


def early_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who never reordered."""
    return retention.early_churn(Shop(spark, data_dir).orders())


def order_count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with one, two, and three or more orders."""
    return retention.order_count_funnel(Shop(spark, data_dir).orders())


def retention_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue uplift from increasing retention by five percentage points."""
    return retention.retention_uplift(Shop(spark, data_dir).orders())


def growth_lever_comparison(
    spark: SparkSession, data_dir: str, lift: Decimal = retention.DEFAULT_LIFT
) -> DataFrame:
    """Compare the gains from a `lift` (default 5%) in order value, retention or acquisition."""
    return retention.growth_lever_comparison(Shop(spark, data_dir).orders(), lift)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by first-order month and activity month."""
    return cohorts.cohort_retention(Shop(spark, data_dir).orders())


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rate and cumulative value per customer by cohort and cohort age."""
    return cohorts.cohort_matrix(Shop(spark, data_dir).orders())


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's buyers who also ordered in the previous month."""
    return cohorts.monthly_retention(Shop(spark, data_dir).orders())


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return cohorts.monthly_customer_flows(Shop(spark, data_dir).orders())


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into new, reactivation, expansion, contraction and churn."""
    return cohorts.monthly_revenue_bridge(Shop(spark, data_dir).orders())


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active buyers for each day over rolling 1, 7, 30 and 60-day windows."""
    return cohorts.rolling_active_buyers(Shop(spark, data_dir).orders())


def retention_by_first_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning customers by first-month spend band."""
    return first_purchase.retention_by_first_spend(Shop(spark, data_dir).orders())


def value_by_first_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lifetime value by first-month spend band."""
    return first_purchase.value_by_first_spend(Shop(spark, data_dir).orders())


def first_spend_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates and subsequent revenue by first-month spend band."""
    return first_purchase.first_spend_scorecard(Shop(spark, data_dir).orders())


def retention_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by the product categories in the first order."""
    shop = Shop(spark, data_dir)
    return first_purchase.retention_by_first_category(shop.orders(), shop.order_items())


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and time to first purchase by signup month."""
    shop = Shop(spark, data_dir)
    return first_purchase.signup_conversion(shop.customers(), shop.orders())


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its sequence number in the customer's order history."""
    return sequences.order_sequence(Shop(spark, data_dir).orders())


def repeat_purchase_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase funnel, showing drop-off over customers' first ten orders."""
    return sequences.repeat_purchase_ladder(Shop(spark, data_dir).orders())


def second_order_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a survival analysis of the time to a customer's second order."""
    return sequences.second_order_survival(Shop(spark, data_dir).orders(), as_of)


def at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    idle_days: int = win_back.IDLE_DAYS,
) -> DataFrame:
    """Find high-value customers who have not ordered for more than `idle_days` (default 60)."""
    return win_back.at_risk_customers(Shop(spark, data_dir).orders(), as_of, idle_days)


def at_risk_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 33
) -> DataFrame:
    """Count customers flagged as at risk at past month ends who reordered within 90 days."""
    last_cutoff = month_end(as_of, -3)
    first_cutoff = month_end(last_cutoff, 1 - months)
    return win_back.at_risk_backtest(
        Shop(spark, data_dir).orders(), first_cutoff, last_cutoff
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order amount quantiles per month."""
    return sketches.approx_order_value_quantiles(Shop(spark, data_dir).orders())


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers who account for roughly 0.1% or more of all orders."""
    return sketches.approx_heavy_buyers(Shop(spark, data_dir).orders())
