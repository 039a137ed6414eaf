"""Batch reporting jobs. Each atomically replaces its previous output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import DecimalType, IntegralType

from tillscope import __version__
from tillscope.functions.money import or_zero
from tillscope.operators import (
    campaigns,
    cohorts,
    concentration,
    customers,
    first_purchase,
    products,
    retention,
    revenue,
    sketches,
    win_back,
)
from tillscope.operators.relational import union_all
from tillscope.operators.rollups import roll_up
from tillscope.plans import AS_OF
from tillscope.session import shuffle_partitions, run_concurrently
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse


def standard_analyses(
    customers_df: DataFrame,
    monthly_df: DataFrame,
    buyers: DataFrame,
    items_df: DataFrame,
    as_of: date,
) -> dict[str, DataFrame]:
    """Build the 23 standard analyses from the customer-month and customer rollups."""
    return {
        "total_revenue": revenue.total_revenue(buyers),
        "total_orders": revenue.total_orders(buyers),
        "average_order_value": revenue.average_order_value(buyers),
        "monthly_revenue": revenue.monthly_revenue(monthly_df),
        "revenue_growth": revenue.revenue_growth(monthly_df),
        "top_customers": customers.top_customers(buyers, customers_df),
        "repeat_customers": customers.repeat_customers(buyers),
        "revenue_by_customer_type": retention.revenue_by_customer_type(buyers),
        "days_between_orders": customers.days_between_orders(buyers),
        "early_churn": retention.early_churn(buyers),
        "monthly_retention": cohorts.monthly_retention(monthly_df),
        "retention_by_first_spend": first_purchase.retention_by_first_spend(monthly_df),
        "customer_lifetime_value": customers.customer_lifetime_value(buyers),
        "retention_value": retention.retention_value(buyers),
        "category_revenue": products.category_revenue(items_df),
        "city_revenue": revenue.city_revenue(buyers, customers_df),
        "order_count_funnel": retention.order_count_funnel(buyers),
        "cohort_retention": cohorts.cohort_retention(monthly_df),
        "rising_spend_customers": customers.rising_spend_customers(monthly_df),
        "retention_uplift": retention.retention_uplift(buyers),
        "at_risk_customers": win_back.at_risk_customers(buyers, as_of),
        "value_by_first_spend": first_purchase.value_by_first_spend(monthly_df),
        "revenue_concentration": concentration.revenue_concentration(buyers),
    }


def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Return one reconciliation row: the row count and the sum of integer and decimal columns."""
    exact_types = (IntegralType, DecimalType)
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, exact_types)
    ]
    sums = [F.sum(col(column).cast("decimal(38,2)")) for column in numeric_cols]
    control_total = when(coalesce(*sums).isNotNull(), sum(map(or_zero, sums)))
    return df.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        control_total.cast("decimal(38,2)").alias("control_total"),
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the 23 standard analyses in one transaction and return control totals for each.

    Orders are scanned once. The rollup is cached and partitioned by customer, so the analyses avoid
    another shuffle on that key. A rerun with the same input files and `as_of` date reuses completed
    outputs, so none is duplicated on disk, regardless of where the previous run stopped.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    idempotency_key = f"{as_of:%Y%m%d}_{shop.fingerprint()}_{__version__}"
    monthly_df = (
        roll_up(shop.orders(), "customer_id", "month")
        .repartition("customer_id")
        .persist()
    )
    buyers_df = roll_up(monthly_df, "customer_id").persist()
    try:
        buyers_df.count()
        results = standard_analyses(
            shop.customers(), monthly_df, buyers_df, shop.order_items(), as_of
        )
        with warehouse.transaction() as transaction:
            run_concurrently(
                spark,
                lambda name: transaction.replace_once(
                    name, results[name], idempotency_key
                ),
                results,
            )
    finally:
        buyers_df.unpersist()
        monthly_df.unpersist()
    return union_all(
        compute_control_totals(name, warehouse.read(name)) for name in results
    )


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top-level KPIs: revenue, retention, customer value, concentration and uplift."""
    summary_df = retention.executive_summary(Shop(spark, data_dir).orders())
    return Warehouse(spark, output_dir).publish("executive_summary", summary_df)


def revenue_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue, orders and buyers by month, city and payment method, with subtotals."""
    shop = Shop(spark, data_dir)
    cube_df = revenue.revenue_cube(shop.orders(), shop.customers())
    return Warehouse(spark, output_dir).publish("revenue_cube", cube_df)


def customer_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one wide row per customer with order history, payment method and top category."""
    shop = Shop(spark, data_dir)
    mart_df = customers.customer_mart(
        shop.customers(), shop.orders(), shop.order_items()
    )
    return Warehouse(spark, output_dir).publish("customer_mart", mart_df)


def _export_by_city(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    # Partitioning on the raw city column would put nulls and empty strings in the same partition.
    export_df = df.withColumn("city_folder", win_back.city_folder(col("city")))
    export_df = export_df.repartition(
        shuffle_partitions(warehouse.spark), "city_folder"
    )
    return warehouse.export(name, export_df, "city_folder").drop("city_folder")


def win_back_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the 100 highest-value at-risk customers per city, partitioned by city."""
    shop = Shop(spark, data_dir)
    candidates_df = win_back.win_back_list(
        shop.customers(), shop.orders(), shop.order_items(), as_of
    )
    return _export_by_city(Warehouse(spark, output_dir), "win_back_list", candidates_df)


def win_back_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish control group assignments: a 10% holdout of at-risk customers, stratified by city."""
    shop = Shop(spark, data_dir)
    holdout_df = win_back.win_back_holdout(shop.customers(), shop.orders(), as_of)
    return Warehouse(spark, output_dir).publish("win_back_holdout", holdout_df)


def win_back_send_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the win-back customers to contact, excluding the control group."""
    shop = Shop(spark, data_dir)
    candidates_df = win_back.win_back_list(
        shop.customers(), shop.orders(), shop.order_items(), as_of
    )
    holdout_df = win_back.win_back_holdout(shop.customers(), shop.orders(), as_of)
    recipients_df = win_back.win_back_send_list(candidates_df, holdout_df)
    return _export_by_city(
        Warehouse(spark, output_dir), "win_back_send_list", recipients_df
    )


def win_back_readout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's incremental revenue versus control, gross and net of costs."""
    shop = Shop(spark, data_dir)
    readout_df = campaigns.win_back_readout(
        shop.campaign_members(), shop.campaign_contacts(), shop.followup_orders()
    )
    return Warehouse(spark, output_dir).publish("win_back_readout", readout_df)


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly HLL sketches and use them to estimate distinct buyers over longer periods."""
    sketches_df = sketches.monthly_buyer_hll_sketches(Shop(spark, data_dir).orders())
    published_df = Warehouse(spark, output_dir).publish(
        "monthly_buyer_counters", sketches_df
    )
    return sketches.approx_active_buyers(published_df)


def approx_month_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly Theta sketches and use them to estimate buyer overlap between month pairs."""
    sketches_df = sketches.monthly_buyer_theta_sketches(Shop(spark, data_dir).orders())
    published_df = Warehouse(spark, output_dir).publish(
        "monthly_buyer_sets", sketches_df
    )
    return sketches.approx_month_overlap(published_df)
