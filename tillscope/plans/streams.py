"""Streaming jobs. Each processes the files that have arrived since its last run, then stops.

To run a job continuously, call `start` on its view with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.change_log import HourlySales, MonthlyRevenue, OrderMirror
from tillscope.streaming.ingest import ValidatedIngest
from tillscope.streaming.matching import OrderItemMatch, union_order_and_item_streams
from tillscope.streaming.order_feed import (
    CityRevenue,
    CohortRetention,
    CustomerProfiles,
    LapseAlerts,
)


def stream_checked_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest raw orders and quarantine invalid records."""
    shop = Shop(spark, data_dir)
    view = ValidatedIngest(
        shop.orders(), shop.customers(), shop.incoming(CUSTOMERS).read()
    )
    return view.catch_up(shop.incoming(ORDERS).stream(), Warehouse(spark, output_dir))


def stream_order_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order in the CDC log."""
    changes_df = Shop(spark, data_dir).change_log().stream()
    return OrderMirror().catch_up(changes_df, Warehouse(spark, output_dir))


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue as orders are inserted, updated and cancelled."""
    shop = Shop(spark, data_dir)
    view = MonthlyRevenue(shop.orders())
    return view.catch_up(shop.change_log().stream(), Warehouse(spark, output_dir))


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new orders by payment method over one-hour sliding windows."""
    changes_df = Shop(spark, data_dir).change_log().stream()
    return HourlySales().catch_up(changes_df, Warehouse(spark, output_dir))


def stream_city_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each city's monthly revenue and revenue share as orders arrive."""
    shop = Shop(spark, data_dir)
    view = CityRevenue(shop.customers())
    return view.catch_up(shop.order_feed(), Warehouse(spark, output_dir))


def stream_customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's lifetime value, latest order and first-month spend."""
    orders_df = Shop(spark, data_dir).order_feed()
    return CustomerProfiles().catch_up(orders_df, Warehouse(spark, output_dir))


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain cohort retention, reassigning customers whose earliest order arrives late."""
    orders_df = Shop(spark, data_dir).order_feed()
    return CohortRetention().catch_up(orders_df, Warehouse(spark, output_dir))


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a customer is inactive for more than 60 days after a purchase."""
    orders_df = Shop(spark, data_dir).order_feed()
    return LapseAlerts().catch_up(orders_df, Warehouse(spark, output_dir))


def stream_order_item_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming line items to orders and flag items whose order does not arrive in time."""
    shop = Shop(spark, data_dir)
    events_df = union_order_and_item_streams(
        shop.incoming(ORDERS).stream(), shop.incoming(ORDER_ITEMS).stream()
    )
    return OrderItemMatch().catch_up(events_df, Warehouse(spark, output_dir))
