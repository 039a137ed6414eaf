"""Jobs that generate synthetic tables for demos and load tests without personal data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillscope.functions.draws import SEED
from tillscope.operators import generators
from tillscope.operators.relational import union_all
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse


def generate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish synthetic customers matching the source row count."""
    df = generators.generate_customers(spark, Shop(spark, data_dir).customers().count())
    return Warehouse(spark, output_dir).publish("stand_in_customers", df)


def generate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Publish synthetic orders matching the source row count, skewed towards power users."""
    shop = Shop(spark, data_dir)
    # With fewer than five customers, none would be a power user.
    customer_count = max(shop.customers().count(), 5)
    df = generators.generate_orders(
        spark, shop.orders().count(), customer_count, seed=seed
    )
    return Warehouse(spark, output_dir).publish("stand_in_orders", df)


def generate_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_order: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Publish synthetic line items for each source order."""
    df = generators.generate_order_items(
        Shop(spark, data_dir).orders(), lines_per_order, seed
    )
    return Warehouse(spark, output_dir).publish("stand_in_order_items", df)


def create_demo_shop(
    spark: SparkSession,
    new_dir: str,
    customers: int = 100,
    orders: int = 700,
    seed: int = SEED,
) -> DataFrame:
    """Write a synthetic shop dataset of the given size for the analyses. Never overwrites data."""
    shop = Shop(spark, new_dir)
    orders_df = generators.generate_orders(spark, orders, customers, seed=seed)
    tables = {
        CUSTOMERS: generators.generate_customers(spark, customers),
        ORDERS: orders_df,
        ORDER_ITEMS: generators.generate_order_items(orders_df, seed=seed),
    }
    for table, df in tables.items():
        df.select(*table.columns).write.parquet(shop.stored(table).path)
    return union_all(
        source.read().agg(lit(source.path).alias("path"), count("*").alias("row_count"))
        for source in map(shop.stored, tables)
    )
