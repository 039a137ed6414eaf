"""Read-only data quality checks on stored tables and incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.operators import hygiene, integrity
from tillscope.operators.conform import conform
from tillscope.operators.relational import union_all
from tillscope.session import run_concurrently
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from tillscope.sources.shop import Shop


def _read_conformed(shop: Shop, table: Table, strict: bool) -> DataFrame:
    conformed = conform(shop.incoming(table).read(), table, strict)
    return conformed.select("arrival_id", *table.columns, "bad_columns")


def conform_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast incoming customers to the table schema and list each row's invalid columns."""
    return _read_conformed(Shop(spark, data_dir), CUSTOMERS, strict)


def conform_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast incoming orders to the table schema and list each row's invalid columns."""
    return _read_conformed(Shop(spark, data_dir), ORDERS, strict)


def conform_order_items(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast incoming order items to the table schema and list each row's invalid columns."""
    return _read_conformed(Shop(spark, data_dir), ORDER_ITEMS, strict)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if all incoming rows were loaded."""
    shop = Shop(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        stored = shop.read(table)
        incoming = shop.incoming(table).read()
        violations = integrity.primary_key_violations(stored, incoming, table.key)
        return violations.select(lit(table.name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, find_violations, TABLES))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing customer or order across stored and incoming data."""
    shop = Shop(spark, data_dir)

    def find_orphans(table: Table) -> DataFrame:
        foreign_key = table.parent.key
        parents = [shop.read(table.parent), shop.incoming(table.parent).read()]
        incoming = shop.incoming(table)
        sources = {
            shop.stored(table).name: shop.read(table),
            incoming.name: incoming.read(),
        }
        children = union_all(
            df.select(
                lit(name).alias("source_table"), df[0].alias("row_id"), foreign_key
            )
            for name, df in sources.items()
        )
        violations = integrity.foreign_key_violations(
            children, parents, foreign_key, "row_id"
        )
        return violations.withColumnRenamed(foreign_key, "missing_id")

    return union_all(run_concurrently(spark, find_orphans, (ORDERS, ORDER_ITEMS)))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are likely duplicate submissions."""
    return hygiene.double_submitted_orders(Shop(spark, data_dir).orders())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of cities, payment methods and categories to their canonical form."""
    shop = Shop(spark, data_dir)
    label_columns = {
        CUSTOMERS: "city",
        ORDERS: "payment_method",
        ORDER_ITEMS: "product_category",
    }
    return union_all(
        hygiene.spelling_variants(shop.read(table), column)
        for table, column in label_columns.items()
    )
