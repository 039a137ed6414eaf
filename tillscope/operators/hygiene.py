"""Data quality checks for rows that satisfy all constraints but distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, first, lit, trim

from tillscope.functions.money import MONEY_TYPE
from tillscope.operators.relational import filter_not_null


def double_submitted_orders(orders: DataFrame) -> DataFrame:
    """Find groups of orders that differ only by id, and the excess revenue from the duplicates.

    Reports do not deduplicate orders, so a double submission makes a one-time buyer look retained.
    Orders with a null customer, date or amount are excluded, as they cannot be matched reliably.
    """
    required_cols = ["customer_id", "order_date", "order_amount"]
    excess_revenue = (col("submissions") - 1) * col("order_amount")
    return (
        filter_not_null(orders, *required_cols)
        .groupBy(*required_cols, "payment_method")
        .agg(F.min("order_id").alias("first_order_id"), count("*").alias("submissions"))
        .filter(col("submissions") > 1)
        .withColumn("excess_revenue", excess_revenue.cast(MONEY_TYPE))
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from a more frequent one only in case, Unicode form or space padding.

    Reports treat these variants as distinct values; this lists the corrections needed to merge them.
    """
    normalized = collate(trim("spelling"), "UNICODE_CI")
    variant_window = Window.partitionBy(normalized).orderBy(
        desc("row_count"), "spelling"
    )
    return (
        filter_not_null(df, column)
        .groupBy(lit(column).alias("column_name"), col(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .withColumn("usual_spelling", first("spelling").over(variant_window))
        .filter(col("spelling") != col("usual_spelling"))
    )
