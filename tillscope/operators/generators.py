"""Generate synthetic shop tables of any size, for demos and load tests without personal data.

Every value is derived from the seed and the row id, so the output is deterministic for a given seed.
"""

import random
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    explode,
    get,
    lit,
    sequence,
    when,
)

from tillscope.functions.draws import (
    SEED,
    uniform_amount,
    uniform_integer,
    uniform,
    weighted_choice,
)
from tillscope.operators.ordering import with_running_totals

START_DATE = date(2023, 1, 1)

# Synthetic data parameters: cities, sampling weights (in percent), and amount and price ranges.
CITIES = ("Delhi", "Mumbai", "Bangalore", "Pune", "Hyderabad")
PAYMENT_METHODS = {"UPI": 45, "Card": 44, "Wallet": 10.45, "COD": 0.55}
CATEGORIES = {
    "Electronics": 40,
    "Fashion": 42,
    "Home": 15.3,
    "Beauty": 2.565,
    "Sports": 0.135,
}
QUANTITIES = {1: 25, 2: 50, 3: 25}
LINES_PER_ORDER = {1: 25, 2: 50, 3: 25}
ORDER_AMOUNTS = (700, 5700)
PRICES = (300, 3300)

_ROWS_PER_TASK = 5_000_000
_MAX_ID = 2**63 - 1


def _generate_ids(spark: SparkSession, count: int, name: str) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(name)


def generate_customers(spark: SparkSession, count: int) -> DataFrame:
    """Generate customers 1 to `count`. Signup dates are two days apart and repeat every 100 ids."""
    customer_id = col("customer_id")
    return _generate_ids(spark, count, "customer_id").withColumns(
        {
            "customer_name": concat(lit("Customer_"), customer_id.cast("string")),
            "signup_date": date_add(
                lit(START_DATE), ((customer_id - 1) % 100 + 1).cast("int") * 2
            ),
            "city": get(lit(list(CITIES)), (customer_id % len(CITIES)).cast("int")),
        }
    )


def generate_orders(
    spark: SparkSession,
    count: int,
    customer_count: int,
    power_fraction: Fraction = Fraction(1, 5),
    power_share: float = 0.6,
    days: int = 180,
    seed: int = SEED,
) -> DataFrame:
    """Generate orders 1 to `count`, skewed towards power users.

    The first `power_fraction` of customers place about `power_share` of the orders.
    """
    power_user_count = int(customer_count * power_fraction)
    if not 0 < power_user_count < customer_count:
        raise ValueError("there must be both power users and other customers")

    def sample_uniform(name: str) -> Column:
        return uniform(seed, name, "order_id")

    power_user_id = uniform_integer(sample_uniform("customer"), 1, power_user_count)
    other_user_id = uniform_integer(
        sample_uniform("customer"), power_user_count + 1, customer_count
    )
    day_offset = uniform_integer(sample_uniform("day"), 0, days).cast("int")
    return _generate_ids(spark, count, "order_id").withColumns(
        {
            "customer_id": when(
                sample_uniform("power") < power_share, power_user_id
            ).otherwise(other_user_id),
            "order_date": date_add(lit(START_DATE), day_offset),
            "order_amount": uniform_amount(sample_uniform("amount"), *ORDER_AMOUNTS),
            "payment_method": weighted_choice(
                sample_uniform("method"), PAYMENT_METHODS
            ),
        }
    )


def _with_slots(order_ids: DataFrame, lines_per_order: int) -> DataFrame:
    """Assign each order a unique zero-based `slot`, small enough to derive 64-bit line item ids.

    Using the offset from the minimum id avoids a shuffle. Ranking is only needed when ids span
    nearly the whole 64-bit range, as hashes do.
    """
    min_id, max_id = order_ids.agg(F.min("order_id"), F.max("order_id")).first()
    if min_id is None or (max_id - min_id + 1) * lines_per_order <= _MAX_ID:
        return order_ids.withColumn("slot", col("order_id") - lit(min_id or 0))
    ranked_df = with_running_totals(
        order_ids.withColumn("orders", lit(1)), [], ["order_id"], ["orders"]
    )
    return ranked_df.select("order_id", (col("running_orders") - 1).alias("slot"))


def generate_order_items(
    orders: DataFrame, lines_per_order: int | None = 2, seed: int = SEED
) -> DataFrame:
    """Generate a fixed number of line items per order, sampled independently of the order amount.

    If `lines_per_order` is None, a single value for all orders is sampled using the seed.
    """
    if lines_per_order is None:
        (lines_per_order,) = random.Random(seed).choices(*zip(*LINES_PER_ORDER.items()))
    if lines_per_order not in LINES_PER_ORDER:
        raise ValueError("lines_per_order must be 1, 2 or 3")

    def sample_uniform(name: str) -> Column:
        return uniform(seed, name, "order_id", "line_number")

    line_items = _with_slots(orders.select("order_id"), lines_per_order).withColumn(
        "line_number", explode(sequence(lit(1), lit(lines_per_order)))
    )
    return line_items.select(
        (col("slot") * lines_per_order + col("line_number")).alias("order_item_id"),
        "order_id",
        "line_number",
        weighted_choice(sample_uniform("category"), CATEGORIES).alias(
            "product_category"
        ),
        weighted_choice(sample_uniform("quantity"), QUANTITIES).alias("quantity"),
        uniform_amount(sample_uniform("price"), *PRICES).alias("price"),
    )
