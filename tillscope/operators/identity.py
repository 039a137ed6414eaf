"""Entity resolution: link accounts that belong to the same person by fuzzy name matching.

Pairwise comparison is avoided by expanding each name into stems: the full name and each of its
single-character deletions. Two names are within edit distance 1 if and only if they share a stem
at the same deletion position (`cut`), or one is a stem of the other. Signup date proximity is then
checked by sorting within each group of matching names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from tillscope.functions.labels import normalize_text
from tillscope.functions.money import or_zero
from tillscope.operators.components import connected_components
from tillscope.operators.relational import filter_not_null
from tillscope.operators.rollups import roll_up
from tillscope.operators.skew import LookupTable
from tillscope.session import shuffle_partitions
from tillscope.sources.scratch import materialize

_SIGNUP_KEYS = ["city", "name", "signup_date"]


def _build_name_stems(signups: DataFrame) -> DataFrame:
    """Explode each signup into one row per name stem, with its deletion position.

    The full name (`is_whole`) matches every position. City and stem are hashed to a 128-bit key.
    """
    delete_pos = col("cut")
    end_pos = length("name") + 1
    return (
        signups.withColumn("cut", explode(sequence(lit(1), end_pos)))
        .withColumn("stem", overlay("name", lit(""), delete_pos, 1))
        .select(
            xxhash64(lit(1), "city", "stem").alias("stem_high"),
            xxhash64(lit(2), "stem", "city").alias("stem_low"),
            delete_pos,
            (delete_pos == end_pos).alias("is_whole"),
            "signup_date",
            "first_id",
        )
    )


def _link_to_run_starts(stems: DataFrame, max_days: int) -> DataFrame:
    """Link each signup to the first in its run, partitioning by stem and deletion position.

    A gap of more than `max_days` between consecutive signups starts a new run (gaps and islands).
    """
    signup_date = col("signup_date")
    stem_window = Window.partitionBy("stem_high", "stem_low").orderBy(signup_date)
    min_gap_days = least(
        datediff(signup_date, lag(signup_date).over(stem_window)),
        datediff(lead(signup_date).over(stem_window), signup_date),
    )
    delete_positions = sequence(when(col("is_whole"), 1).otherwise(col("cut")), "cut")
    position_window = Window.partitionBy("stem_high", "stem_low", "cut").orderBy(
        signup_date, "first_id"
    )
    gap_days = datediff(signup_date, lag(signup_date).over(position_window))
    running_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stems.withColumn("nearest", min_gap_days)
        .filter(col("nearest") <= max_days)
        .withColumn("cut", explode(delete_positions))
        .withColumn(
            "opens_run",
            when(gap_days.isNull() | (gap_days > max_days), col("first_id")),
        )
        .select(
            last("opens_run", ignorenulls=True)
            .over(running_window)
            .alias("customer_id"),
            "first_id",
        )
    )


def account_links(
    customers: DataFrame, max_days: int = 30, min_length: int = 6
) -> DataFrame:
    """Build an edge list of account ids in which each connected component is one person.

    Accounts match if they share a city, signed up at most `max_days` apart and have names of at
    least `min_length` characters within edit distance 1. Each account links to the first in its
    run rather than to every match, so the edge count is linear in the number of accounts.
    """
    accounts = customers.select(
        "customer_id",
        normalize_text("city").alias("city"),
        normalize_text("customer_name").alias("name"),
        "signup_date",
    ).filter(
        (col("city") != "")
        & (length("name") >= min_length)
        & col("signup_date").isNotNull()
    )
    # Deduplicate signups so each stem has one row per date, deletion position and deleted character.
    dedup_aggs = F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    signups = materialize(accounts.groupBy(*_SIGNUP_KEYS).agg(*dedup_aggs))
    exact_matches = LookupTable(signups.filter(col("accounts") > 1)).join(
        accounts, _SIGNUP_KEYS, "customer_id"
    )
    repartitioned_df = signups.repartition(
        shuffle_partitions(customers.sparkSession), "first_id"
    )
    fuzzy_matches = _link_to_run_starts(_build_name_stems(repartitioned_df), max_days)
    edges = fuzzy_matches.unionByName(exact_matches.select("customer_id", "first_id"))
    return edges.filter(col("customer_id") != col("first_id")).toDF(
        "customer_id", "other_id"
    )


def linked_customer_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account to a `person_id`, with that person's account and order counts.

    The `person_id` is the smallest id among the linked accounts.
    """
    components = connected_components(account_links(customers)).toDF(
        "customer_id", "component"
    )
    accounts = materialize(
        customers.select("customer_id")
        .join(roll_up(orders, "customer_id"), "customer_id", "left")
        .join(components, "customer_id", "left")
        .select("customer_id", "component", or_zero("order_count").alias("order_count"))
    )
    person_lookup = LookupTable(
        filter_not_null(accounts, "component")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("person_id"),
            count("*").alias("account_count"),
            F.sum("order_count").alias("person_orders"),
        )
    )
    return person_lookup.join(accounts, ["component"], "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("account_count", lit(1)).alias("account_count"),
        coalesce("person_orders", "order_count").alias("person_orders"),
    )
