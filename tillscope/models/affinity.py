"""Category affinity: market basket analysis and item-based recommendations."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
)

from tillscope.operators.ordering import with_running_totals
from tillscope.operators.products import build_baskets, join_items_to_orders
from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.rollups import filter_dated_purchases
from tillscope.operators.skew import LookupTable
from tillscope.session import shuffle_partitions
from tillscope.sources.scratch import materialize


def _find_frequent_itemsets(distinct_baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted `items` and `freq` of each itemset in at least `min_count` baskets.

    The search is level-wise, and only frequent itemsets are extended. Each intermediate row is an
    itemset within a basket, with `rest` holding the basket's items after its last member. Map-side
    partial aggregation keeps common categories from skewing the shuffle.
    """
    itemsets_by_size = []
    prefixes = distinct_baskets.withColumn("items", array().cast("array<string>"))
    while True:
        candidates = prefixes.select("*", posexplode("rest")).select(
            array_append("items", col("col")).alias("items"),
            F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
            "count",
        )
        counts = candidates.groupBy("items").agg(F.sum("count").alias("freq"))
        frequent = LookupTable(counts.filter(col("freq") >= min_count))
        itemsets_by_size.append(frequent.table)
        if frequent.table.isEmpty():
            return union_all(itemsets_by_size)
        prefixes = materialize(
            frequent.join(candidates, ["items"], "rest", "left_semi")
        )


def frequent_category_sets(
    items: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 5
) -> DataFrame:
    """Return every frequent itemset of two or more categories, with its lift.

    Lift is the ratio of observed support to the support expected if the categories were independent.
    """
    distinct_baskets = materialize(
        build_baskets(items).groupBy(sort_array("categories").alias("rest")).count()
    )
    basket_total = distinct_baskets.agg(F.sum("count")).first()[0] or 1
    itemsets = _find_frequent_itemsets(
        distinct_baskets, max(math.ceil(min_support * basket_total), min_baskets)
    )

    category_support = itemsets.filter(size("items") == 1).select(
        get("items", 0).alias("category"), (col("freq") / basket_total).alias("share")
    )
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("category", explode("items"))
        .join(category_support, "category")
        .groupBy("items", "freq")
        .agg(product("share").alias("expected_share"))
        .select(
            array_join("items", "|").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("basket_count"),
            (col("freq") / basket_total / col("expected_share")).alias("lift"),
        )
    )


def _rank_categories(profiles: DataFrame) -> DataFrame:
    """Return each `category` with its number of `buyers` and 1-based popularity rank (`place`)."""
    exploded = profiles.select(explode("known").alias("category"), "buyers")
    counts = exploded.groupBy("category").agg(
        F.sum("buyers").alias("buyers"), lit(1).alias("n")
    )
    ranked = with_running_totals(counts, [], [desc("buyers"), "category"], ["n"])
    return ranked.select("category", "buyers", col("running_n").alias("place"))


def _cosine_similarities(
    profile_categories: DataFrame, category_ranks: LookupTable
) -> DataFrame:
    """Return the cosine similarity `score` of each (`category`, `other`) pair with a common buyer."""
    cooccurrences = (
        profile_categories.select("category", explode("known").alias("other"), "buyers")
        .groupBy("category", "other")
        .agg(F.sum("buyers").alias("shared"))
    )
    pairs = category_ranks.join(materialize(cooccurrences), ["category"], "other").drop(
        "place"
    )
    pairs = category_ranks.join(
        pairs, ["other"], "category", columns=["other", "theirs", "place"]
    )
    cosine = col("shared") / sqrt("buyers") / sqrt("theirs")
    # Fixed-point sums are order-independent, so recommendations do not depend on the partitioning.
    return pairs.select(
        "category", "other", "place", floor(cosine * 2**30).alias("score")
    )


def category_recommendations(
    orders: DataFrame, items: DataFrame, cutoff: date, top_k: int = 3
) -> DataFrame:
    """Recommend to each buyer the `top_k` categories they had not purchased by the cutoff.

    Candidates are ranked by their summed cosine similarity to the purchased categories, with ties
    broken by popularity. Buyers of the same categories share a profile (`taste`), scored only once.
    """
    purchases = filter_dated_purchases(orders, cutoff).select("order_id", "customer_id")
    histories = materialize(
        join_items_to_orders(filter_not_null(items, "product_category"), purchases)
        .groupBy("customer_id")
        .agg(sort_array(collect_set("product_category")).alias("known"))
    )
    aggregates = F.min("customer_id").alias("taste"), count("*").alias("buyers")
    profiles = materialize(histories.groupBy("known").agg(*aggregates))
    category_ranks = LookupTable(_rank_categories(profiles))

    # Repartition explicitly so that AQE does not coalesce these small but compute-heavy partitions.
    repartitioned = profiles.repartition(
        shuffle_partitions(orders.sparkSession), "taste"
    )
    profile_categories = repartitioned.withColumn("category", explode("known"))
    similar = LookupTable(
        _cosine_similarities(profile_categories, category_ranks)
    ).join(profile_categories, ["category"], "taste")
    # Popularity fallback: history size + `top_k` ranks suffice once purchased ones are excluded.
    fallback = repartitioned.withColumn(
        "place", explode(sequence(lit(1), size("known") + top_k))
    )
    is_purchased = col("category") == col("other")
    rank_window = Window.partitionBy("taste").orderBy(desc("score"), "place")
    top_candidates = (
        union_all([similar, fallback])
        .groupBy("taste", "place")
        .agg(F.sum("score").alias("score"), count_if(is_purchased).alias("tried"))
        .filter(col("tried") == 0)
        .select(
            "taste", "place", row_number().over(rank_window).alias("suggestion_rank")
        )
        .filter(col("suggestion_rank") <= top_k)
    )
    enriched = category_ranks.join(
        materialize(top_candidates), ["place"], "taste"
    ).join(profiles, "taste")
    recommendations = LookupTable(
        enriched.select("known", "suggestion_rank", "category")
    )
    return recommendations.join(histories, ["known"], "customer_id").select(
        "customer_id",
        "suggestion_rank",
        col("category").alias("product_category"),
        size("known").alias("known_categories"),
    )
