"""Tests for operators that mitigate data skew by distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from tests.support import make_df, in_order, collect_rows, settings
from tillscope.operators.components import connected_components
from tillscope.operators.identity import account_links, linked_customer_accounts
from tillscope.operators.ordering import RANGE_ID, with_running_totals
from tillscope.operators.sequences import compute_carryover_totals, order_sequence
from tillscope.operators.skew import LookupTable, salted_join
from tillscope.sources.schemas import CUSTOMERS, ORDERS

NUM_ROWS = 30_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(NUM_ROWS).withColumn("key", key)


def max_task_share(df):
    partition_ids = [
        partition_id
        for *_, partition_id in collect_rows(
            df.withColumn("task", spark_partition_id())
        )
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_avoids_skew(
    spark, as_if_large, lopsided, how
):
    lookup_df = spark.range(600).select(
        (col("id") % 500).alias("key"), col("id").alias("value")
    )
    result_df = salted_join(lopsided, lookup_df, ["key"], "id", how)
    expected_df = lopsided.join(lookup_df, "key", how).select(*result_df.columns)
    assert in_order(collect_rows(result_df)) == in_order(collect_rows(expected_df))
    assert max_task_share(result_df) < 0.25


def test_lookup_is_broadcast_only_within_threshold(spark, lopsided, request, capsys):
    def get_query_plan():
        LookupTable(spark.range(5).toDF("key")).join(lopsided, ["key"], "id").explain()
        return capsys.readouterr().out

    assert "BroadcastHashJoin" in get_query_plan()
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_query_plan()


def test_lookup_with_small_files_but_many_rows_is_not_broadcast(
    spark, lopsided, capsys
):
    lookup_df = spark.range(200_000, numPartitions=1).select(
        lit(1).cast("long").alias("key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        LookupTable(lookup_df).join(lopsided, ["key"], "id").explain(extended=True)
    assert "strategy=broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function_and_avoid_skew(as_if_large, lopsided, by):
    df = lopsided.withColumn("value", col("id") % 7 - 3)
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    sum_expr = F.sum("value")
    expected_df = df.select(
        "*", sum_expr.over(window.orderBy(*order_by)), sum_expr.over(window)
    )
    result_df = with_running_totals(df, by, order_by, ["value"])
    assert in_order(collect_rows(result_df)) == in_order(collect_rows(expected_df))
    assert max_task_share(result_df) < 0.25


def test_order_sequence_distributes_single_customer_and_date_across_tasks(
    spark, as_if_large
):
    orders_df = spark.range(NUM_ROWS).selectExpr(
        "id * 99991 AS order_id",
        "1L AS customer_id",
        "DATE '2025-01-01' AS order_date",
        "CAST(1 AS DECIMAL(10, 2)) AS order_amount",
    )
    result_df = order_sequence(orders_df)
    expected = [(n + 1, 0 if n else None, n + 1, 0) for n in range(NUM_ROWS)]
    assert [row[3:] for row in in_order(collect_rows(result_df))] == expected
    assert max_task_share(result_df) < 0.25


def test_carryover_rows_per_range_partition_are_bounded(spark):
    partitioned_df = spark.range(NUM_ROWS).selectExpr(
        "1L AS customer_id",
        "date_add(DATE '2023-01-01', int(id div 30)) AS order_date",
        "CAST(1 AS DECIMAL(10, 2)) AS order_amount",
        f"int(id div 75) AS {RANGE_ID}",
    )
    carryover_df = (
        compute_carryover_totals(partitioned_df, 60)
        .groupBy(RANGE_ID)
        .agg(count("*"), F.sum("orders"))
    )
    range_stats = sorted(collect_rows(carryover_df))
    assert [(n, order_count) for n, _, order_count in range_stats] == [
        (n, 75 * n) for n in range(1, 400)
    ]
    assert max(row_count for _, row_count, _ in range_stats) == 62


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 2000)),
        (5000, 5001),
    ]
    nodes_by_component = {}
    components_df = connected_components(make_df(spark, "x long, y long", edges))
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    components = sorted(map(sorted, nodes_by_component.values()))
    assert components == [list(range(-1999, 0)), list(range(2000)), [5000, 5001]]
    assert sorted(nodes_by_component) == [-1999, 0, 5000]


def test_link_count_stays_linear_for_many_similar_accounts(spark):
    # Synthetic accounts that nearly all match each other.
    accounts_df = spark.range(6000).selectExpr(
        "id AS customer_id",
        "concat('Mara Quill', chr(97 + id % 20)) AS customer_name",
        "date_add(DATE '2025-01-01', int(id % 101)) AS signup_date",
        "'Rye' AS city",
    )
    assert account_links(accounts_df).distinct().count() < 2 * 6000
    linked_df = linked_customer_accounts(
        accounts_df, make_df(spark, ORDERS.schema, [(1, 17), (2, 4000)])
    )
    assert collect_rows(linked_df.drop("customer_id").distinct()) == [(0, 6000, 2)]


def test_account_matching_rules(spark):
    # Synthetic names. Each pair has its own city, so accounts cannot match across pairs.
    cases = {
        ("Abcdef", " aBCDEF ", 30): True,
        ("Abcdef", "Abcdef", 31): False,
        ("Abcdef", "xAbcdef", 0): True,
        ("Abcdef", "Abcdefx", 0): True,
        ("Abcdef", "Abc\U0001f98aef", 0): True,
        ("Abcdef", "Abdcef", 0): False,
        ("Abcdef", "bcdefx", 0): False,
        ("Abcdef", "Abcde", 0): False,
        ("ÉÉcdef", "éécdef", 0): False,
        ("Abcdef\t\t", "Abcdef", 0): False,
    }
    signup_dates = {0: "2025-01-01", 30: "2025-01-31", 31: "2025-02-01"}
    rows = []
    for i, (left_name, right_name, days_apart) in enumerate(cases):
        rows.append((2 * i, left_name, signup_dates[0], f"Town {i}"))
        rows.append((2 * i + 1, right_name, signup_dates[days_apart], f" TOWN {i}"))
    linked_indices = {
        customer_id // 2
        for customer_id, _ in collect_rows(
            account_links(make_df(spark, CUSTOMERS.schema, rows))
        )
    }
    assert {pair: i in linked_indices for i, pair in enumerate(cases)} == cases
