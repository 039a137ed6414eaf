"""Tests that jobs on high-cardinality keys scale tasks with row count without changing results."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    NOON,
    make_df,
    in_order,
    collect_rows,
    get_input_rows_per_stage,
    settings,
    write_shop,
)
from tillscope.operators import integrity, portions

PORTION, ORDERS = 2000, 12_000


@pytest.fixture
def small_portions(spark, monkeypatch):
    """Configure too few shuffle partitions and a broadcast threshold below every table's size."""
    monkeypatch.setattr(portions, "ROWS_PER_TASK", PORTION)
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "16k",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def wide_shop(tmp_path_factory):
    # Synthetic skewed data: one customer has half the orders, and one order has half the items.
    ids = range(ORDERS)
    incoming_ids = range(ORDERS - 100, ORDERS + 2400)
    return write_shop(
        tmp_path_factory.mktemp("wide"),
        shop_customers=[(n, "Ann", "2025-01-01", "Rye") for n in ids],
        shop_orders=[
            (n, n % 2 * n, f"2026-01-0{n % 9 + 1}", "5.00", "card") for n in ids
        ],
        shop_order_items=[
            (n, n % 2 * n if n % 97 else None, "Tea", n % 3 or None, "5.00")
            for n in range(ORDERS + 50)
        ],
        incoming_customers=[
            (n, 1, NOON, n % (ORDERS + 2300), "Bo", None, "Ely") for n in incoming_ids
        ],
        incoming_orders=[
            (n, 1, NOON, n, n % 2 * n, "2026-01-02", "1", "card") for n in incoming_ids
        ],
        incoming_order_items=[
            (n, 1, NOON, n if n % 3 else None, n + 20, "Tea") for n in incoming_ids
        ],
        order_changes=[
            (
                n,
                NOON,
                "update" if n % 5 else "delete",
                n % 2 * n,
                n,
                "2026-01-07",
                "2.00",
            )
            for n in incoming_ids
        ],
    )


def max_task_shuffle_records(spark, after_stage):
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        status_store.taskList(stage, 0, 1000)
        for stage in get_input_rows_per_stage(spark)
        if stage > after_stage
    )
    metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )


@pytest.mark.parametrize("count", [30, 6000], ids=["broadcast", "dealt out"])
def test_key_filters_match_semi_and_anti_joins(spark, small_portions, count):
    left_df = make_df(
        spark, "key long, id long", [(n % 4000 or None, n) for n in range(5000)]
    )
    right_df = make_df(
        spark, "key long", [((n, None, 1)[n % 3],) for n in range(count)]
    )
    for join_fn, join_type in [
        (portions.named_by, "left_semi"),
        (portions.not_named_by, "left_anti"),
    ]:
        expected_df = left_df.join(right_df, "key", join_type)
        assert in_order(collect_rows(join_fn(left_df, right_df, "key"))) == in_order(
            collect_rows(expected_df)
        )


def test_primary_key_check_bounds_task_size_with_skewed_keys(spark, small_portions):
    existing_df = spark.range(ORDERS)
    incoming_df = existing_df.select(
        when(col("id") % 3 == 0, 7).cast("long").alias("id")
    )
    last_stage = max(get_input_rows_per_stage(spark), default=-1)
    violations = in_order(
        collect_rows(integrity.primary_key_violations(existing_df, incoming_df, "id"))
    )
    assert violations == [(7, 4001, 4000), (None, 8000, 8000)]
    assert max_task_shuffle_records(spark, last_stage) < 1.5 * PORTION
