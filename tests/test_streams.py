"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    append_file,
    make_df,
    collect_rows,
    get_input_rows_per_stage,
)
from tillscope.plans.catalog import JOBS
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming import live
from tillscope.streaming.change_log import HourlySales, MonthlyRevenue, OrderMirror
from tillscope.streaming.ingest import ValidatedIngest
from tillscope.streaming.matching import OrderItemMatch, union_order_and_item_streams
from tillscope.streaming.order_feed import (
    CityRevenue,
    CohortRetention,
    CustomerProfiles,
    LapseAlerts,
)

SOURCE_TABLES = (
    "shop_orders",
    "order_changes",
    "incoming_orders",
    "incoming_order_items",
)


def orders(feed):
    return feed.stored(ORDERS).stream(files_per_batch=1)


def changes(feed):
    return feed.change_log().stream(files_per_batch=1)


def raw_orders(feed):
    return feed.incoming(ORDERS).stream(files_per_batch=1)


def raw_orders_and_lines(feed):
    return union_order_and_item_streams(
        raw_orders(feed), feed.incoming(ORDER_ITEMS).stream(files_per_batch=1)
    )


def checked_ingest(shop):
    return ValidatedIngest(
        shop.orders(), shop.customers(), shop.incoming(CUSTOMERS).read()
    )


VIEWS = {
    "stream_checked_ingest": (checked_ingest, raw_orders),
    "stream_order_mirror": (lambda shop: OrderMirror(), changes),
    "stream_monthly_revenue": (lambda shop: MonthlyRevenue(shop.orders()), changes),
    "stream_hourly_sales": (lambda shop: HourlySales(), changes),
    "stream_city_revenue": (lambda shop: CityRevenue(shop.customers()), orders),
    "stream_customer_profile": (lambda shop: CustomerProfiles(), orders),
    "stream_cohort_retention": (lambda shop: CohortRetention(), orders),
    "stream_lapse_alerts": (lambda shop: LapseAlerts(), orders),
    "stream_order_item_match": (lambda shop: OrderItemMatch(), raw_orders_and_lines),
}


def make_shop_rows(ids):
    """Build synthetic rows for each table: one customer, order, line item and change per ID."""
    day = date(2025, 1, 1)
    return {
        "shop_customers": [(n,) for n in ids],
        "shop_orders": [(n, n, day + timedelta(n % 300), "1.00") for n in ids],
        "incoming_customers": [(n, n, NOON, n) for n in ids],
        "incoming_orders": [(n, n, NOON, -n, n) for n in ids],
        "incoming_order_items": [(n, n, NOON, n, -n) for n in ids],
        "order_changes": [(n, NOON, "update", n, n, day, "2.00") for n in ids],
    }


@pytest.mark.parametrize(
    "name, feeds",
    [
        ("stream_checked_ingest", ["incoming_orders"]),
        ("stream_monthly_revenue", ["order_changes"]),
        ("stream_order_item_match", ["incoming_orders", "incoming_order_items"]),
        ("stream_cohort_retention", ["shop_orders"]),
        ("stream_lapse_alerts", ["shop_orders"]),
    ],
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, name, feeds):
    n_rows, n_files = 120_000, 12
    for file_index in range(n_files):
        for table, rows in make_shop_rows(range(file_index, n_rows, n_files)).items():
            append_file(tmp_path, table, rows)
    JOBS[name](spark, str(tmp_path), str(tmp_path / "warehouse"))

    sampled_rows = make_shop_rows(range(5, n_rows, n_rows // 10))
    for feed in feeds:
        append_file(
            tmp_path, feed, [(row[0] + n_rows, *row[1:]) for row in sampled_rows[feed]]
        )
    last_stage = max(get_input_rows_per_stage(spark))
    JOBS[name](spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert (
        10
        < sum(
            n
            for stage, n in get_input_rows_per_stage(spark).items()
            if stage > last_stage
        )
        < n_rows / 5
    )


def test_alerts_fire_on_event_time_and_are_retracted_by_late_orders(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def get_alerts_after(*order):
        append_file(tmp_path, "shop_orders", [order])
        alerts = LapseAlerts().catch_up(orders(Shop(spark, tmp_path)), warehouse)
        return collect_rows(alerts.select("customer_id", "lapsed_on"))

    assert get_alerts_after(1, 1, "2025-01-01") == []
    assert get_alerts_after(2, 2, "2025-03-02") == []
    assert get_alerts_after(3, 2, "2025-03-03") == [(1, date(2025, 3, 3))]
    assert get_alerts_after(4, 1, "2025-02-01") == []


def test_running_stream_picks_up_new_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    view = CustomerProfiles()
    append_file(tmp_path, "shop_orders", [(1, 1, "2025-02-01", "2.00")])
    query = view.start(
        orders(Shop(spark, tmp_path)), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert view.read(warehouse).first().first_month_spend == 2
        append_file(tmp_path / "staging", "shop_orders", [(2, 1, "2025-01-31", "3.00")])
        staged = tmp_path / "staging" / "shop_orders.parquet" / "part-0.parquet"
        staged.rename(tmp_path / "shop_orders.parquet" / "part-1.parquet")
        query.processAllAvailable()
        assert view.read(warehouse).first().first_month_spend == 3
    finally:
        query.stop()


@pytest.mark.parametrize(
    "mark, value, complaint",
    [
        ("next_batch", 5, "checkpoint is at batch 1"),
        ("query", "other", "another checkpoint"),
    ],
)
def test_checkpoint_warehouse_mismatch_raises(spark, tmp_path, mark, value, complaint):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    view = CustomerProfiles()
    append_file(tmp_path, "shop_orders", [(1, 1)])
    view.catch_up(orders(Shop(spark, tmp_path)), warehouse)
    assert warehouse.mark(f"{view.name}:{mark}")
    with warehouse.transaction() as transaction:
        transaction.set_mark(f"{view.name}:{mark}", value)
    append_file(tmp_path, "shop_orders", [(2, 1)])
    with pytest.raises(StreamingQueryException, match=complaint):
        view.catch_up(orders(Shop(spark, tmp_path)), warehouse)


def test_stream_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "KEPT_VERSIONS", 1)
    for order_ids in ([1], [2, 3, 4, 5]):
        for order_id in order_ids:
            append_file(tmp_path, "shop_orders", [(order_id, 1, "2025-01-01")])
        view = CityRevenue(make_df(spark, CUSTOMERS.schema, [(1,)]))
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        result = view.catch_up(orders(Shop(spark, tmp_path)), warehouse)
    versions = [
        int(folder.name[1:9])
        for folder in (tmp_path / "warehouse" / view.name).iterdir()
    ]
    assert sorted(versions) == [1, 4, 5] and result.first().order_count == 5


def test_compaction_skips_large_old_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "MAX_FOLDERS", 3)
    table = live.IncrementalTable("numbers", "id bigint")
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as transaction:
        table.add(transaction, spark.range(100_000))
        (oldest_folder,) = transaction.folders("numbers")
        for _ in range(3):
            table.add(transaction, spark.range(1))
    assert warehouse.folders("numbers")[:-1] == [oldest_folder]
    assert table.read(warehouse).count() == 100_003
