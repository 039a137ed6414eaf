"""Tests for warehouse state after load and publish jobs, including interrupted runs and reruns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    NOON,
    SQL,
    assert_matches_sql,
    append_file,
    make_df,
    in_order,
    read_shop,
    collect_rows,
    run_sql,
    write_shop,
)
from tillscope.operators import loading
from tillscope.plans import loads, reports
from tillscope.plans.catalog import JOBS
from tillscope.sources.files import Location
from tillscope.sources.schemas import CUSTOMERS, ORDERS, TABLES
from tillscope.sources.warehouse import Warehouse

# Synthetic existing and incoming data. Batch 2 of each table contains an invalid row.
EXISTING_TABLES = {
    "shop_customers": [(1, "Ann", "2025-01-01", "Rye")],
    "shop_orders": [(10, 1, "2025-01-02", "5.00", "card")],
    "shop_order_items": [(100, 10, "Tea", 1, "5.00")],
}
INCOMING_BATCH = {
    "incoming_customers": [
        (1, 1, NOON, 2, "Bo", "2026-01-01", "Rye"),
        (2, 2, NOON, 3, "Cy", "2026-01-01", "Rye"),
        (3, 2, NOON, 4, "Di", "never", "Rye"),
    ],
    "incoming_orders": [
        (1, 1, NOON, 11, 2, " 2026-01-02", "+7.005", "card"),
        (2, 2, NOON, 12, 3, "2026-01-02", "1", "card"),
    ],
    "incoming_order_items": [
        (1, 1, NOON, 101, 11, "Tea", "01", "7.01"),
        (2, 2, NOON, 100, 10, "Tea", "1", "1"),
    ],
    "order_changes": [(1, NOON, "update", 10, 1, "2025-02-01", "6.00", "card")],
}


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path / "shop", **EXISTING_TABLES, **INCOMING_BATCH)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


def stored(spark, output, table_name):
    return in_order(collect_rows(Warehouse(spark, output).read(table_name)))


def read_stored_keys(spark, output):
    return [[row[0] for row in stored(spark, output, table.name)] for table in TABLES]


def test_batch_rejection_cascades_to_child_tables(spark, shop, output):
    loads.append_batches(spark, shop, output)
    assert read_stored_keys(spark, output) == [[1, 2], [10, 11], [100, 101]]
    assert stored(spark, output, "orders")[1] == (
        11,
        2,
        date(2026, 1, 2),
        Decimal("7.01"),
        "card",
    )


def test_rejected_rows_are_quarantined_raw_and_can_be_resubmitted(
    spark, shop, output, tmp_path
):
    loads.load_with_quarantine(spark, shop, output)
    assert read_stored_keys(spark, output) == [[1, 2, 3], [10, 11, 12], [100, 101]]
    rejected_row = INCOMING_BATCH["incoming_customers"][2]
    assert stored(spark, output, "customers_quarantine") == [
        (*rejected_row, "bad_value")
    ]

    resubmitted_rows = [(4, 3, NOON, 3, "Cy"), (5, 3, NOON, 4, "Di")]
    retry_dir = write_shop(tmp_path / "second", incoming_customers=resubmitted_rows)
    status_df = loads.load_with_quarantine(spark, retry_dir, output).select(
        "row_key", "status"
    )
    assert in_order(collect_rows(status_df)) == [(3, "duplicate"), (4, "loaded")]
    assert read_stored_keys(spark, output)[0] == [1, 2, 3, 4]


def test_analysis_jobs_accept_warehouse_as_input(spark, shop, output):
    loads.merge_order_changes(spark, shop, output)
    assert collect_rows(JOBS["monthly_revenue"](spark, output)) == [
        (date(2025, 2, 1), Decimal("6.00"))
    ]


def test_malformed_csv_import_leaves_tables_unchanged(spark, shop, output, tmp_path):
    loads.import_csv_export(spark, shop, output)
    for table in TABLES:
        (tmp_path / table.name).mkdir()
        records = "not,an,order\n" if table is ORDERS else ""
        (tmp_path / table.name / "part.csv").write_text(
            ",".join(table.columns) + "\n" + records
        )
    with pytest.raises(Exception, match="MALFORMED"):
        loads.import_csv(spark, str(tmp_path), output)
    assert read_stored_keys(spark, output) == [[1], [10], [100]]


def test_append_rows_is_atomic(spark, output):
    def insert(table, *rows):
        raw_schema = ", ".join(f"{name} string" for name in table.columns)
        return loading.append_rows(
            Warehouse(spark, output), table, make_df(spark, raw_schema, rows)
        )

    insert(CUSTOMERS, ("1", "Ann"))
    assert collect_rows(insert(ORDERS, ("10", "1", None, "2.345"))) == [
        (10, 1, None, Decimal("2.35"), None)
    ]
    for invalid_row in [("10",), ("11",), (None,), ("12", "2")]:
        with pytest.raises(loading.KeyViolation):
            insert(ORDERS, ("11",), invalid_row)
    with pytest.raises(Exception, match="misfit order_date"):
        insert(ORDERS, ("11", "1", "never"))
    assert read_stored_keys(spark, output) == [[1], [10], []]


def test_full_reload_is_atomic(spark, shop, output, empty_shop, tmp_path):
    loads.replace_tables(spark, shop, output)
    tables = read_shop(shop)
    assert all(
        stored(spark, output, t.name) == tables[f"shop_{t.name}"] for t in TABLES
    )

    invalid_dir = write_shop(
        tmp_path / "faulty", shop_customers=[(9,)], shop_order_items=[(900, 90)]
    )
    report_df = loads.replace_tables(spark, invalid_dir, output).select(
        "table_name", "bad_rows"
    )
    assert dict(collect_rows(report_df)) == {
        "customers": 0,
        "orders": 0,
        "order_items": 1,
    }
    assert read_stored_keys(spark, output) == [[1], [10], [100]]

    loads.reload_tables(spark, empty_shop, output)
    assert read_stored_keys(spark, output) == [[], [], []]


def test_full_reload_counts_each_invalid_row_once(spark, as_if_large, tmp_path):
    customers = [
        (1,),
        (1, "n" * 51),
        (None,),
        (None,),
        (2, None, None, "c" * 31),
        (3, "n" * 50),
    ]
    invalid_dir = write_shop(
        tmp_path, shop_customers=customers, shop_orders=[(1, 1), (2, 8), (3,)]
    )
    report_df = loads.replace_tables(spark, invalid_dir).select(
        "table_name", "bad_rows"
    )
    assert dict(collect_rows(report_df)) == {
        "customers": 5,
        "orders": 1,
        "order_items": 0,
    }


@pytest.mark.parametrize(
    "name",
    ["append_batches", "load_with_quarantine", "load_and_report", "upsert_customers"],
)
def test_loads_deduplicate_records_across_copied_and_new_files(
    spark, shop, output, tmp_path, name
):
    def snapshot_tables():
        names = [
            name
            for name in Warehouse(spark, output).names()
            if name != "monthly_report"
        ]
        return {table: stored(spark, output, table) for table in names}

    first_result = in_order(collect_rows(JOBS[name](spark, shop, output)))
    before = snapshot_tables()
    for table, rows in [*INCOMING_BATCH.items()] * 2:
        append_file(tmp_path, table, rows)
    assert (
        in_order(collect_rows(JOBS[name](spark, str(tmp_path), output))) == first_result
    )
    assert snapshot_tables() == before

    for _ in range(2):
        append_file(tmp_path, "incoming_customers", [(9, 9, NOON, 9, "Ivy")])
    assert set(first_result) <= set(
        collect_rows(JOBS[name](spark, str(tmp_path), output))
    )
    assert stored(spark, output, "customers") == [
        *before["customers"],
        (9, "Ivy", None, None),
    ]


def test_upsert_ignores_stale_late_arriving_record(spark, shop, output, tmp_path):
    loads.upsert_customers(spark, shop, output)
    late_dir = write_shop(
        tmp_path / "late", incoming_customers=[(0, 0, NOON, 2, "Outdated")]
    )
    assert (
        loads.upsert_customers(spark, late_dir, output)
        .filter("customer_name = 'Bo'")
        .count()
        == 1
    )


def test_stored_tables_are_unaffected_by_source_file_changes(spark, shop, output):
    loads.load_with_quarantine(spark, shop, output)
    write_shop(shop)
    assert read_stored_keys(spark, output) == [[1, 2, 3], [10, 11, 12], [100, 101]]


def test_csv_import_validates_keys_unless_unchecked(spark, output, tmp_path):
    for table, records in zip(TABLES, ["1,Ann,,\n", "10,2,,,\n", ""]):
        (tmp_path / table.name).mkdir()
        content = ",".join(table.columns) + "\n" + records
        (tmp_path / table.name / "part.csv").write_text(content, newline="\r\n")
    with pytest.raises(ValueError, match="orphans=1"):
        loads.import_csv(spark, str(tmp_path), output)
    assert Warehouse(spark, output).names() == []
    loads.import_csv(spark, str(tmp_path), output, unchecked=True)
    assert read_stored_keys(spark, output) == [[1], [10], []]


def test_valid_extended_export_replaces_current_export(spark, output, tmp_path):
    valid_batch = {name: rows[:1] for name, rows in INCOMING_BATCH.items()}
    report_df = loads.checked_csv_import(
        spark, write_shop(tmp_path, **EXISTING_TABLES, **valid_batch), output
    )
    assert {row[:1] + row[2:] for row in collect_rows(report_df)} == {
        ("current", 1, 0, 0, 0, 1),
        ("extended", 2, 0, 0, 0, 2),
    }
    assert stored(spark, output, "orders")[1] == (
        11,
        2,
        date(2026, 1, 2),
        Decimal("7.01"),
        "card",
    )


def test_checked_csv_import_writes_gzipped_exports(spark, shop, tmp_path, monkeypatch):
    export_dirs = iter([f"{tmp_path}/csv/current", f"{tmp_path}/csv/extended"])
    monkeypatch.setattr(loads, "scratch_path", lambda *_: next(export_dirs))
    assert_matches_sql(
        loads.checked_csv_import(spark, shop), shop, "checked_csv_import"
    )
    part_files = list(tmp_path.glob("csv/*/*/part-*"))
    assert len({file.parent for file in part_files}) == 6
    assert {file.suffix for file in part_files} == {".gz"}


def test_incremental_rollup_refresh_matches_full_rebuild(
    spark, awkward_shop, output, tmp_path
):
    tables = generate_edge_case_tables()
    change_log = tables.pop("order_changes")
    for step, batch in enumerate([change_log[:200], change_log[150:]]):
        data_dir = write_shop(tmp_path / str(step), **tables, order_changes=batch)
        loads.refresh_customer_months(spark, data_dir, output)
    expected = run_sql(
        awkward_shop,
        f"""SELECT customer_id, date_trunc('month', order_date)::DATE, count(*),
            coalesce(sum(order_amount), 0)
        FROM ({SQL["merge_order_changes"]}) GROUP BY ALL""",
    )
    assert stored(spark, output, "customer_months") == in_order(collect_rows(expected))


def test_win_back_export_is_partitioned_by_city(spark, awkward_shop, output):
    result_df = reports.win_back_list(spark, awkward_shop, output)
    cities = {row.city for row in result_df.collect()}
    assert {"", None, "Northwick", "northwick "} <= cities
    export_dir = Path(output, "win_back_list")
    assert len({path.name.lower() for path in export_dir.glob("city_folder=*")}) == len(
        cities
    )


def test_rerun_overwrites_previous_win_back_export(spark, awkward_shop, output):
    first_count = reports.win_back_list(spark, awkward_shop, output).count()
    rerun_rows = collect_rows(
        reports.win_back_list(spark, awkward_shop, output, date(2026, 6, 1))
    )
    export_df = spark.read.parquet(f"{output}/win_back_list").drop("city_folder")
    assert first_count != len(rerun_rows) and in_order(
        collect_rows(export_df)
    ) == in_order(rerun_rows)


def test_export_does_not_overwrite_unmanaged_directory(spark, shop, output):
    Path(output, "win_back_list").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        reports.win_back_list(spark, shop, output)
    assert [path.name for path in Path(output).iterdir()] == ["win_back_list"]


def test_rerunning_interrupted_report_leaves_no_duplicate_output(
    spark, shop, output, monkeypatch
):
    def interrupt_publish(manifest, text):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", interrupt_publish)
        reports.analysis_report(spark, shop, output)
    for _ in range(2):
        reports.analysis_report(spark, shop, output)
    assert len(list(Path(output).rglob("_SUCCESS"))) == 23
    assert stored(spark, output, "total_revenue") == [(Decimal("5.00"),)]
