"""A missing source table or column raises an error instead of giving an empty or null result."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    SCHEMAS,
    make_arrow_table,
    append_file,
    make_df,
    format_rows,
    write_shop,
)
from tillscope.plans import loads
from tillscope.plans.catalog import JOBS
from tillscope.sources.schemas import SchemaMismatch
from tillscope.sources.shop import Shop

READER_JOBS = [*(name for name in JOBS if name.startswith("stream_")), "total_revenue"]
READER_JOBS += ["import_csv_export", "load_with_quarantine", "win_back_readout"]


@pytest.fixture(scope="module")
def shop_without_last_columns(tmp_path_factory):
    folder = tmp_path_factory.mktemp("narrow")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema[:-1], [(1,)]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", READER_JOBS)
def test_missing_table_or_column_raises(
    spark, tmp_path, shop_without_last_columns, name
):
    with pytest.raises(FileNotFoundError):
        JOBS[name](spark, str(tmp_path / "absent"))
    with pytest.raises(SchemaMismatch, match="is missing"):
        JOBS[name](spark, shop_without_last_columns)


def test_type_change_in_latest_file_raises(spark, tmp_path):
    folder = Path(tmp_path, "shop_orders.parquet")
    folder.mkdir()
    pq.write_table(make_arrow_table(SCHEMAS["shop_orders"], []), folder / "a.parquet")
    assert Shop(spark, tmp_path).orders().count() == 0
    pq.write_table(
        make_arrow_table(SCHEMAS["incoming_orders"], []), folder / "b.parquet"
    )
    with pytest.raises(SchemaMismatch, match="order_date:date is string"):
        Shop(spark, tmp_path).orders()


def test_rejects_warehouse_as_streaming_source(spark, tmp_path):
    output = str(tmp_path / "warehouse")
    loads.merge_order_changes(spark, write_shop(tmp_path, shop_orders=[(1,)]), output)
    with pytest.raises(ValueError, match="is a warehouse"):
        JOBS["stream_customer_profile"](spark, output)


def test_reads_partitioned_tables_and_paths_with_spaces(spark, tmp_path):
    folder = tmp_path / "my shop"
    orders = make_df(spark, SCHEMAS["shop_orders"], [(1, None, "2025-01-01", "2.00")])
    orders.write.partitionBy("order_date").parquet(f"{folder}/shop_orders.parquet")
    for name in ("shop_customers", "incoming_customers"):
        append_file(folder, name, [])
    append_file(folder, "incoming_orders", [(1, 1, NOON, 1), (2, 1, NOON, 2)])
    assert format_rows(JOBS["monthly_revenue"](spark, folder)) == ["2025-01-01 2.00"]
    assert format_rows(
        JOBS["stream_checked_ingest"](spark, folder).select("order_id")
    ) == ["2"]
