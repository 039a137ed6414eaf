"""Tests for type parsing and schema conformance. Invalid values are synthetic and intentional."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import NOON, make_df, collect_rows
from tillscope.functions.parsing import parse_as_type
from tillscope.operators.conform import conform
from tillscope.plans.checks import conform_orders
from tillscope.sources.schemas import ORDER_ITEMS, ORDERS, SchemaMismatch
from tillscope.sources.shop import Shop

DATE_CASES = {
    " 2024-02-29  ": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        ["2025-02-29", "0000-01-01", "2025-1-01", "2025-01", "2025-01-01T00", ""]
    ),
    **dict.fromkeys(["2025-01-01\n", "\t2025-01-01", "+2025-01-01", "٢025-01-01"]),
}
AMOUNT_CASES = {
    " +0012.5 ": Decimal("12.50"),
    "0.005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "0.004" + "9" * 3000: Decimal("0.00"),
    "0" * 3000 + "7": Decimal("7.00"),
    "0." + "0" * 3000: Decimal("0.00"),
    "-99999999.994": Decimal("-99999999.99"),
    **dict.fromkeys(
        ["99999999.995", "-100000000", "9" * 3000, "1.", ".5", "1e2", "1,5", "", "-"]
    ),
}
QUANTITY_CASES = {
    " -003 ": -3,
    "0" * 50 + "1": 1,
    "+2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", "1.0", "1 0", "", "3\n"]),
}


@pytest.mark.parametrize(
    "field, cases",
    [
        (ORDERS.schema["order_date"], DATE_CASES),
        (ORDERS.schema["order_amount"], AMOUNT_CASES),
        (ORDER_ITEMS.schema["quantity"], QUANTITY_CASES),
    ],
    ids=["date", "amount", "quantity"],
)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, field, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            collect_rows(df.withColumn("value", parse_as_type(df.text, field.dataType)))
        )
        == cases
    )


@pytest.fixture
def delivery(spark):
    rows = [
        (1, 1, NOON, 10, None, None, None, None),
        (2, 1, NOON, 11, 5, "soon", "1", "m" * 21),
    ]
    return make_df(spark, ORDERS.incoming_schema, rows)


def test_invalid_values_are_flagged_and_not_truncated(delivery):
    result_df = conform(delivery, ORDERS).select(
        "order_date", "payment_method", "bad_columns"
    )
    assert collect_rows(result_df) == [
        (None, None, ""),
        (None, None, "order_date,payment_method"),
    ]


def test_strict_mode_raises_on_invalid_value_in_unselected_column(delivery):
    assert conform(delivery.limit(1), ORDERS, strict=True).count() == 1
    with pytest.raises(
        PySparkException, match="row 11 has misfit order_date,payment_method"
    ):
        conform(delivery, ORDERS, strict=True).select("order_id").collect()


def test_missing_column_raises(delivery):
    with pytest.raises(SchemaMismatch, match="order_amount"):
        conform(delivery.drop("order_amount"), ORDERS)


def test_file_with_missing_column_raises(spark, tmp_path):
    pq.write_table(pa.table({"arrival_id": [1]}), tmp_path / "incoming_orders.parquet")
    with pytest.raises(SchemaMismatch, match="batch_id:bigint is missing"):
        conform_orders(spark, str(tmp_path))


def test_reads_int_ids_and_timezone_aware_timestamps(spark, delivery, tmp_path):
    delivery.withColumns(
        {
            "order_id": delivery.order_id.cast("int"),
            "received_at": delivery[2].cast("timestamp"),
        }
    ).write.parquet(str(tmp_path / "incoming_orders.parquet"))
    rows = Shop(spark, tmp_path).incoming(ORDERS).read().collect()
    assert sorted(row.order_id for row in rows if row.received_at) == [10, 11]
