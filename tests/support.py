"""Test helpers for building small shop datasets and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.definitions import load_sql_definitions
from tillscope.sources.schemas import (
    CAMPAIGN_CONTACTS,
    CAMPAIGN_MEMBERS,
    ORDER_CHANGES,
    ORDERS,
    TABLES,
)

SQL = load_sql_definitions()
SCHEMAS = {
    **{f"shop_{table.name}": table.schema for table in TABLES},
    **{f"incoming_{table.name}": table.incoming_schema for table in TABLES},
    "order_changes": ORDER_CHANGES,
    "campaign_members": CAMPAIGN_MEMBERS,
    "campaign_contacts": CAMPAIGN_CONTACTS,
    "followup_orders": ORDERS.schema,
}
NOON = datetime(2026, 1, 5, 12)

# Force large-table query plans (many tasks, no broadcast joins) and use a time zone with DST.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows. Dates and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(schema)

    def coerce_value(value, data_type):
        if isinstance(value, str) and pa.types.is_date(data_type):
            return date.fromisoformat(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = [
        {
            field.name: coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from rows, filling omitted trailing values with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_shop(folder, **tables):
    """Write a shop dataset as Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


def append_file(folder, table_name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{part_number}.parquet",
    )


def collect_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def format_rows(result):
    return [" ".join(map(str, row)) for row in collect_rows(result)]


def roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = (
        scores.astype(float).rank()[labels].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def read_shop(folder):
    return {
        name: collect_rows(pq.read_table(f"{folder}/{name}.parquet"))
        for name in SCHEMAS
    }


def run_sql(folder, query):
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def in_order(rows):
    """Return rows sorted by their non-float values, nulls last."""
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df, folder, job_name, ordered=False):
    """Assert that the result's column names, types and rows match the job's SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql(folder, SQL[job_name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    order_rows = list if ordered else in_order
    for actual_row, expected_row in zip(
        order_rows(collect_rows(actual)), order_rows(collect_rows(expected))
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_input_rows_per_stage(spark):
    """Return the number of rows read from files by each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    recent_stages = (stages.apply(i) for i in range(min(stages.size(), 300)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}
