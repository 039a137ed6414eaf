"""Jobs that load and update the warehouse tables. Each is safe to rerun.

A missing warehouse table is initialized with a copy of the shop table. Trial runs without
`output_dir` use a temporary, application-scoped warehouse that references the shop's files instead.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillscope.functions.money import MONEY_TYPE, total
from tillscope.operators import changes, city_history, loading
from tillscope.operators.admission import LOADED
from tillscope.operators.cohorts import monthly_load_metrics
from tillscope.operators.conform import conform
from tillscope.operators.customers import account_totals
from tillscope.operators.relational import union_all
from tillscope.session import run_concurrently
from tillscope.sources.csv_export import read_csv, write_csv
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from tillscope.sources.scratch import materialize, scratch_block, scratch_path
from tillscope.sources.shop import Shop, fingerprint
from tillscope.sources.warehouse import Transaction, Warehouse
from tillscope.streaming.change_log import record_changes

ROLLUP_TABLE = "customer_months"


@contextmanager
def _load_transaction(
    shop: Shop, output_dir: str | None, tables: Sequence[Table]
) -> Iterator[Transaction]:
    """Open a warehouse transaction, initializing any missing `tables` from the shop."""
    warehouse = Warehouse(shop.spark, output_dir)
    missing = {
        table: shop.read(table) for table in tables if table.name not in warehouse
    }
    if missing and output_dir:
        loading.overwrite_tables(warehouse, missing)
    with scratch_block(shop.spark), warehouse.transaction() as transaction:
        for table in tables:
            if table.name not in transaction:
                transaction.create(
                    table.name, table.schema, borrow=shop.stored(table).path
                )
        yield transaction


def _read_incoming_tables(
    shop: Shop, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    return {table: shop.incoming(table).read() for table in tables}


def _build_load_report(
    warehouse: Warehouse, audits: Mapping[Table, loading.AuditResult]
) -> DataFrame:
    """Report each table's audit counts with its current row count and total amount."""
    amounts = {ORDERS: total("order_amount"), ORDER_ITEMS: total("price")}
    return union_all(
        warehouse.read(table.name).agg(
            lit(table.name).alias("table_name"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in audit._asdict().items()
            ),
            F.count("*").alias("stored_rows"),
            amounts.get(table, lit(None).cast(MONEY_TYPE)).alias("stored_amount"),
        )
        for table, audit in audits.items()
    )


def _init_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        loading.create_missing_tables(transaction)
    return warehouse


def reload_tables(
    spark: SparkSession, shop_dir: str, output_dir: str | None = None, loads: int = 1
) -> DataFrame:
    """Overwrite all three warehouse tables from the shop, or none if any row is invalid."""
    shop = Shop(spark, shop_dir)
    warehouse = _init_warehouse(spark, output_dir)
    inputs = {table: shop.read(table) for table in TABLES}
    audits = loading.audit_tables(
        spark, {t: conform(df, t) for t, df in inputs.items()}
    )
    if not any(audit.bad_rows for audit in audits.values()):
        for _ in range(loads):
            loading.overwrite_tables(warehouse, inputs)
    return _build_load_report(warehouse, audits).drop("bad_keys", "orphans", "misfits")


def replace_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three tables twice to demonstrate that a full reload is idempotent.

    For a routine reload, which writes once, use `reload_tables`.
    """
    return reload_tables(spark, data_dir, output_dir, loads=2)


def append_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming batches, parent tables first, rejecting any batch with an invalid row."""
    shop = Shop(spark, data_dir)
    with _load_transaction(shop, output_dir, TABLES) as transaction:
        return loading.load_valid_batches(
            transaction, _read_incoming_tables(shop, TABLES)
        )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid incoming rows, parent tables first, and quarantine the rest with a reason."""
    shop = Shop(spark, data_dir)
    with _load_transaction(shop, output_dir, TABLES) as transaction:
        return loading.load_valid_rows(transaction, _read_incoming_tables(shop, TABLES))


def load_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create missing tables, load incoming customers and orders, and rebuild the monthly report."""
    shop = Shop(spark, data_dir)
    tables = (CUSTOMERS, ORDERS)
    with _load_transaction(shop, output_dir, tables) as transaction:
        statuses = loading.load_valid_rows(
            transaction, _read_incoming_tables(shop, tables)
        )
        loaded = statuses.filter(
            (col("table_name") == ORDERS.name) & (col("status") == LOADED)
        )
        orders = transaction.read(ORDERS.name)
        new_orders = orders.join(loaded, orders.order_id == loaded.row_key, "left_semi")
        return transaction.replace(
            "monthly_report", monthly_load_metrics(orders, new_orders)
        )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming customers and return every account with its merge outcome."""
    shop = Shop(spark, data_dir)
    with _load_transaction(shop, output_dir, [CUSTOMERS]) as transaction:
        outcomes = loading.upsert_rows(
            transaction, CUSTOMERS, shop.incoming(CUSTOMERS).read()
        )
        accounts = transaction.read(CUSTOMERS.name)
    return accounts.join(outcomes, CUSTOMERS.key, "left").fillna(
        {"outcome": "unchanged"}
    )


def customer_city_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's city history (SCD Type 2) with the orders per validity period."""
    shop = Shop(spark, data_dir)
    orders = changes.merge_order_changes(shop.orders(), shop.change_log().read())
    incoming = shop.incoming(CUSTOMERS).read()
    history = city_history.customer_city_history(shop.customers(), incoming, orders)
    return Warehouse(spark, output_dir).publish("customer_city_history", history)


def merge_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and cancellations to the stored orders.

    Successive logs must be merged oldest first, because the orders do not record their last change.
    """
    shop = Shop(spark, data_dir)
    with _load_transaction(shop, output_dir, [ORDERS]) as transaction:
        orders = transaction.read(ORDERS.name)
        change_log = shop.change_log().read()
        return transaction.replace(
            ORDERS.name, changes.merge_order_changes(orders, change_log)
        )


def refresh_customer_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the customer-month rollup from the change log and return restatements.

    Only changed orders are aggregated. Previously applied changes are ignored, so the input can
    be a new log or the previous one with records appended.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if ROLLUP_TABLE not in warehouse:
        warehouse.publish(ROLLUP_TABLE, changes.build_initial_rollup(shop.orders()))

    batch_id = fingerprint(spark, [shop.change_log().path])
    log_table = "restatement_log"
    if not warehouse.mark(f"{log_table}:{batch_id}"):
        with scratch_block(spark), warehouse.transaction() as transaction:
            rollup = transaction.read(ROLLUP_TABLE)
            events = shop.change_log().read()
            deltas = record_changes(
                transaction, f"{ROLLUP_TABLE}_changes", shop.orders(), events
            )
            restated = changes.compute_restatements(rollup, deltas)
            restated = transaction.append(
                log_table, restated.withColumn("delivery", lit(batch_id))
            )
            transaction.replace(
                ROLLUP_TABLE, changes.apply_restatements(rollup, restated)
            )
            transaction.set_mark(f"{log_table}:{batch_id}", transaction.version)
    return (
        warehouse.read(log_table).filter(col("delivery") == batch_id).drop("delivery")
    )


def _import_if_valid(
    warehouse: Warehouse, export_dir: str
) -> dict[Table, loading.AuditResult]:
    def parse_table(table: Table) -> DataFrame:
        raw_df = read_csv(
            warehouse.spark, f"{export_dir}/{table.name}", table.text_schema
        )
        return materialize(conform(raw_df, table), compression="zstd")

    inputs = dict(zip(TABLES, run_concurrently(warehouse.spark, parse_table, TABLES)))
    return loading.overwrite_if_valid(warehouse, inputs)


def import_csv(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    unchecked: bool = False,
) -> DataFrame:
    """Overwrite the warehouse tables from a database CSV export and return totals per account.

    The export contains the directories `customers`, `orders` and `order_items`. Any malformed
    record, or any primary key, foreign key, type or length violation, leaves all three tables
    unchanged. Set `unchecked` to skip primary key, foreign key and length validation.
    """
    warehouse = Warehouse(spark, output_dir)
    if unchecked:
        inputs = {
            t: read_csv(spark, f"{export_dir}/{t.name}", t.schema) for t in TABLES
        }
        loading.overwrite_tables(warehouse, inputs)
    else:
        audits = _import_if_valid(warehouse, export_dir)
        if failures := {
            table.name: audit for table, audit in audits.items() if audit.bad_rows
        }:
            raise ValueError(f"the export was refused: {failures}")
    return account_totals(*(warehouse.read(table.name) for table in TABLES))


def _export_tables(spark: SparkSession, tables: Mapping[Table, DataFrame]) -> str:
    folder = scratch_path(spark, "csv")
    run_concurrently(
        spark, lambda t: write_csv(tables[t], f"{folder}/{t.name}", gzip=True), tables
    )
    return folder


def import_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the shop tables into the warehouse via a CSV export and return totals per account."""
    shop = Shop(spark, data_dir)
    export_dir = _export_tables(spark, {table: shop.read(table) for table in TABLES})
    return import_csv(spark, export_dir, output_dir, unchecked=True)


def checked_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a validated CSV import without and then with incoming rows, and report violation counts.

    The `current` export contains the shop tables, and `extended` adds all raw incoming rows.
    A valid export overwrites all three tables; an invalid one leaves them unchanged.
    """
    shop = Shop(spark, data_dir)
    warehouse = _init_warehouse(spark, output_dir)
    current = {table: shop.read(table) for table in TABLES}
    extended = {
        table: current[table]
        .to(table.text_schema)
        .union(incoming.select(*table.columns))
        for table, incoming in _read_incoming_tables(shop, TABLES).items()
    }
    reports = []
    for name, tables in (("current", current), ("extended", extended)):
        audits = _import_if_valid(warehouse, _export_tables(spark, tables))
        report = _build_load_report(warehouse, audits).drop("bad_rows", "stored_amount")
        reports.append(report.select(lit(name).alias("export_name"), "*"))
    return union_all(reports)
