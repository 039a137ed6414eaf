"""Incremental views over a stream of new orders. Each batch is aggregated before any join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    lit,
    size,
    unix_date,
    when,
)

from tillscope.functions.dates import month_start
from tillscope.functions.money import percent, total
from tillscope.operators.cohorts import active_months, count_cohort_activity
from tillscope.operators.relational import max_row_per_key, union_all
from tillscope.operators.rollups import (
    filter_dated_purchases,
    prepare_purchases,
    roll_up,
    with_first_month,
)
from tillscope.operators.win_back import IDLE_DAYS
from tillscope.sources.scratch import materialize
from tillscope.sources.warehouse import Snapshot, Transaction
from tillscope.streaming.live import IncrementalTable, IncrementalView


def _merge_city_revenue(rows: DataFrame) -> DataFrame:
    city_totals = rows.groupBy("month", "city").agg(
        F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
    )
    monthly_revenue = F.sum("revenue").over(Window.partitionBy("month"))
    return city_totals.withColumn(
        "revenue_percent", percent(col("revenue"), monthly_revenue)
    )


class CityRevenue(IncrementalView):
    """Order count, revenue and share of monthly revenue for each city and month."""

    name = "live_city_revenue"
    _cities = IncrementalTable(
        name,
        "month date, city string, order_count bigint, revenue decimal(20,2), "
        "revenue_percent decimal(20,2)",
        _merge_city_revenue,
    )

    def __init__(self, customers: DataFrame):
        self._customers = customers.select("customer_id", "city")

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        monthly_totals = roll_up(filter_dated_purchases(batch), "customer_id", "month")
        self._cities.rewrite(
            transaction, monthly_totals.join(self._customers, "customer_id")
        )

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._cities.read(warehouse)


def _merge_profiles(parts: DataFrame) -> DataFrame:
    """Merge partial customer profiles, summing first-month spend for the earliest month only."""
    month = month_start("first_order_date")
    is_first_month = month == F.min(month).over(Window.partitionBy("customer_id"))
    return (
        parts.withColumn(
            "first_month_spend", when(is_first_month, col("first_month_spend"))
        )
        .groupBy("customer_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            total("first_month_spend").alias("first_month_spend"),
        )
    )


class CustomerProfiles(IncrementalView):
    """Order count, revenue, first and last order date and first-month spend per known customer."""

    name = "live_customer_profile"
    _profiles = IncrementalTable(
        name,
        "customer_id bigint, order_count bigint, revenue decimal(20,2), first_order_date date, "
        "last_order_date date, first_month_spend decimal(20,2)",
        _merge_profiles,
    )

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        profiles = with_first_month(batch).drop(
            "priced_orders", "dated_orders", "first_month"
        )
        self._profiles.add(transaction, profiles)

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._profiles.read(warehouse)


def _merge_cohort_counts(rows: DataFrame) -> DataFrame:
    cohort_counts = rows.groupBy("cohort_month", "activity_month").agg(
        F.sum("active_customers").alias("active_customers")
    )
    return cohort_counts.filter(col("active_customers") > 0)


class CohortRetention(IncrementalView):
    """Active customers per cohort and month.

    When a customer has a new active month, their previous counts are retracted and their current
    counts are added. This also reassigns their cohort if their actual first order arrives late.
    """

    name = "live_cohort_retention"
    _cells = IncrementalTable(
        name,
        "cohort_month date, activity_month date, active_customers bigint",
        _merge_cohort_counts,
    )
    _customers = IncrementalTable(
        f"{name}_customers",
        "customer_id bigint, months array<date>, former_months array<date>",
        lambda rows: max_row_per_key(rows, ["customer_id"], size("months")),
        key="customer_id",
    )

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        orders = filter_dated_purchases(batch)
        existing_customers = self._customers.read(transaction, only=orders)
        existing_customers = existing_customers.select(
            "customer_id", col("months").alias("former_months")
        )
        previous_months = col("former_months")
        changed_customers = self._customers.add(
            transaction,
            active_months(orders)
            .join(existing_customers, "customer_id", "left")
            .filter(
                previous_months.isNull()
                | (size(array_except("months", previous_months)) > 0)
            )
            .withColumn(
                "months", coalesce(array_union("months", previous_months), "months")
            ),
        )
        retractions = count_cohort_activity(changed_customers, "former_months")
        retractions = retractions.withColumn(
            "active_customers", -col("active_customers")
        )
        self._cells.rewrite(
            transaction,
            count_cohort_activity(changed_customers).unionByName(retractions),
        )

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._cells.read(warehouse)


def merge_activity_periods(periods: DataFrame, idle_days: int) -> DataFrame:
    """Merge each customer's activity periods that overlap or are at most `idle_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    previous_max_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        periods.withColumn(
            "after_break", datediff("spell_start", previous_max_end) > idle_days
        )
        .withColumn("spell", count_if("after_break").over(running_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def _get_latest_revisions(spells: DataFrame) -> DataFrame:
    """Return the latest revision of each customer's activity periods, preferring lapsed rows."""
    latest_revision = F.max("revision").over(Window.partitionBy("customer_id"))
    current_periods = (
        spells.withColumn("latest", latest_revision)
        .filter("revision = latest")
        .drop("latest")
    )
    return max_row_per_key(
        current_periods, ["customer_id", "spell_start"], col("lapsed_on").isNotNull()
    )


class LapseAlerts(IncrementalView):
    """An alert for every activity period followed by more than `idle_days` without a purchase.

    The event-time clock is the latest order date seen. Each batch rewrites all activity periods of
    its customers, which removes alerts superseded by late orders. Open periods are also stored in
    a pending table sorted by deadline, and become alerts when the clock reaches that deadline.
    """

    name = "lapse_alerts"
    _columns = (
        "customer_id bigint, spell_start date, spell_end date, order_count bigint, "
        "revenue decimal(20,2), lapsed_on date, revision int"
    )
    _spells = IncrementalTable(name, _columns, _get_latest_revisions, key="customer_id")
    _waiting = IncrementalTable(f"{name}_waiting", _columns, key="lapsed_on")

    def __init__(self, idle_days: int = IDLE_DAYS):
        self._idle_days = idle_days

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        orders = prepare_purchases(batch)
        max_order_day = orders.agg(unix_date(F.max("order_date"))).first()[0]
        if max_order_day is None:
            return
        previous_clock = transaction.mark(f"{self.name}:clock")
        previous_clock = max_order_day if previous_clock is None else previous_clock
        clock = max(previous_clock, max_order_day)
        transaction.set_mark(f"{self.name}:clock", clock)

        daily_totals = (
            orders.groupBy("customer_id", col("order_date").alias("spell_start"))
            .agg(
                count("*").alias("order_count"), total("order_amount").alias("revenue")
            )
            .withColumn("spell_end", col("spell_start"))
        )
        unmerged_periods = union_all(
            [daily_totals, self._spells.read(transaction, only=orders)]
        )
        tracking_columns = {
            "lapsed_on": date_add("spell_end", self._idle_days + 1),
            "revision": lit(transaction.version),
        }
        periods = materialize(
            merge_activity_periods(unmerged_periods, self._idle_days).withColumns(
                tracking_columns
            )
        )

        previous_clock_date, clock_date = (
            date_from_unix_date(lit(day)) for day in (previous_clock, clock)
        )
        deadline = col("lapsed_on")
        expired = self._waiting.unmerged(transaction).filter(
            (deadline > previous_clock_date) & (deadline <= clock_date)
        )
        revised = periods.withColumn(
            "lapsed_on", when(deadline <= clock_date, deadline)
        )
        self._spells.add(transaction, revised.unionByName(expired))
        self._waiting.add(transaction, periods.filter(deadline > clock_date))

    def read(self, warehouse: Snapshot) -> DataFrame:
        alerts = self._spells.read(warehouse).filter(col("lapsed_on").isNotNull())
        return alerts.select(
            "customer_id",
            "spell_start",
            "spell_end",
            "lapsed_on",
            "order_count",
            "revenue",
        )
