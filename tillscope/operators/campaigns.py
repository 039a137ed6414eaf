"""Measure win-back campaign results against randomly held-out control groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillscope.functions.money import mean, or_zero, percent, total
from tillscope.operators.relational import filter_not_null

FOLLOW_UP_DAYS = 90


def _aggregate_member_events(
    members: DataFrame,
    events: DataFrame,
    first_day: int,
    last_day: int,
    count_col: str,
    sum_col: str,
) -> DataFrame:
    """Count and sum each member's events (customer, day, amount) in the given range of days after
    assignment. Events are pre-aggregated by day to limit join skew from high-volume accounts.
    """
    daily = filter_not_null(
        events.toDF("customer_id", "day", sum_col), "customer_id", "day"
    )
    daily = daily.groupBy("customer_id", "day").agg(
        count("*").alias(count_col), total(sum_col).alias(sum_col)
    )
    in_window = daily.join(
        members.select("customer_id", "assigned_on"), "customer_id"
    ).filter(datediff("day", "assigned_on").between(first_day, last_day))
    return in_window.groupBy("customer_id").agg(
        F.sum(count_col).alias(count_col), total(sum_col).alias(sum_col)
    )


def member_outcomes(
    members: DataFrame, orders: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Add each member's `came_back` flag and `revenue` for the `days` after assignment.
    Members with a null assignment date or group are dropped."""
    members = filter_not_null(members, "assigned_on", "is_control")
    events = orders.select("customer_id", "order_date", "order_amount")
    order_totals = _aggregate_member_events(
        members, events, 1, days, "orders", "revenue"
    )
    return members.join(order_totals, "customer_id", "left").select(
        *members.columns,
        col("orders").isNotNull().alias("came_back"),
        or_zero("revenue").alias("revenue"),
    )


def win_back_readout(
    members: DataFrame,
    contacts: DataFrame,
    orders: DataFrame,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compare each campaign's treatment and control groups over the `days` after assignment.

    The analysis is intention-to-treat: members count in their assigned group, contacted or not,
    because only the assignment was random. The gain is the difference in revenue per member, and
    the net gain subtracts the difference in contact cost. Both are null if either group is empty.
    Campaign names are not normalized.
    """
    outcomes = member_outcomes(members, orders, days)
    events = contacts.select("customer_id", "contacted_on", "cost")
    contact_totals = _aggregate_member_events(
        members, events, 0, days, "contacts", "cost"
    )
    metrics = []
    revenues = []
    costs = []
    variances = []
    for arm, in_arm in (
        ("treated", ~col("is_control")),
        ("control", col("is_control")),
    ):
        arm_size = count_if(in_arm)
        spend = when(in_arm, col("revenue"))
        returned_count = count_if(in_arm & col("came_back"))
        metrics += [
            arm_size.alias(f"{arm}_customers"),
            count(when(in_arm, col("contacts"))).alias(f"{arm}_reached"),
            percent(returned_count, arm_size).alias(f"{arm}_return_percent"),
            mean(F.sum(spend), arm_size).alias(f"{arm}_avg_revenue"),
        ]
        revenues.append(avg(spend.cast("double")))
        costs.append(avg(when(in_arm, or_zero("cost")).cast("double")))
        variances.append(try_divide(var_samp(spend), arm_size))
    gain = revenues[0] - revenues[1]
    return (
        outcomes.join(contact_totals, "customer_id", "left")
        .groupBy("campaign")
        .agg(
            *metrics,
            gain.alias("gain_per_customer"),
            sqrt(variances[0] + variances[1]).alias("standard_error"),
            (gain - (costs[0] - costs[1])).alias("net_gain_per_customer"),
        )
    )
