"""Markov chain model of the customer lifecycle, with the expected value of each month-end state."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillscope.functions.dates import calendar_months_between
from tillscope.functions.money import or_zero
from tillscope.operators.relational import filter_not_null
from tillscope.operators.rollups import prepare_purchases, roll_up
from tillscope.sources.scratch import materialize

# Caps on order count and idle months; larger values fall into the last bucket.
MAX_STAGE = 3
MAX_IDLE_MONTHS = 12


def count_state_transitions(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate `customers` and `earnings` for each transition from `state` to `next_state`.

    Rows with a null `next_state` count the customers in that state on `as_of`. Customers are first
    aggregated by inactivity gap length, so only those groups are exploded into individual months.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    stage = least(F.sum("order_count").over(customer_window), lit(MAX_STAGE)).cast(
        "int"
    )
    gap_end = coalesce(add_months(lead("month").over(customer_window), -1), lit(as_of))
    gaps = (
        roll_up(prepare_purchases(orders, as_of), "customer_id", "month")
        .withColumn("order_stage", stage)
        .select(
            "order_stage",
            calendar_months_between("month", gap_end).alias("pause"),
            lead("order_stage").over(customer_window).alias("next_stage"),
            lead("revenue").over(customer_window).alias("earnings"),
        )
        .groupBy("order_stage", "pause", "next_stage")
        .agg(count("*").alias("customers"), F.sum("earnings").alias("earnings"))
    )

    def encode_state(stage_col: str, idle_months: Column) -> Column:
        return (col(stage_col) - 1) * (MAX_IDLE_MONTHS + 1) + least(
            idle_months, lit(MAX_IDLE_MONTHS)
        )

    idle_months = col("idle")
    is_gap_end = col("idle") == col("pause")
    next_state = when(is_gap_end, encode_state("next_stage", lit(0))).otherwise(
        encode_state("order_stage", idle_months + 1)
    )
    return (
        gaps.withColumn("idle", explode(sequence(lit(0), "pause")))
        .groupBy(
            "order_stage",
            least(idle_months, lit(MAX_IDLE_MONTHS)).alias("idle_months"),
            encode_state("order_stage", idle_months).alias("state"),
            next_state.alias("next_state"),
        )
        .agg(
            F.sum("customers").alias("customers"),
            or_zero(F.sum(when(is_gap_end, col("earnings")))).alias("earnings"),
        )
    )


def lifecycle_state_value(
    orders: DataFrame, as_of: date, discount_factor: float = 0.95
) -> DataFrame:
    """Compute a customer's discounted future revenue for each (order stage, idle months) state.

    A state's value is the mean, over its observed transitions, of the earnings plus the discounted
    value of the next state. These Bellman equations, one per state, are solved exactly.
    """
    transitions = materialize(count_state_transitions(orders, as_of))
    num_states = MAX_STAGE * (MAX_IDLE_MONTHS + 1)
    counts = np.zeros((num_states, num_states))
    earnings = np.zeros(num_states)
    # Safe to collect: only a few rows per state.
    for transition in filter_not_null(transitions, "next_state").collect():
        counts[transition.state, transition.next_state] = transition.customers
        earnings[transition.state] += float(transition.earnings)
    outgoing_counts = np.maximum(counts.sum(axis=1), 1)
    values = np.linalg.solve(
        np.diag(outgoing_counts) - discount_factor * counts, earnings
    )

    has_next_state = col("next_state").isNotNull()
    customers = col("customers")
    return transitions.groupBy("order_stage", "idle_months").agg(
        or_zero(F.sum(when(has_next_state, customers))).alias("move_count"),
        or_zero(F.sum(when(~has_next_state, customers))).alias("customers_now"),
        get(lit(values.tolist()), F.min("state")).alias("state_value"),
    )
