"""Estimate whether customers are still active with the BG/NBD model (Fader, Hardie and Lee, 2005).

While active, a customer orders at an individual rate drawn from Gamma(r, alpha). After each repeat
order they drop out with an individual probability drawn from Beta(a, b).
"""

import warnings
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    size,
    when,
)

from tillscope.operators.rollups import filter_dated_purchases
from tillscope.sources.scratch import materialize

_HESSIAN_INDEX_PAIRS = list(combinations_with_replacement(range(4), 2))
_MAX_PASSES = 80
_MAX_STEP_SIZE = 1.0
_STEP_TOLERANCE = 3e-3
_GAIN_TOLERANCE = 1e-6


class Parameters(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


class _LogLikelihood(NamedTuple):
    """A log-likelihood with its gradient and Hessian."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def summarize_purchase_history(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the BG/NBD frequency, recency and age of each customer.

    `repeat_days` counts distinct order dates after the first. `span_days` and `age_days` are the
    days from the first order to the last order and to `as_of`, respectively.
    """
    order_dates = collect_set("order_date")
    return (
        filter_dated_purchases(orders, as_of)
        .groupBy("customer_id")
        .agg(
            (size(order_dates) - 1).alias("repeat_days"),
            datediff(array_max(order_dates), array_min(order_dates)).alias("span_days"),
            datediff(lit(as_of), array_min(order_dates)).alias("age_days"),
        )
    )


def _dropout_log_odds(parameters: Parameters) -> Column:
    """Return the log odds of dropout, or null for one-time buyers, who cannot drop out yet."""
    r, alpha, a, b = parameters
    x = col("repeat_days")
    log_age_ratio = log((alpha + col("age_days")) / (alpha + col("span_days")))
    return when(x > 0, log(a / (b + (x - 1))) + (r + x) * log_age_ratio)


def _timing_terms(history_counts: DataFrame, parameters: Parameters) -> _LogLikelihood:
    """Sum the log-likelihood terms that depend on order timing, using a Spark aggregation.

    Each customer contributes ln(1 + e^z) - (r + x) ln(alpha + T), where z is the dropout log odds.
    """
    r, alpha, a, b = parameters
    x, z, p_drop, u, v, w = map(col, ("repeat_days", "z", "left", "u", "v", "w"))
    df = history_counts.withColumns(
        {
            "z": _dropout_log_odds(parameters),
            "u": 1 / (alpha + col("age_days")),
            "v": 1 / (alpha + col("span_days")),
            "w": 1 / (b + greatest(x - 1, lit(0))),
        }
    ).withColumn("left", coalesce(1 / (1 + exp(-z)), lit(0.0)))

    softplus = coalesce(greatest(z, lit(0.0)) + log1p(exp(-F.abs(z))), lit(0.0))
    dz = [log(v / u), (r + x) * (u - v), lit(1 / a), -w]
    grad = [
        p_drop * dz[0] + log(u),
        p_drop * dz[1] - (r + x) * u,
        p_drop * dz[2],
        p_drop * dz[3],
    ]
    hess = {
        (i, j): p_drop * (1 - p_drop) * dz[i] * dz[j] for i, j in _HESSIAN_INDEX_PAIRS
    }
    hess[0, 1] += p_drop * (u - v) - u
    hess[1, 1] += (r + x) * (p_drop * (v * v - u * u) + u * u)
    hess[2, 2] -= p_drop / a**2
    hess[3, 3] += p_drop * w * w

    terms = [softplus + (r + x) * log(u), *grad, *hess.values()]
    sums = df.agg(*(F.sum(term * col("count")) for term in terms)).first()
    hessian = np.zeros((4, 4))
    for (i, j), value in zip(_HESSIAN_INDEX_PAIRS, sums[5:]):
        hessian[i, j] = hessian[j, i] = value
    return _LogLikelihood(sums[0], np.array(sums[1:5]), hessian)


def _count_terms(
    frequency_histogram: np.ndarray, parameters: Parameters
) -> _LogLikelihood:
    """Sum the remaining log-likelihood terms, which depend only on repeat purchase counts.

    Each customer adds r ln(alpha) plus the sum over j < x of ln((r + j)(b + j) / (a + b + j)).
    """
    r, alpha, a, b = parameters
    n = frequency_histogram.sum()
    tail_counts = n - frequency_histogram.cumsum()
    bases = np.arange(len(tail_counts)) + np.array([[r], [b], [a + b]])
    (log_r, log_b, log_ab), (d_r, d_b, d_ab), (dd_r, dd_b, dd_ab) = (
        values @ tail_counts for values in (np.log(bases), 1 / bases, -1 / bases**2)
    )
    hessian = [
        [dd_r, n / alpha, 0, 0],
        [n / alpha, -n * r / alpha**2, 0, 0],
        [0, 0, -dd_ab, -dd_ab],
        [0, 0, -dd_ab, dd_b - dd_ab],
    ]
    gradient = [d_r + n * np.log(alpha), n * r / alpha, -d_ab, d_b - d_ab]
    value = n * r * np.log(alpha) + log_r + log_b - log_ab
    return _LogLikelihood(value, np.array(gradient), np.array(hessian))


def _newton_step(loglik: _LogLikelihood) -> np.ndarray:
    """Return a bounded ascent step, in the Newton direction where the log-likelihood is concave."""
    eigvals, eigvecs = np.linalg.eigh(loglik.hessian)
    step = eigvecs @ (eigvecs.T @ loglik.gradient / np.maximum(np.abs(eigvals), 1e-12))
    return step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)


def fit_parameters(histories: DataFrame) -> Parameters:
    """Maximise the likelihood over all customers using Newton's method on the log parameters.

    Each iteration runs one Spark aggregation over the distinct purchase history summaries. The fit
    typically converges in about ten iterations.
    """
    history_counts = materialize(
        histories.groupBy("repeat_days", "span_days", "age_days").count()
    )
    # Safe to collect: at most one row per calendar day.
    counts = dict(history_counts.groupBy("repeat_days").sum("count").collect())
    histogram = np.array(
        [counts.get(x, 0.0) for x in range(max(counts, default=0) + 1)]
    )
    log_params = np.log([0.5, 30.0, 0.5, 2.0])

    def evaluate_log_likelihood(log_values: np.ndarray) -> _LogLikelihood:
        scale = np.exp(log_values)
        parameters = Parameters(*scale.tolist())
        parts = _timing_terms(history_counts, parameters), _count_terms(
            histogram, parameters
        )
        value, gradient, hessian = (timing + count for timing, count in zip(*parts))
        gradient = gradient * scale
        return _LogLikelihood(
            value, gradient, hessian * np.outer(scale, scale) + np.diag(gradient)
        )

    if len(histogram) == 1:
        return Parameters(*np.exp(log_params).tolist())
    current = evaluate_log_likelihood(log_params)
    step = _newton_step(current)
    for _ in range(_MAX_PASSES):
        if (
            np.abs(step).max() < _STEP_TOLERANCE
            or step @ current.gradient < _GAIN_TOLERANCE
        ):
            break
        candidate = evaluate_log_likelihood(log_params + step)
        if candidate.value > current.value:
            log_params = log_params + step
            current = candidate
            step = _newton_step(candidate)
        else:
            step = step / 2
    else:
        warnings.warn(
            f"the fit had not settled after {_MAX_PASSES} passes", stacklevel=2
        )
    return Parameters(*np.exp(log_params + step).tolist())


def still_active_probability(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate each customer's probability of being active on `as_of` from their order history."""
    histories = materialize(summarize_purchase_history(orders, as_of))
    odds = exp(_dropout_log_odds(fit_parameters(histories)))
    return histories.withColumn(
        "active_probability", 1 / (1 + coalesce(odds, lit(0.0)))
    )
