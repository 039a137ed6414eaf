"""Bootstrap confidence interval for the projected retention uplift."""

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, stddev, try_divide, when

from tillscope.functions.draws import SEED
from tillscope.functions.labels import has_reordered
from tillscope.functions.money import total, revenue_uplift
from tillscope.operators.relational import filter_not_null, global_aggregates
from tillscope.operators.retention import DEFAULT_LIFT
from tillscope.operators.rollups import roll_up
from tillscope.session import shuffle_partitions

# Size of the Poisson inverse CDF table. Each draw takes 16 bits, so one 64-bit hash gives four.
_QUANTILES = 2**16
_TIERS_PER_BLOCK = 256


def _resampled_means(tiers: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return each resample's `mean` revenue, given the number of `customers` per `revenue` value.

    Draws are hashed from the seed, revenue and resample index, so they do not depend on the
    partitioning. Task functions are nested so that executors do not need this package installed.
    """

    def mix64(values: np.ndarray) -> np.ndarray:
        """Apply the SplitMix64 finaliser."""
        values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
        return values ^ values >> 31

    def poisson_quantiles(mean: int) -> np.ndarray:
        half_width = 6 * math.isqrt(mean) + 12
        counts = np.arange(max(mean - half_width, 0), mean + half_width, dtype=float)
        log_pmf = np.cumsum(np.log(mean / np.maximum(counts, 1)))
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        bin_ends = np.rint(cdf / cdf[-1] * _QUANTILES).astype(int)
        return counts.repeat(np.diff(bin_ends, prepend=0))

    salts = np.random.default_rng(seed).integers(
        2**64, size=num_resamples // 4 + 1, dtype=np.uint64
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total_weight = np.zeros(num_resamples)
        total_cents = np.zeros(num_resamples)
        for batch in batches:
            sizes, offsets = np.unique(batch["customers"].to_numpy(), return_index=True)
            for size, group_cents in zip(
                sizes, np.split(batch["cents"].to_numpy(), offsets[1:])
            ):
                quantiles = poisson_quantiles(size)
                for cents in np.array_split(
                    group_cents, len(group_cents) // _TIERS_PER_BLOCK + 1
                ):
                    hashes = mix64(mix64(cents.view(np.uint64))[:, None] + salts)
                    weights = quantiles.take(hashes.view(np.uint16)[:, :num_resamples])
                    total_weight += weights.sum(axis=0)
                    total_cents += cents.astype(float) @ weights
        yield pa.record_batch(
            {
                "resample": np.arange(num_resamples),
                "drawn": total_weight,
                "cents": total_cents,
            }
        )

    return (
        tiers.select((col("revenue") * 100).cast("bigint").alias("cents"), "customers")
        # Repartition explicitly so that AQE does not coalesce small but compute-heavy partitions.
        .repartition(shuffle_partitions(tiers.sparkSession), "cents")
        .sortWithinPartitions("customers")
        .mapInArrow(resample_partition, "resample bigint, drawn double, cents double")
        .groupBy("resample")
        .agg((try_divide(F.sum("cents"), F.sum("drawn")) / 100).alias("mean"))
    )


def retention_uplift_interval(
    orders: DataFrame,
    lift: Decimal = DEFAULT_LIFT,
    num_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the retention uplift with its bootstrap standard error and 95% percentile interval.

    Uses the Poisson bootstrap: each customer gets a Poisson(1) weight in each resample, which needs
    no coordination between tasks. A tier of k customers with equal revenue takes a single
    Poisson(k) draw, so the number of draws scales with distinct revenue values, not customers.
    """
    revenue = col("revenue")
    customers = col("customers")
    tiers = (
        roll_up(orders, "customer_id")
        .groupBy(when(has_reordered(), revenue).alias("revenue"))
        .agg(count("*").alias("customers"))
    )
    bootstrap_stats = _resampled_means(
        filter_not_null(tiers, "revenue"), num_resamples, seed
    ).agg(
        stddev("mean").alias("standard_error"),
        percentile("mean", 0.025).alias("lower_bound"),
        percentile("mean", 0.975).alias("upper_bound"),
    )
    repeat_buyer_count = F.sum(when(revenue.isNotNull(), customers))
    estimate = revenue_uplift(
        lift, F.sum(customers), total(revenue * customers), repeat_buyer_count
    )
    base = col("base")
    return bootstrap_stats.withColumn(
        "base", global_aggregates(tiers, buyers=F.sum(customers), gain=estimate)
    ).select(
        base.gain.alias("revenue_uplift"),
        *(
            (col(name) * base.buyers * float(lift)).alias(name)
            for name in bootstrap_stats.columns
        ),
    )
