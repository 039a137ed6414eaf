"""Behavioural segmentation using k-means on recency, frequency and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tillscope.functions.draws import SEED
from tillscope.operators.customers import recency_frequency_spend
from tillscope.sources.scratch import materialize


def _standardize_features(buyers: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed RFM features, or 0 for a constant feature."""
    log_features = [
        log1p("recency_days"),
        log("order_count"),
        log1p(greatest("revenue", lit(0))),
    ]
    moments = buyers.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(
    buyers: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit up to `k` centroids to the distinct feature vectors, weighted by customer count."""
    points = buyers.groupBy(array(*features).alias("point")).count()
    points = materialize(points.sortWithinPartitions("point"))
    if points.isEmpty():
        return [[0.0] * len(features)]
    # The default solver fails when there are fewer distinct points than centroids.
    k_means = KMeans(
        k=k, seed=seed, weightCol="count", solver="row", maxIter=200, tol=2e-3
    )
    model = k_means.fit(points.withColumn("features", array_to_vector(col("point"))))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def customer_segments(
    orders: DataFrame, as_of: date, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each buyer the `segment` of the nearest centroid, numbered by ascending mean revenue."""
    buyers = materialize(recency_frequency_spend(orders, as_of))
    standardized = buyers.withColumns(dict(zip("xyz", _standardize_features(buyers))))
    features = [col(name) for name in "xyz"]
    distances = array(
        *(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid)
            )
            for centroid in _fit_centroids(standardized, features, k, seed)
        )
    )
    clustered = standardized.withColumn(
        "cluster", array_position(distances, array_min(distances))
    )
    means = clustered.groupBy("cluster").agg(avg("revenue").alias("revenue")).collect()
    ranking = [
        row.cluster for row in sorted(means, key=lambda row: (row.revenue, row.cluster))
    ]
    segment = array_position(lit(ranking).cast("array<bigint>"), col("cluster"))
    return clustered.select(*buyers.columns, segment.cast("int").alias("segment"))
