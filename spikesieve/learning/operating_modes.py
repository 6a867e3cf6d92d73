"""Unsupervised clustering of per-minute facts into operating modes."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    zeroifnull,
)

from spikesieve.functions.measures import sample_stddev
from spikesieve.schemas import FACT_MEASURES
from spikesieve.session import cached
from spikesieve.sources.tables import replace_table

_MAX_ITERATIONS = 100
# K-means has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01
# Centroids are then refined until another iteration would reduce inertia by at most this fraction.
_MIN_GAIN = 0.005


def cluster_facts(
    facts: DataFrame, target: str, modes: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each fact with all four measures to the nearest of ``modes`` k-means centroids.

    Measures are standardised first. The centroids are written to ``target`` in the original units.
    """
    values = [col(name).cast("double") for name in FACT_MEASURES]
    complete_df = facts.dropna(subset=list(FACT_MEASURES))
    means, stddevs = complete_df.agg(
        array(*(zeroifnull(avg(value)) for value in values)),
        array(*(zeroifnull(sample_stddev(value)) for value in values)),
    ).first()
    standardised = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(values, means, stddevs)
    )
    points_df = complete_df.select(
        "metric_pk", "machine_id", array(*standardised).alias("point")
    )

    centroids = np.zeros((1, len(values)))
    if any(stddevs):
        with cached(points_df.select("point")) as train_df:
            centroids = _settle(train_df, _fit_kmeans(train_df, modes, seed))
    unscaled_centroids = (centroids * stddevs + means).tolist()
    rows = [(mode_id, *centroid) for mode_id, centroid in enumerate(unscaled_centroids)]
    schema = ", ".join(["mode_id int", *(f"{name} double" for name in FACT_MEASURES)])
    replace_table(facts.sparkSession.createDataFrame(rows, schema), target)

    return _with_nearest_centroid(points_df, centroids).drop("point")


def _with_nearest_centroid(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    min_distance = array_min("distances")
    return points_df.withColumn(
        "distances", array(*map(_squared_distance, centroids))
    ).select(
        *points_df.columns,
        (array_position("distances", min_distance) - 1).cast("int").alias("mode_id"),
        min_distance.alias("squared_distance"),
    )


def _fit_kmeans(points_df: DataFrame, k: int, seed: int) -> np.ndarray:
    # An extreme outlier can consume a whole initialisation step, so run one step per cluster.
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    features_df = points_df.select(array_to_vector("point").alias("features"))
    return np.array(kmeans.fit(features_df).clusterCenters())


def _settle(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Refine centroids with Lloyd's algorithm until convergence, then sort them by mean voltage."""
    means = array(*(avg(col("point")[axis]) for axis in range(centroids.shape[1])))
    while True:
        grouped = _with_nearest_centroid(points_df, centroids).groupBy("mode_id")
        cluster_stats = grouped.agg(
            means, count("*"), F.sum("squared_distance")
        ).collect()
        new_centroids = centroids.copy()
        gain = 0.0
        inertia = 0.0
        for mode_id, mean, size, cluster_inertia in cluster_stats:
            new_centroids[mode_id] = mean
            gain += size * np.sum((new_centroids[mode_id] - centroids[mode_id]) ** 2)
            inertia += cluster_inertia
        if gain <= _MIN_GAIN * inertia or np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-12
        ):
            return np.array(sorted(map(tuple, centroids)))
        centroids = new_centroids


def _squared_distance(centre: np.ndarray) -> Column:
    deltas = [
        col("point")[axis] - coordinate
        for axis, coordinate in enumerate(centre.tolist())
    ]
    return sum(delta * delta for delta in deltas)
