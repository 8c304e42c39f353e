"""Cluster groups into peer sets by the mean and standard deviation of their resolution rate."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import is_plausible_rate
from indicator_mart.functions.numbers import ratio
from indicator_mart.model import RESOLUTION_RATE
from indicator_mart.workspace import materialize

_FEATURES = ("mean_rate", "sd_rate")
_MICROCLUSTERS_PER_CLUSTER = 32
_RESTARTS = 100
_MAX_ITERATIONS = 100


def rate_profiles(facts: DataFrame, min_facts: int = 6) -> DataFrame:
    """Compute the mean and population standard deviation of each group's plausible rates.

    Both use exact decimal sums, so groups with the same values get identical profiles.
    """
    rates = facts.filter(
        (F.col("indicator") == RESOLUTION_RATE) & is_plausible_rate(F.col("value"))
    )
    rate = F.col("value").cast("decimal(6,3)")
    count = F.count("*").cast("decimal(14,0)")
    total = F.sum("value").cast("decimal(18,3)")
    profiles = rates.groupBy("group_id").agg(
        count.alias("count"),
        ratio(total, count).alias("mean_rate"),
        F.sqrt(ratio(count * F.sum(rate * rate) - total * total, count * count)).alias(
            "sd_rate"
        ),
    )
    return profiles.filter(F.col("count") >= min_facts).drop("count")


def cluster_peers(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` label from k-means on the standardized profiles, numbered by ascending mean rate.

    A single k-means run often converges to a poor local optimum, and restarts over all groups are
    expensive. Spark therefore builds microclusters once, and the restarts run only on those.
    """
    profiles = materialize(profiles)
    moments = profiles.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("cluster", F.lit(1))
    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, moments, strict=True)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    kmeans = KMeans(
        k=num_clusters * _MICROCLUSTERS_PER_CLUSTER,
        initSteps=3,
        maxIter=3,
        seed=0,
        predictionCol="patch",
    )
    assignments = kmeans.fit(features_df).transform(features_df)
    microclusters = np.array(
        sorted(
            assignments.groupBy("patch")
            .agg(F.count("*"), *map(F.avg, standardized))
            .collect()
        )
    )
    cluster_lookup = np.zeros(kmeans.getK(), dtype=int)
    cluster_lookup[microclusters[:, 0].astype(int)] = (
        _merge_microclusters(microclusters[:, 2:], microclusters[:, 1], num_clusters)
        + 1
    )
    return assignments.select(
        *profiles.columns,
        F.get(F.lit(cluster_lookup.tolist()), "patch").alias("cluster")
    )


def _merge_microclusters(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return zero-based labels from the best weighted k-means restart, numbered by first centroid coordinate."""
    rng, num_clusters = np.random.default_rng(0), min(num_clusters, len(points))
    runs = [
        _run_kmeans(
            points, weights, _init_centroids(points, weights, num_clusters, rng)
        )
        for _ in range(_RESTARTS)
    ]
    _, centroids, labels = min(runs, key=lambda run: run[0])
    return np.argsort(np.argsort(centroids[:, 0]))[labels]


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct initial centroids with k-means++, favouring points far from those already selected."""
    indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run weighted k-means until labels converge or a cluster would become empty; return (cost, centroids, labels)."""
    nearest = _squared_distances(points, centroids).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = nearest
        membership_weights = np.eye(len(centroids))[labels].T * weights
        centroids = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        if (nearest == labels).all() or len(set(nearest)) < len(centroids):
            break
    return (
        float(weights @ ((points - centroids[labels]) ** 2).sum(axis=1)),
        centroids,
        labels,
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
