"""Cluster links by behavior so that each cluster can have its own controller settings."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.operators.links import deduplicate_probes
from logferry.sources.store import Step
from logferry.sources.tables import Tables

FEATURES = ("mean_log_mbps", "sd_log_mbps", "failure_share")

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3  # In standard deviations.
_ROUNDING_DIGITS = (
    9  # Float sums vary slightly between runs, which must not change assignments.
)


def build_link_profiles(probes: DataFrame, min_valid_probes: int = 20) -> DataFrame:
    """Compute the speed, variability and failure rate of each link with enough valid probes."""
    log_mbps = F.log("mbps")
    by_link = deduplicate_probes(probes).groupBy("link_id")
    profiles = by_link.agg(
        F.avg(log_mbps).alias("mean_log_mbps"),
        F.stddev_pop(log_mbps).alias("sd_log_mbps"),
        (F.count_if(F.col("mbps").isNull()) / F.count("*")).alias("failure_share"),
        F.count("mbps").alias("n_valid"),
    )
    return profiles.filter(F.col("n_valid") >= min_valid_probes).drop("n_valid")


def assign_clusters(
    profiles: DataFrame, n_clusters: int = 4, n_runs: int = 3
) -> DataFrame:
    """Add `cluster_no` using the best of `n_runs` k-means runs on the standardized features."""
    n_links, *moments = profiles.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if n_links < 2:
        return profiles.withColumn("cluster_no", F.lit(0))

    standardized = (
        (
            F.round((F.col(name) - mean) / stddev, _ROUNDING_DIGITS)
            if stddev > 10**-_ROUNDING_DIGITS
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    points = profiles.withColumn("point", F.array(*standardized))
    run_points = points.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1)))
    )
    centroids = _run_kmeans(run_points, _init_centroids(run_points, n_clusters, n_runs))
    return points.withColumn(
        "cluster_no", _nearest_centroid(F.lit(centroids))["cluster_no"]
    ).drop("point")


def _nearest_centroid(centroids: Column) -> Column:
    """Return the squared `distance` and `cluster_no` of the centroid nearest to `point`."""

    def compute_distance(centroid: Column, cluster_no: Column) -> Column:
        squared_diffs = (
            (F.col("point")[n] - centroid[n]) ** 2 for n in range(len(FEATURES))
        )
        return F.struct(
            sum(squared_diffs).alias("distance"), cluster_no.alias("cluster_no")
        )

    return F.array_min(F.transform(centroids, compute_distance))


def _init_centroids(
    run_points: DataFrame, n_clusters: int, n_runs: int
) -> list[list[list[float]]]:
    """Initialize each run with k-means++, sampling by hash so that partitioning has no effect."""
    centroids = [[] for _ in range(n_runs)]
    for cluster_no in range(n_clusters):
        row_hash = F.xxhash64("link_id", "start", F.lit(cluster_no))
        uniform = (F.pmod(row_hash, F.lit(2**52)) + 0.5) / 2**52
        weight = (
            _nearest_centroid(F.lit(centroids)[F.col("start")])["distance"]
            if cluster_no
            else F.lit(1.0)
        )
        sampled_point = F.max_by("point", F.struct(weight / -F.log(uniform), "link_id"))
        for run_no, point in run_points.groupBy("start").agg(sampled_point).collect():
            centroids[run_no].append(point)
    return centroids


def _run_kmeans(
    run_points: DataFrame, centroids: list[list[list[float]]]
) -> list[list[float]]:
    """Iterate all k-means runs until convergence and return the lowest-cost run's centroids."""
    means = F.array(
        *(
            F.round(F.avg(F.col("point")[n]), _ROUNDING_DIGITS)
            for n in range(len(FEATURES))
        )
    )
    for _ in range(_MAX_ITERATIONS):
        assignments = run_points.withColumn(
            "nearest", _nearest_centroid(F.lit(centroids)[F.col("start")])
        )
        by_cluster = assignments.groupBy("start", "nearest.cluster_no")
        clusters = by_cluster.agg(means, F.sum("nearest.distance"))
        costs, max_shift = [0.0] * len(centroids), 0.0
        for run_no, cluster_no, mean, cost in sorted(clusters.collect()):
            max_shift = max(max_shift, math.dist(mean, centroids[run_no][cluster_no]))
            centroids[run_no][cluster_no] = mean
            costs[run_no] += cost
        if max_shift < _CONVERGENCE_TOLERANCE:
            break
    return next(
        run_centroids
        for run_centroids, cost in zip(centroids, costs)
        if math.isclose(cost, min(costs))
    )


def cluster_links(tables: Tables, step: Step, n_clusters: int = 4) -> DataFrame:
    """Return each link's profile and cluster. Write cluster sizes and means to `link_clusters`."""
    profiles = step.write("link_profiles", build_link_profiles(tables.link_probes))
    assignments = assign_clusters(profiles, n_clusters)
    means = (F.avg(name).alias(name) for name in FEATURES)
    clusters = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("n_links"), *means
    )
    step.write("link_clusters", clusters)
    return assignments
