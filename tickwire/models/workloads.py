"""Cluster workloads with k-means on heap usage, task duration and scan size."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    count,
    get,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickwire.analytics.fleet import extract_health_metrics
from tickwire.functions.numbers import widen_integer
from tickwire.models.training import repartition_deterministically
from tickwire.scale.threads import run_concurrently
from tickwire.schemas import EMITTER_KEY
from tickwire.storage.folders import materialize
from tickwire.storage.tables import BatchTable

FEATURES = ["mean_heap", "log_task", "log_rows"]

# One row per cluster. Arrays are in FEATURES order, and the centroid is in standardised units.
MODEL_SCHEMA = "cluster_id int, size bigint, centre array<double>, means array<double>, deviations array<double>"


def workload_features(observations: DataFrame) -> DataFrame:
    """Compute the three clustering features per process, dropping processes that are missing any of them."""

    def log_mean(col_name: str) -> Column:
        value = when(F.col(col_name) >= 0, widen_integer(col_name))
        return log1p(try_divide(F.sum(value).cast("double"), count(value)))

    metrics = extract_health_metrics(observations).dropna(
        "all", subset=["heap", "task", "rows"]
    )
    features = metrics.groupBy(*EMITTER_KEY).agg(
        avg("heap").alias("mean_heap"),
        log_mean("task").alias("log_task"),
        log_mean("rows").alias("log_rows"),
    )
    return features.dropna()


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Fit with several seeds concurrently and return the lowest-cost model, as k-means only finds a local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(num_restarts))
    )
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def _fill_empty_clusters(
    assignments: DataFrame, scaled_cols: list[Column], num_clusters: int
) -> DataFrame:
    """Fill each empty cluster with the point farthest from its centroid, while any cluster has two distinct points."""
    point = array(*scaled_cols)
    while True:
        stats = (
            assignments.groupBy("cluster_id")
            .agg(F.min(point) < F.max(point), *map(avg, scaled_cols))
            .collect()
        )
        empty_clusters = set(range(num_clusters)) - {
            cluster_id for cluster_id, *_ in stats
        }
        squared_distances = [
            when(
                F.col("cluster_id") == cluster_id,
                sum((col - mean) ** 2 for col, mean in zip(scaled_cols, centroid)),
            )
            for cluster_id, has_distinct_points, *centroid in stats
            if has_distinct_points
        ]
        if not empty_clusters or not squared_distances:
            return assignments
        _, farthest_point = assignments.agg(
            F.max(struct(coalesce(*squared_distances), point))
        ).first()[0]
        new_cluster_id = when(
            point == lit(farthest_point), min(empty_clusters)
        ).otherwise(F.col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", new_cluster_id)


def cluster_workloads(
    features: DataFrame, model_path: str, num_clusters: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Return each process's `cluster_id` and its `distance` to the centroid in standardised feature space.

    The scaling parameters and centroids are appended as a new batch to the table at `model_path`.
    """
    features = materialize(features)
    num_rows, means, stddevs = features.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if not num_rows:
        return features.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    scaled_cols = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 * abs(mean) else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    points = repartition_deterministically(
        features.withColumn("features", array_to_vector(array(*scaled_cols))),
        EMITTER_KEY,
        num_rows,
    )
    assignments = _fill_empty_clusters(
        _fit_best_kmeans(points, num_clusters, num_restarts).transform(points),
        scaled_cols,
        num_clusters,
    )

    model_table = BatchTable(features.sparkSession, model_path, MODEL_SCHEMA)
    version = model_table.append(
        assignments.groupBy("cluster_id")
        .agg(count("*").alias("size"), array(*map(avg, scaled_cols)).alias("centre"))
        .withColumns({"means": lit(means), "deviations": lit(stddevs)})
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    centroids = broadcast(model_table.read([version]).select("cluster_id", "centre"))
    squared_diffs = [
        F.pow(col - get("centre", i), 2) for i, col in enumerate(scaled_cols)
    ]
    distance = sqrt(sum(squared_diffs[1:], squared_diffs[0])).alias("distance")
    return assignments.join(centroids, "cluster_id").select(
        *EMITTER_KEY, *FEATURES, "cluster_id", distance
    )
