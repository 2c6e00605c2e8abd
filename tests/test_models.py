"""Tests for the models using holdout accuracy, exhaustive search and injected anomalies."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import at, create_df, update
from tickwire.definitions import expand_sql
from tickwire.models import anomalies, failures, queries, workloads
from tickwire.storage.tables import BatchTable

POINTS_SCHEMA = "app_id string, executor_id string, mean_heap double, log_task double, log_rows double"


def cluster(spark, points, path) -> list[dict]:
    rows = [
        {"app_id": "a", "executor_id": str(n), **dict(zip(workloads.FEATURES, point))}
        for n, point in points
    ]
    return collect_rows(
        workloads.cluster_workloads(create_df(spark, POINTS_SCHEMA, rows), str(path))
    )


def standardise(rows: list[dict]) -> np.ndarray:
    points = np.array([[row[name] for name in workloads.FEATURES] for row in rows])
    return (points - points.mean(axis=0)) / points.std(axis=0)


def centroid_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return np.linalg.norm(points - [centroids[label] for label in labels], axis=1)


def test_workload_features_and_distances(spark, data_dirs):
    rows = collect_rows(queries.executor_clusters(spark, data_dirs["fleet"]))
    features_sql = """
        FROM (SELECT app_id, executor_id,
                     avg(double_value) FILTER (tag = 'gauge jvm.heap.usage' AND isfinite(double_value)) AS mean_heap,
                     ln(1 + avg(long_value) FILTER (tag = 'timer executor.taskRunTime' AND long_value >= 0))
                         AS log_task,
                     ln(1 + avg(long_value) FILTER (tag = 'counter executor.rowsScanned' AND long_value >= 0))
                         AS log_rows
              FROM (SELECT *, kind || ' ' || metric AS tag FROM {{identified_updates}} WHERE prefixed) GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL"""
    labels = np.array([row.pop("cluster_id") for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert [row.pop("distance") for row in rows] == pytest.approx(
        centroid_distances(standardise(rows), labels)
    )
    assert_same_rows(rows, run_sql(expand_sql(features_sql), data_dirs["fleet"]))


def test_clustering_is_near_optimal_and_independent_of_row_order(spark, tmp_path):
    points = list(enumerate(np.random.default_rng(1).random((8, 3)).tolist()))
    rows = cluster(spark, points, tmp_path)
    scaled = standardise(rows)
    min_cost = min(
        sum(centroid_distances(scaled, np.array([0, *labels])) ** 2)
        for labels in itertools.product(range(4), repeat=7)
    )
    assert sum(row["distance"] ** 2 for row in rows) <= 1.2 * min_cost
    assert_same_rows(cluster(spark, points[::-1], tmp_path), rows)
    assert (
        BatchTable(spark, str(tmp_path), workloads.MODEL_SCHEMA).read([0]).count() == 4
    )


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    rows = cluster(
        spark, enumerate([(0.1, 1.0, 2.0)] * 3 + [(0.1, 5.0, 2.0)]), tmp_path
    )
    assert len({row["cluster_id"] for row in rows}) == 2
    assert [row["distance"] for row in rows] == pytest.approx([0] * 4)
    assert cluster(spark, [], tmp_path) == []


def test_four_distinct_points_form_four_clusters_even_when_close(spark, tmp_path):
    heap_usages = [0.1] * 3_000 + [0.100001, 0.101, 0.9]
    rows = cluster(
        spark, enumerate((usage, 1.0, 2.0) for usage in heap_usages), tmp_path
    )
    assert (
        len({(row["cluster_id"], row["mean_heap"]) for row in rows})
        == len({row["cluster_id"] for row in rows})
        == 4
    )


def test_predicts_failures_on_held_out_executors(spark, data_dirs):
    result = queries.executor_failure_risk(spark, data_dirs["large"]).toArrow()
    pos_scores, neg_scores = (
        [row["risk"] for row in collect_rows(result) if row["failed"] is label]
        for label in (True, False)
    )
    assert np.mean(np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2 > 0.85
    expected_sql = """
        SELECT exit_id, x.app_id, x.executor_id, count(DISTINCT seq) AS updates, failed
        FROM executor_exits x LEFT JOIN observations o
          ON o.app_id = x.app_id AND o.executor_id = x.executor_id AND ts <= ended_at - INTERVAL 15 SECOND
        WHERE ended_at >= TIMESTAMPTZ '2024-12-31 00:00:00+00' GROUP BY ALL"""
    assert_same_rows(
        result.drop_columns("risk"), run_sql(expected_sql, data_dirs["large"])
    )


@pytest.mark.parametrize(
    "labels", [[True, False, None, False], [False, False, None, False], [None] * 4]
)
def test_scores_every_executor_independently_of_its_label(spark, tmp_path, labels):
    readings = [
        update("gauge", "jvm.heap.usage", 0, usage, executor=str(n))
        for n, usage in enumerate([1e300, 0.2])
    ]
    exits = [
        {
            "exit_id": n,
            "app_id": "a",
            "executor_id": str(n),
            "ended_at": at(15),
            "failed": label,
        }
        for n, label in enumerate(labels)
    ]
    features_df = failures.exit_features(
        create_df(spark, "observations", readings),
        create_df(spark, "executor_exits", exits),
    )
    failures.train_failure_model(features_df, f"{tmp_path}/model")
    both_labels_df = features_df.union(features_df.withColumn("failed", ~col("failed")))
    risks = (
        failures.score_failure_risk(both_labels_df, f"{tmp_path}/model")
        .select("exit_id", "risk")
        .distinct()
        .collect()
    )
    assert len(risks) == 4 and all(0 < row.risk < 1 for row in risks)


def test_injected_anomalies_rank_first(spark):
    rng, rows = random.Random(4), []
    for executor, second in itertools.product(map(str, range(6)), range(0, 1_200, 20)):
        load = rng.gauss(0, 1)
        task_load = load
        scan_load = load + rng.gauss(0, 0.1)
        heap_usage = 0.5 + rng.gauss(0, 0.02)
        queue_length = (
            90_000 if (executor, second) == ("3", 600) else rng.randrange(90, 110)
        )
        if (executor, second) == ("1", 400):
            heap_usage = 0.95
        if (executor, second) == ("2", 800):
            task_load, scan_load = 1.8, -1.8
        rows += [
            update("gauge", "jvm.heap.usage", second, heap_usage, executor=executor),
            update(
                "timer",
                "executor.taskRunTime",
                second,
                int(np.exp(20 + task_load)),
                executor=executor,
            ),
            update(
                "counter",
                "executor.rowsScanned",
                second,
                int(np.exp(10 + scan_load)),
                executor=executor,
            ),
        ]
        rows.append(
            update(
                "histogram", "own.queueLength", second, queue_length, executor=executor
            )
        )
    scores_df = anomalies.score_windows(
        anomalies.window_signals(create_df(spark, "observations", rows))
    )
    ranked = collect_rows(anomalies.rank_anomalies(scores_df).orderBy("place"))
    assert len(ranked) == 6 * 60
    assert [(row["executor_id"], row["window_start"]) for row in ranked[:3]] == [
        ("3", at(600)),
        ("1", at(400)),
        ("2", at(800)),
    ]
    assert [row["signal"] for row in ranked[:2]] == [
        "histogram own.queueLength",
        "gauge jvm.heap.usage",
    ]
    assert abs(ranked[2]["departure"]) < 2.5
