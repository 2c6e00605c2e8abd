"""Queries that run the models on a directory of tables. Trained models are saved to a working directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwire.models.anomalies import rank_anomalies, score_windows, window_signals
from tickwire.models.failures import (
    exit_features,
    score_failure_risk,
    train_failure_model,
)
from tickwire.models.workloads import cluster_workloads, workload_features
from tickwire.sources.tables import read_table
from tickwire.storage.folders import materialize, working_folder


def executor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each process to one of four workload clusters."""
    features = workload_features(read_table(spark, data_dir, "observations"))
    return cluster_workloads(features, f"{working_folder(spark, 'workloads')}/model")


def executor_failure_risk(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Predict failure risk for executors that ended at or after `train_before`, training on earlier exits."""
    observations, exits = (
        read_table(spark, data_dir, table)
        for table in ("observations", "executor_exits")
    )
    examples = materialize(exit_features(observations, exits))
    model_path = f"{working_folder(spark, 'failures')}/model"
    is_train = col("ended_at") < train_before
    train_failure_model(examples.filter(is_train), model_path)
    return score_failure_risk(examples.filter(~is_train), model_path)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 20-second process windows within each day by deviation from the process's own and peer baselines."""
    return rank_anomalies(
        score_windows(window_signals(read_table(spark, data_dir, "observations")))
    )
