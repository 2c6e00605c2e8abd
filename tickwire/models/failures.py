"""Predict executor failure risk with logistic regression on heap and garbage collection metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tickwire.analytics.fleet import gc_time_ratio, extract_health_metrics
from tickwire.functions.clock import add_seconds
from tickwire.models.training import repartition_deterministically
from tickwire.scale.joins import skew_aware_join
from tickwire.schemas import EMITTER_KEY

FEATURES = ["heap_peak", "heap_last", "heap_rise", "heap_spread", "gc_share"]


def _clip_fraction(value: Column) -> Column:
    """Clip a value to [-1, 1]. All features are fractions, and clipping keeps an outlier from distorting the model."""
    return when(value > 1, 1.0).when(value < -1, -1.0).otherwise(F.round(value, 9))


def exit_features(
    observations: DataFrame, exits: DataFrame, lead_seconds: int = 15
) -> DataFrame:
    """Add features and an `updates` count to each exit, using only updates from at least `lead_seconds` before it."""
    joined = skew_aware_join(
        extract_health_metrics(observations),
        exits.select(*EMITTER_KEY, "exit_id", "ended_at"),
        EMITTER_KEY,
    )
    before_cutoff = joined.filter(col("ts") <= add_seconds("ended_at", -lead_seconds))
    heap_reading = when(col("heap").isNotNull(), struct("ts", "seq", "heap"))
    first_heap = F.min(heap_reading)["heap"]
    last_heap = F.max(heap_reading)["heap"]
    feature_exprs = [
        F.max("heap"),
        last_heap,
        last_heap - first_heap,
        stddev_pop("heap"),
        gc_time_ratio(),
    ]
    features = before_cutoff.groupBy("exit_id").agg(
        count("*").alias("updates"),
        *(
            _clip_fraction(expr).alias(name)
            for name, expr in zip(FEATURES, feature_exprs)
        ),
    )
    return exits.join(features, "exit_id", "left").fillna({"updates": 0})


def train_failure_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model on the labelled rows of `exit_features` and save it to a new path.

    Missing features are imputed with the mean. Unless both classes are present, the model is a smoothed base rate.
    """
    labelled = examples.filter(col("failed").isNotNull()).withColumn(
        "label", col("failed").cast("double")
    )
    num_rows, num_failures, *means = labelled.agg(
        count("*"),
        count_if("failed"),
        *(F.round(zeroifnull(avg(name)), 9) for name in FEATURES),
    ).first()
    if 0 < num_failures < num_rows:
        impute_sql = ", ".join(
            f"coalesce({name}, {mean}D) AS known_{name}"
            for name, mean in zip(FEATURES, means)
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"known_{name}" for name in FEATURES], outputCol="features"
            ),
            LogisticRegression(regParam=0.02, tol=1e-5),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {(num_failures + 1) / (num_rows + 2)}D AS base_rate FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(
        repartition_deterministically(labelled, ["exit_id"], num_rows)
    ).save(model_path)


def score_failure_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict the failure `risk` for each row of `exit_features` using the saved model."""
    scored = PipelineModel.load(model_path).transform(examples)
    risk = (
        col("base_rate")
        if "base_rate" in scored.columns
        else vector_to_array(col("probability"))[1]
    )
    return scored.select(
        "exit_id", *EMITTER_KEY, "updates", "failed", F.round(risk, 9).alias("risk")
    )
