"""Cardinality and collision analysis for the fleet's metric names and paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    split,
    when,
)

from tickwire.functions.names import (
    path_depth,
    path_prefix,
    sanitize_path,
    snake_case,
    strip_name_prefix,
)
from tickwire.scale.joins import skew_aware_join
from tickwire.schemas import EMITTER_KEY, SERIES_KEY
from tickwire.sources.observations import select_distinct_updates, filter_identified


def segment_dictionary(observations: DataFrame) -> DataFrame:
    """Return each distinct name segment with its `snake_key` and the number of `spellings` that share that key."""
    metrics = (
        filter_identified(observations)
        .select(strip_name_prefix().alias("metric"))
        .distinct()
    )
    segments = metrics.select(
        explode(split("metric", r"\.")).alias("segment")
    ).distinct()
    keyed_segments = segments.withColumn(
        "snake_key", coalesce(snake_case("segment"), lit(""))
    )
    spelling_counts = keyed_segments.groupBy("snake_key").agg(
        count("*").alias("spellings")
    )
    return skew_aware_join(keyed_segments, spelling_counts, ["snake_key"]).select(
        "segment", "snake_key", "spellings"
    )


def metric_tree_rollup(observations: DataFrame) -> DataFrame:
    """Count the updates, series, emitters and direct children under each node of the metric tree.

    Updates are pre-aggregated by series, so each path is computed and exploded into nodes once per series.
    """
    series = (
        select_distinct_updates(observations, None, "kind", "name")
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("updates"))
    )
    paths = series.withColumn("path", sanitize_path(strip_name_prefix()))
    exploded_paths = paths.withColumn(
        "depth", explode(sequence(lit(1), path_depth("path")))
    )
    per_emitter = exploded_paths.groupBy(
        path_prefix("path", "depth").alias("node"), "depth", *EMITTER_KEY
    ).agg(F.sum("updates").alias("updates"), count("*").alias("series"))
    nodes = per_emitter.groupBy("node", "depth").agg(
        F.sum("updates").alias("updates"),
        F.sum("series").alias("series"),
        count("*").alias("emitters"),
    )
    # Emit each node at its own level and at its parent's to count children without a self-join.
    level = col("level")
    is_own_level = col("level") == col("depth")
    exploded_nodes = nodes.withColumn(
        "level", explode(array("depth", col("depth") - 1))
    ).filter(level > 0)
    rollup = exploded_nodes.groupBy(
        path_prefix("node", level).alias("path"), level
    ).agg(
        *(
            F.max(when(is_own_level, col(name))).alias(name)
            for name in ("updates", "series", "emitters")
        ),
        count_if(~is_own_level).alias("children"),
    )
    return rollup.withColumnsRenamed({"path": "node", "level": "depth"})
