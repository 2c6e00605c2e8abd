"""Flattening, schema profiling and metric extraction for JSON reports received by a log collector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    length,
    struct,
    substr,
    when,
)

from tickwire.functions.clock import utc_day
from tickwire.functions.json_tree import tree_nodes
from tickwire.functions.names import path_prefix
from tickwire.operators.payloads import FIELDS
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.threads import ensure_min_partitions
from tickwire.schemas import RATES, REPORT_KEY_COLUMNS, STATISTICS
from tickwire.sources.received import validate_received_lines
from tickwire.storage.folders import materialize

# Maps each JSON type to the name of its count column.
TYPE_COUNTS = {
    "object": "objects",
    "number": "numbers",
    "string": "strings",
    "boolean": "booleans",
    "array": "arrays",
}


def flatten_reports(lines_df: DataFrame) -> DataFrame:
    """Flatten each line's metrics tree into one row per leaf. Lines without a tree produce no rows."""
    return (
        ensure_min_partitions(lines_df)
        .select("line_id", inline(tree_nodes("body")))
        .drop("array_value")
    )


def _typed_fields(lines_df: DataFrame) -> DataFrame:
    nodes_df = ensure_min_partitions(lines_df).select(
        "line_id", "received_at", inline(tree_nodes("body", with_objects=True))
    )
    return nodes_df.filter(col("value_type") != "null").select(
        "line_id", "received_at", "path", "value_type"
    )


def field_catalog(lines_df: DataFrame) -> DataFrame:
    """Count occurrences of each JSON type per field path and flag paths with conflicting types."""
    type_counts = {
        name: count_if(col("value_type") == json_type)
        for json_type, name in TYPE_COUNTS.items()
    }
    return (
        _typed_fields(lines_df)
        .groupBy("path")
        .agg(
            *(count.alias(name) for name, count in type_counts.items()),
            (greatest(*type_counts.values()) < F.count("*")).alias("has_conflict"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def index_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find values whose type differs from the first type seen for their path on the same UTC `day`.

    A daily search index maps a field's type from the first document that contains it (line `mapped_by`) and
    rejects documents that conflict with the mapping. Each row identifies such a document and the conflicting path.
    """
    field_keys = ["day", "path"]
    fields_df = materialize(_typed_fields(lines_df)).withColumn(
        "day", utc_day("received_at")
    )
    field_types_df = fields_df.groupBy(*field_keys).agg(
        F.min(struct("received_at", "line_id", "value_type")).alias("first"),
        expr("min(value_type) != max(value_type) AS varies"),
    )
    mixed_types_df = field_types_df.filter("varies").selectExpr(
        *field_keys, "first.value_type AS mapped_type", "first.line_id AS mapped_by"
    )
    conflicts_df = skew_aware_join(fields_df, mixed_types_df, field_keys).filter(
        "value_type != mapped_type"
    )
    return conflicts_df.select(
        "line_id", *field_keys, "value_type", "mapped_type", "mapped_by"
    )


def restore_payloads(lines_df: DataFrame) -> DataFrame:
    """Parse the histograms, meters and timers in each valid line into typed rows, keeping the document's units.

    Documents don't include the metric kind, so it is inferred: an object with `percentile.95th` is a histogram,
    one with `rate.1m` is a meter, and one with both is a timer.
    """
    valid_df = validate_received_lines(ensure_min_partitions(lines_df)).filter(
        col("reason").isNull()
    )
    numeric_df = valid_df.select(
        "line_id", *REPORT_KEY_COLUMNS, inline(tree_nodes("body"))
    ).filter(col("value_type") == "number")
    # A field is nested one or two levels below its metric. Only its siblings determine which, so try both depths.
    fields_df = (
        numeric_df.withColumn(
            "level", explode(array(col("depth") - 1, col("depth") - 2))
        )
        .withColumn("metric_path", path_prefix("path", "level"))
        .withColumn("field", substr("path", length("metric_path") + 2))
        .filter((col("level") > 0) & col("field").isin(*FIELDS.values()))
    )
    metric_keys = ["line_id", *REPORT_KEY_COLUMNS, "metric_path"]
    candidates_df = fields_df.groupBy(*metric_keys).agg(
        *(
            F.max(when(col("field") == field, col("number_value"))).alias(name)
            for name, field in FIELDS.items()
        )
    )
    has_statistics = isnotnull("p95")
    has_rates = isnotnull("m1_rate")
    return candidates_df.filter(has_statistics | has_rates).select(
        *metric_keys,
        when(~has_rates, "histogram")
        .when(~has_statistics, "meter")
        .otherwise("timer")
        .alias("kind"),
        col("count").try_cast("bigint"),
        *(when(has_statistics, col(name)).alias(name) for name in STATISTICS),
        *(when(has_rates, col(name)).alias(name) for name in RATES),
    )
