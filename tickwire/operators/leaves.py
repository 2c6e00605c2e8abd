"""Flatten snapshots into report tree leaves and resolve path collisions.

Every window here is partitioned by the report key or a finer key, so they all share one shuffle. A report is
the only group that is never split, since it has to fit into a single document anyway.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickwire.functions.json_text import to_embeddable_json
from tickwire.functions.names import (
    is_prefixed,
    path_depth,
    path_prefix,
    sanitize_path,
    strip_name_prefix,
)
from tickwire.functions.numbers import is_finite, narrow_gauge
from tickwire.operators.payloads import FIELDS, PAYLOAD_COLUMNS, convert_units
from tickwire.options import DEFAULT_OPTIONS, ReportOptions
from tickwire.scale.groups import (
    KEY_HASH,
    repartition_by_size,
    window_by,
    with_key_hash,
)
from tickwire.schemas import EMITTER_KEY, KINDS, RATES, REPORT_KEY_COLUMNS, STATISTICS
from tickwire.sources.observations import accepts

REPORT_PARTITION_COLUMNS = [KEY_HASH, *REPORT_KEY_COLUMNS]

# The columns packed into a normalized metric's `figures` array: all payload fields after `count`.
STAT_AND_RATE_COLUMNS = [*STATISTICS, *RATES]

# Optional snapshot column. True if the series is known to have no path collision in any report.
COLLISION_FREE = "unrivalled"

# Optional snapshot column: one string for each of the RATES, rendered in the tree instead of the number in a gap.
RATE_GAPS = "rate_gaps"

# Approximate memory use of a snapshot exploded into leaves, relative to an unexploded one.
LEAVES_WEIGHT = 4


class CollisionSplit(NamedTuple):
    """Snapshots already split by whether their series is COLLISION_FREE."""

    unrivalled: DataFrame
    others: DataFrame


def precedence() -> Column:
    """Return a string sort key for the metric write order: by kind, then by raw name. Null for unknown kinds."""
    rank_cases = " ".join(
        f"WHEN '{kind}' THEN '{rank}'" for rank, kind in enumerate(KINDS)
    )
    return expr(f"concat(CASE kind {rank_cases} END, name)")


def repartition_by_report(snapshots: DataFrame, size: int | None) -> DataFrame:
    """Repartition by report key, with enough partitions for the leaves of about `size` snapshots."""
    return repartition_by_size(
        snapshots, REPORT_KEY_COLUMNS, size and size * LEAVES_WEIGHT
    )


def order_metrics(metrics: DataFrame, size: int | None = None) -> DataFrame:
    """Add `ord`, each metric's 1-based write order within its report. `size` is the estimated total row count."""
    sort_key = precedence()
    row_number = F.row_number().over(
        window_by(*REPORT_KEY_COLUMNS).orderBy(sort_key.asc_nulls_last())
    )
    return repartition_by_report(metrics, size).withColumn(
        "ord", when(sort_key.isNotNull(), row_number)
    )


def with_metric_path(
    df: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add `metric_path`, the metric's path in the tree. Null for unknown kinds and filtered-out metrics."""
    is_included = col("kind").isin(KINDS) & accepts(options.metric_filter)
    with_path = df.withColumn(
        "metric_path", when(is_included, strip_name_prefix(options.blind_prefix))
    )
    return with_path.withColumn("metric_path", sanitize_path("metric_path"))


def normalize_metrics(
    snapshots: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Convert snapshots to their reported values, adding `metric_path` if it is missing.

    A gauge keeps at most one of the three value columns. For other kinds, the count becomes `long_value` and
    the statistics and rates become `figures`. Rows that have an unknown kind or are filtered out remain as
    placeholders with a null `kind`, so that their report is not dropped.
    """
    with_path = (
        snapshots
        if "metric_path" in snapshots.columns
        else with_metric_path(snapshots, options)
    )
    masked = with_path.withColumn("kind", expr("IF(metric_path IS NULL, NULL, kind)"))
    is_non_long_gauge = expr("kind = 'gauge' AND long_value IS NULL")
    return convert_units(masked, options.units).select(
        *REPORT_KEY_COLUMNS,
        "kind",
        "name",
        "metric_path",
        expr(
            "CASE WHEN kind = 'gauge' THEN long_value WHEN kind IS NOT NULL THEN count END AS long_value"
        ),
        when(is_non_long_gauge, narrow_gauge("double_value").cast("double")).alias(
            "double_value"
        ),
        when(is_non_long_gauge & isnull("double_value"), col("json_value")).alias(
            "json_value"
        ),
        when(col("kind").isin(*PAYLOAD_COLUMNS), array(*STAT_AND_RATE_COLUMNS)).alias(
            "figures"
        ),
        *(name for name in (COLLISION_FREE, RATE_GAPS) if name in snapshots.columns),
    )


def explode_leaves(metrics: DataFrame, condition: Column | None = None) -> DataFrame:
    """Explode normalized metrics into one row per leaf, with its `path`. Each metric has exactly one `is_first` leaf.

    Placeholder rows are not exploded. Neither are metrics that fail `condition`, which keep their `figures`.
    """
    slot_by_column = {name: str(slot) for slot, name in enumerate(FIELDS)}
    cases = [
        f"WHEN '{kind}' THEN array({', '.join(slot_by_column[name] for name in names)})"
        for kind, names in PAYLOAD_COLUMNS.items()
    ]
    slots = expr(f"CASE kind {' '.join(cases)} END")
    suffixes = ", ".join(f"'.{field}'" for field in FIELDS.values())
    leaf_exprs = {
        "path": f"IF(slot IS NULL, metric_path, concat(metric_path, get(array({suffixes}), slot)))",
        "is_first": "slot IS NULL OR slot = 0",
        "long_value": "IF(slot > 0, NULL, long_value)",
        "double_value": "IF(slot > 0, get(figures, slot - 1), double_value)",
        "figures": "IF(slot IS NULL, figures, NULL)",
    }
    exploded = metrics.withColumn(
        "slot", explode_outer(slots if condition is None else when(condition, slots))
    )
    return exploded.withColumns(
        {name: expr(sql) for name, sql in leaf_exprs.items()}
    ).drop("slot")


def subtree_key(path: str) -> Column:
    """Return a sort key that places each node immediately before its descendants."""
    return concat(path, lit("."))


def mark_path_collisions(
    metrics: DataFrame, partition_keys: list[str] = REPORT_KEY_COLUMNS
) -> DataFrame:
    """Mark metrics whose path is a duplicate, ancestor or descendant of another with the same `partition_keys`.

    For these few metrics, `contested_from` is the depth of the shallowest metric on their path. Otherwise it is null.
    """
    key = col("_key")
    window = Window.partitionBy(KEY_HASH, *partition_keys).orderBy(key)
    # "/" sorts immediately after ".", so a subtree's keys fall in the range [`path.`, `path/`).
    upper_bound = F.max(concat("metric_path", lit("/"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    root_path = when(key < upper_bound, upper_bound).when(
        lead(key).over(window).startswith(key), col("metric_path")
    )
    keyed = with_key_hash(metrics, partition_keys).withColumn(
        "_key", subtree_key("metric_path")
    )
    return keyed.withColumn("contested_from", path_depth(root_path)).drop("_key")


def assign_series_paths(
    series: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add each series' `metric_path` and flag whether it is COLLISION_FREE across all of its emitter's series."""
    marked = mark_path_collisions(with_metric_path(series, options), EMITTER_KEY)
    return marked.withColumn(COLLISION_FREE, isnull("contested_from")).drop(
        KEY_HASH, "contested_from"
    )


def mark_replaced(leaves: DataFrame) -> DataFrame:
    """Add `replaced_by`: the next `ord` that writes to a leaf's path, an ancestor or a descendant (`below_scalar`).

    To avoid joining leaves to metrics, each colliding leaf is exploded into one row per node on its path that can
    hold a metric. A window over each node then finds the later metrics that end at or below it. A metric is
    represented by its first leaf, which sorts after its other leaves to stay out of their window frames.
    """
    leaf_nodes = leaves.withColumns(
        {"depth": path_depth("path"), "metric_depth": path_depth("metric_path")}
    )
    leaf_nodes = leaf_nodes.withColumn(
        "level", explode_outer(sequence("contested_from", "depth"))
    )
    node_window = Window.partitionBy(
        *REPORT_PARTITION_COLUMNS, path_prefix("path", "level")
    ).orderBy(desc("ord"), "is_first")
    later_window = node_window.rowsBetween(Window.unboundedPreceding, -1)
    leaf_nodes = leaf_nodes.withColumns(
        {
            "ends_here": expr(
                "min(IF(is_first AND level = metric_depth, ord, NULL))"
            ).over(later_window),
            "ends_below": expr(
                "min(IF(is_first AND level < metric_depth, ord, NULL))"
            ).over(later_window),
            "key": subtree_key("path"),
        }
    )
    ord_at_or_above = F.min("ends_here").over(
        Window.partitionBy(*REPORT_PARTITION_COLUMNS, "key", "ord")
    )
    return (
        leaf_nodes.withColumn("replaced_by", least(ord_at_or_above, "ends_below"))
        .filter("level IS NULL OR level = depth")
        .withColumn("below_scalar", expr("(replaced_by = ends_below) IS TRUE"))
        .drop("level", "metric_depth", "ends_here", "ends_below")
    )


def _build_marked_leaves(
    snapshots: DataFrame, options: ReportOptions, size: int | None = None
) -> DataFrame:
    size = snapshots.count() if size is None else size
    return mark_replaced(
        explode_leaves(
            mark_path_collisions(
                order_metrics(normalize_metrics(snapshots, options), size)
            )
        )
    )


def resolve_collisions(
    snapshots: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    size: int | None = None,
) -> DataFrame:
    """Return each leaf of deduplicated snapshots with its `fate`: `replaced` by a later metric, `empty`, or `kept`.

    A leaf is empty unless it has a non-null value that JSON can represent. `size` is the estimated number of
    snapshots; omitting it triggers an eager count.
    """
    has_value = (
        isnotnull("long_value")
        | is_finite("double_value")
        | isnotnull(to_embeddable_json("json_value"))
    )
    status = (
        when(isnotnull("replaced_by"), "replaced")
        .when(has_value, "kept")
        .otherwise("empty")
    )
    return (
        _build_marked_leaves(snapshots, options, size)
        .filter("ord IS NOT NULL")
        .withColumn("fate", status)
    )


def audit_reports(
    snapshots: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    size: int | None = None,
) -> DataFrame:
    """Count strict reporting violations per report; `passes` is true if there are none.

    See `resolve_collisions` for `size`.
    """
    counts = (
        _build_marked_leaves(snapshots, options, size)
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            count_if(expr("is_first AND ord IS NOT NULL")).alias("metrics"),
            count_if(expr("is_first AND ord IS NOT NULL") & ~is_prefixed()).alias(
                "unprefixed"
            ),
            count_if("below_scalar").alias("below_scalar"),
            count_if(isnull("replaced_by") & ~is_finite("double_value")).alias(
                "non_finite"
            ),
        )
    )
    return counts.withColumn(
        "passes", expr("unprefixed + below_scalar + non_finite = 0")
    )
