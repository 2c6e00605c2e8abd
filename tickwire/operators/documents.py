"""Build JSON report documents from snapshots and parse them back into rows.

{"hostName": ..., "application": {"name": ..., "id": ...}, "executor": {"id": ...},
 "date": "2024-12-30T01:02:03.456+0000", "metrics": {...}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    from_json,
    inline,
    inline_outer,
    instr,
    lit,
    posexplode,
    rtrim,
    struct,
    substr,
    to_json,
    when,
)

from tickwire.functions.clock import HOUR, format_report_date, parse_report_date
from tickwire.functions.json_text import count_leaves
from tickwire.functions.json_tree import tree_nodes
from tickwire.functions.numbers import ColumnOrName
from tickwire.operators.identity import attach_identity
from tickwire.operators.leaves import CollisionSplit
from tickwire.operators.trees import nest_metrics
from tickwire.options import DEFAULT_OPTIONS, ReportOptions
from tickwire.scale.groups import repartition_by_size
from tickwire.scale.sliced import min_agg, sliced_window, time_slice
from tickwire.schemas import EMITTER_KEY, REPORT_KEY_COLUMNS
from tickwire.storage.folders import materialize

ENVELOPE_SCHEMA = "hostName string, application struct<name: string, id: string>, executor struct<id: string>, date string"

# Maps each summary column to its path in the document's metrics tree.
SUMMARY_METRICS = {
    "heap_usage": "jvm.heap.usage",
    "rows_scanned": "executor.rows_scanned",
    "task_p95": "executor.task_run_time.percentile.95th",
    "fetch_rate": "shuffle_io.bytes_fetched.rate.1m",
}
_SUMMARY_METRICS_SCHEMA = """struct<
    jvm: struct<heap: struct<usage: double>>,
    executor: struct<rows_scanned: double, task_run_time: struct<percentile: struct<`95th`: double>>>,
    shuffle_io: struct<bytes_fetched: struct<rate: struct<`1m`: double>>>
>"""

_METRICS_KEY = ',"metrics":'


def encode_document(
    metrics: ColumnOrName, options: ReportOptions = DEFAULT_OPTIONS
) -> Column:
    """Wrap the `metrics` JSON in a single-line envelope built from the row's report key, `host` and `app_name`."""
    envelope = struct(
        col("host").alias("hostName"),
        struct(col("app_name").alias("name"), col("app_id").alias("id")).alias(
            "application"
        ),
        struct(col("executor_id").alias("id")).alias("executor"),
        format_report_date("report_ts", options.zone, options.week_year).alias("date"),
    )
    json_prefix = rtrim(to_json(envelope, {"ignoreNullFields": "true"}), lit("}"))
    return concat(json_prefix, lit(_METRICS_KEY), metrics, lit("}"))


def _add_placeholder_rows(
    snapshots: DataFrame | CollisionSplit, report_keys: DataFrame
) -> DataFrame | CollisionSplit:
    if isinstance(snapshots, CollisionSplit):
        return snapshots._replace(
            others=_add_placeholder_rows(snapshots.others, report_keys)
        )
    return snapshots.unionByName(report_keys, allowMissingColumns=True)


def build_reports(
    snapshots: DataFrame | CollisionSplit,
    emitters: DataFrame | None,
    options: ReportOptions = DEFAULT_OPTIONS,
    report_keys: DataFrame | None = None,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Build the key and `json` document of every report from roughly `estimated_rows` deduplicated snapshots.

    Callers that already applied the metric filter pass the keys of all expected reports as `report_keys`, so reports
    whose snapshots were all filtered out are still emitted. If `estimated_rows` is also given, hosts and application
    names are looked up through those keys, which avoids shuffling the built trees.
    """
    if report_keys is not None and options.metric_filter is not None:
        snapshots = _add_placeholder_rows(
            snapshots, report_keys.select(*REPORT_KEY_COLUMNS)
        )
    trees = nest_metrics(snapshots, options, estimated_rows)
    if report_keys is None or estimated_rows is None or emitters is None:
        trees = attach_identity(trees, emitters)
    else:
        identities = repartition_by_size(
            attach_identity(report_keys.select(*REPORT_KEY_COLUMNS), emitters),
            REPORT_KEY_COLUMNS,
            estimated_rows,
        ).distinct()
        trees = trees.join(identities.hint("shuffle_hash"), REPORT_KEY_COLUMNS, "left")
    return trees.select(
        *REPORT_KEY_COLUMNS, encode_document("metrics", options).alias("json")
    )


def leaf_count(document: ColumnOrName) -> Column:
    """Count the leaves under `metrics` in a document produced by `encode_document`."""
    return count_leaves(substr(document, instr(document, _METRICS_KEY)))


def with_envelope(
    documents: DataFrame, *passthrough_cols: str, **extra_fields: str
) -> DataFrame:
    """Parse the ids, `report_date`, `host` and `app_name` from each document, keeping `json` and `passthrough_cols`.

    `extra_fields` maps field names to SQL types, and is parsed in the same pass. Type mismatches yield null.
    """
    schema = ", ".join(
        [
            ENVELOPE_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in extra_fields.items()),
        ]
    )
    parsed = from_json("json", schema, {"allowNonNumericNumbers": "false"})
    return documents.select(
        "json", *passthrough_cols, inline(array(parsed))
    ).selectExpr(
        "application.id AS app_id",
        "executor.id AS executor_id",
        "date AS report_date",
        "hostName AS host",
        "application.name AS app_name",
        "json",
        *passthrough_cols,
        *extra_fields,
    )


def document_values(documents: DataFrame) -> DataFrame:
    """Flatten each `json` document to one row per value, with its envelope. An empty tree yields one `empty` row."""
    values = with_envelope(documents).select("*", inline_outer(tree_nodes("json")))
    return values.drop("json", "depth", "array_value").fillna(
        {"path": "", "value_type": "empty"}
    )


def document_summaries(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per `json` document with its envelope, leaf count, summary metrics and `passthrough_cols`."""
    return with_envelope(
        documents, *passthrough_cols, metrics=_SUMMARY_METRICS_SCHEMA
    ).select(
        *EMITTER_KEY,
        parse_report_date("report_date").alias("report_ts"),
        *passthrough_cols,
        "host",
        "app_name",
        leaf_count("json").alias("leaf_count"),
        *(col(f"metrics.{path}").alias(name) for name, path in SUMMARY_METRICS.items()),
        "json",
    )


def changed_leaves(reports: DataFrame) -> DataFrame:
    """Return the leaves that were `added`, `removed` or `changed` between consecutive reports of each emitter.

    Reports are deduplicated first. Each document is parsed once, and only the report keys are sorted. A document's
    leaves are then shuffled as a single row to each of two comparisons: its own and its successor's.
    """
    parsed = reports.distinct().select(
        "report_id", *REPORT_KEY_COLUMNS, tree_nodes("json").alias("nodes")
    )
    parsed = materialize(parsed).filter(col("nodes").isNotNull())
    report_keys = parsed.drop("nodes").withColumn(
        "place", struct("report_ts", "report_id")
    )
    successors = sliced_window(
        report_keys,
        EMITTER_KEY,
        -time_slice("report_ts", HOUR),
        [desc("place")],
        preceding={"next": min_agg("place")},
    ).select("report_id", col("next.report_id").alias("next_id"))
    diff_inputs = (
        parsed.join(successors, "report_id")
        .select(
            "nodes",
            posexplode(array("report_id", "next_id")).alias("side", "report_id"),
        )
        .filter(col("report_id").isNotNull())
        .repartition("report_id")
    )
    leaves = diff_inputs.select("report_id", "side", inline("nodes"))
    fields = {
        "number": col("number_value"),
        "rest": concat_ws(":", "value_type", "text_value", "array_value"),
    }
    pivoted = leaves.groupBy("report_id", "path").agg(
        *(
            F.max(when(col("side") == side, value)).alias(f"{prefix}_{name}")
            for side, prefix in enumerate(["new", "old"])
            for name, value in fields.items()
        )
    )
    change_type = (
        when(col("old_rest").isNull(), "added")
        .when(col("new_rest").isNull(), "removed")
        .when(expr("old_rest != new_rest OR old_number != new_number"), "changed")
    )
    changes = pivoted.select(
        "report_id",
        "path",
        change_type.alias("change_type"),
        "old_number",
        "new_number",
    )
    return changes.filter(col("change_type").isNotNull())
