"""Each transformation from updates to documents, as a standalone query over a directory of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tickwire.functions import clock, names, numbers, units
from tickwire.operators import documents, identity, leaves, payloads
from tickwire.operators.ticks import forward_fill_ticks, emitter_lifetimes, with_tick
from tickwire.schemas import (
    DISTRIBUTION_KINDS,
    EMITTER_KEY,
    KINDS,
    QUANTILES,
    RATE_KINDS,
    RATES,
    REPORT_KEY_COLUMNS,
    STATISTICS,
    VALUE_COLUMNS,
)
from tickwire.sources import observations
from tickwire.sources.tables import read_table

_SERIES_TICK_KEY = [*EMITTER_KEY, "name", "report_ts"]


def _snapshots(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    df = read_table(spark, data_dir, "snapshots")
    return (df.filter(col("kind").isin(*kinds)) if kinds else df).distinct()


def _read_snapshots_with_count(
    spark: SparkSession, data_dir: str, *kinds: str
) -> tuple[DataFrame, int]:
    """Return distinct snapshots and an estimated count. Repartitioning by report first avoids a second shuffle."""
    df = read_table(spark, data_dir, "snapshots")
    row_count = df.count()
    return (
        leaves.repartition_by_report(
            df.filter(col("kind").isin(*kinds)) if kinds else df, row_count
        ).distinct(),
        row_count,
    )


def _read_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "snapshots").select(*EMITTER_KEY, "name").distinct()
    )


def _read_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "snapshots").select(*REPORT_KEY_COLUMNS).distinct()
    )


def _build_series_states(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    points: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the state of each series of `kind` every 5 seconds, while its emitter sends rows of any kind."""
    identified = observations.filter_identified(
        read_table(spark, data_dir, "observations")
    )
    return forward_fill_ticks(
        points(with_tick(identified.filter(observations.is_update_of(kind)))),
        emitter_lifetimes(identified),
    )


def filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter updates with an example rule: keep all timers, and JVM gauges other than memory pools."""
    kind, name = col("kind"), col("name")
    predicate = (kind == "timer") | (
        (kind == "gauge") & name.contains(".jvm.") & ~name.contains(".pools.")
    )
    accepted = observations.filter_metrics(
        read_table(spark, data_dir, "observations"), predicate
    )
    return accepted.drop("received_at").distinct()


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each update with its emitter's host and application name."""
    updates = (
        read_table(spark, data_dir, "observations")
        .select("seq", *EMITTER_KEY)
        .distinct()
    )
    enriched = identity.attach_identity(
        updates, read_table(spark, data_dir, "emitters")
    )
    return enriched.select("seq", *EMITTER_KEY, "host", "app_name", "registered")


def identity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update with its IDs, parsed from the metric name if one is missing."""
    updates = (
        read_table(spark, data_dir, "observations")
        .select("seq", *EMITTER_KEY, "name")
        .distinct()
    )
    return observations.identity_from_name(updates)


def strip_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the emitter prefix from each name in two ways: only if it matches, and unconditionally by length."""
    stripped = {
        "metric": names.strip_name_prefix(),
        "blind_metric": names.strip_name_prefix(blind=True),
    }
    return _read_metric_names(spark, data_dir).withColumns(stripped)


def split_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name, without its prefix, into path segments with 0-based positions."""
    segments = names.split_path(names.strip_name_prefix())
    return _read_metric_names(spark, data_dir).select(
        "*", posexplode(segments).alias("position", "segment")
    )


def sanitize_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized report tree path of each metric name."""
    paths = strip_name_prefix(spark, data_dir).withColumn(
        "path", names.sanitize_path("metric")
    )
    prefixed = names.is_prefixed().alias("prefixed")
    depth = names.path_depth("path").alias("depth")
    return paths.select(
        *EMITTER_KEY, "name", prefixed, "metric", "path", depth, "blind_metric"
    )


def narrow_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each double-valued gauge alongside the 32-bit value used in reports."""
    gauges = read_table(spark, data_dir, "snapshots").filter(
        "kind = 'gauge' AND double_value IS NOT NULL"
    )
    readings = gauges.select(*REPORT_KEY_COLUMNS, "name", "double_value").distinct()
    return readings.withColumn(
        "narrowed", numbers.narrow_gauge("double_value").cast("double")
    )


def convert_duration(
    spark: SparkSession, data_dir: str, unit: str = "seconds"
) -> DataFrame:
    """Convert the statistics of histogram and timer snapshots to the given time unit."""
    statistics = [units.convert_duration(name, unit).alias(name) for name in STATISTICS]
    return _snapshots(spark, data_dir, *DISTRIBUTION_KINDS).select(
        *REPORT_KEY_COLUMNS, "kind", "name", *statistics
    )


def convert_rate(spark: SparkSession, data_dir: str, unit: str = "hours") -> DataFrame:
    """Convert the rates of meter and timer snapshots to events per `unit`."""
    converted = [units.convert_rate(name, unit).alias(name) for name in RATES]
    return _snapshots(spark, data_dir, *RATE_KINDS).select(
        *REPORT_KEY_COLUMNS, "kind", "name", *converted
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert histograms, meters and timers to milliseconds and events per minute."""
    snapshots = _snapshots(spark, data_dir, *payloads.PAYLOAD_COLUMNS)
    return payloads.convert_units(
        snapshots, units.Units(duration="milliseconds", rate="minutes")
    ).drop(*VALUE_COLUMNS)


def _payload_fields(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    converted = payloads.convert_units(_snapshots(spark, data_dir, kind), units.Units())
    fields = [payloads.FIELDS[name] for name in payloads.PAYLOAD_COLUMNS[kind]]
    flat_columns = [
        col(f"payload.{field}").alias(field.replace(".", "_")) for field in fields
    ]
    return converted.withColumn("payload", payloads.typed_payload(kind)).select(
        *REPORT_KEY_COLUMNS, "name", *flat_columns
    )


def histogram_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 payload fields of each histogram."""
    return _payload_fields(spark, data_dir, "histogram")


def meter_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 payload fields of each meter."""
    return _payload_fields(spark, data_dir, "meter")


def timer_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 payload fields of each timer."""
    return _payload_fields(spark, data_dir, "timer")


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each report's metrics in write order."""
    metrics = read_table(spark, data_dir, "snapshots").filter(col("kind").isin(KINDS))
    return leaves.order_metrics(
        metrics.select(*REPORT_KEY_COLUMNS, "kind", "name").distinct()
    )


def union_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all five metric kinds into one ordered set of leaves per report."""
    metrics = leaves.order_metrics(
        leaves.normalize_metrics(_snapshots(spark, data_dir, *KINDS))
    )
    return leaves.explode_leaves(metrics).select(
        *REPORT_KEY_COLUMNS, "ord", "metric_path", "path", *VALUE_COLUMNS
    )


def resolve_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve metric path collisions and return the outcome for each leaf."""
    snapshots, row_count = _read_snapshots_with_count(spark, data_dir, *KINDS)
    resolved = leaves.resolve_collisions(snapshots, size=row_count)
    return resolved.select(*REPORT_KEY_COLUMNS, "ord", "path", "fate", "replaced_by")


def strict_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each report for data that a strict reporter would drop or corrupt."""
    snapshots, row_count = _read_snapshots_with_count(spark, data_dir)
    return leaves.audit_reports(snapshots, size=row_count)


def format_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's date with both the calendar year and the week-based year."""
    dates = {
        "report_date": clock.format_report_date("report_ts"),
        "week_year_date": clock.format_report_date("report_ts", week_year=True),
    }
    return _read_report_keys(spark, data_dir).withColumns(dates)


def report_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's host, application, date and JSON envelope with an empty metric tree."""
    reports = identity.attach_identity(
        format_report_date(spark, data_dir), read_table(spark, data_dir, "emitters")
    )
    document = documents.encode_document(lit("{}")).alias("json")
    return reports.select(
        *REPORT_KEY_COLUMNS,
        "host",
        "app_name",
        "report_date",
        "week_year_date",
        document,
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each report as one line of JSON."""
    return documents.build_reports(
        _snapshots(spark, data_dir), read_table(spark, data_dir, "emitters")
    )


def changed_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves that changed between each emitter's consecutive completed reports."""
    return documents.changed_leaves(read_table(spark, data_dir, "outbox"))
