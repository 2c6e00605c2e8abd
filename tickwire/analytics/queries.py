"""Analytics query entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickwire.analytics import (
    collected,
    feeds,
    fleet,
    gauges,
    heap,
    incidents,
    latency,
    level_shifts,
    naming,
    sketches,
)
from tickwire.sources.tables import read_table
from tickwire.storage.folders import working_folder


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name segment's snake_case key and the number of spellings that map to it."""
    return naming.segment_dictionary(_observations(spark, data_dir))


def metric_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and updates under each node of the fleet's metric tree."""
    return naming.metric_tree_rollup(_observations(spark, data_dir))


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten received documents into path-value rows."""
    return collected.flatten_reports(read_table(spark, data_dir, "received_lines"))


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data types observed at each path in received documents."""
    return collected.field_catalog(read_table(spark, data_dir, "received_lines"))


def index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find received documents that a daily search index would reject, with the rejection reason."""
    return collected.index_conflicts(read_table(spark, data_dir, "received_lines"))


def restore_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the histograms, meters and timers in received documents into typed rows."""
    return collected.restore_payloads(read_table(spark, data_dir, "received_lines"))


def report_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's report times and sizes using its application's configured period."""
    return fleet.report_schedule(
        _observations(spark, data_dir), read_table(spark, data_dir, "sink_settings")
    )


def executor_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per process."""
    emitters, exits = (
        read_table(spark, data_dir, table) for table in ("emitters", "executor_exits")
    )
    return fleet.executor_overview(_observations(spark, data_dir), emitters, exits)


def host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the workload on each host per minute."""
    return fleet.host_load(
        _observations(spark, data_dir), read_table(spark, data_dir, "emitters")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure update arrival delays per process, to help choose a streaming watermark delay."""
    return feeds.arrival_delays(_observations(spark, data_dir))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where reports are missing."""
    return feeds.report_gaps(read_table(spark, data_dir, "snapshots"))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counts to increases and rates between reports."""
    return feeds.counter_increases(read_table(spark, data_dir, "snapshots"))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, repeated sends and latency per destination and hour."""
    return feeds.delivery_health(read_table(spark, data_dir, "send_attempts"))


def destination_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each destination's outage intervals from send attempts."""
    return feeds.destination_outages(read_table(spark, data_dir, "send_attempts"))


def downsample_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample gauge readings to one-minute intervals."""
    return gauges.downsample_gauges(
        gauges.gauge_readings(_observations(spark, data_dir))
    )


def gauge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated gauges within each process."""
    return gauges.gauge_correlations(
        gauges.gauge_readings(_observations(spark, data_dir))
    )


def pooled_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool timer statistics across each application's processes."""
    return latency.pooled_timers(read_table(spark, data_dir, "snapshots"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's timer durations with earlier runs of the same job."""
    return latency.compare_runs(
        _observations(spark, data_dir), read_table(spark, data_dir, "emitters")
    )


def slowest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest calls per timer metric and day."""
    return latency.slowest_calls(latency.timed_calls(_observations(spark, data_dir)))


def timer_minute_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency quantiles per application, metric and minute."""
    return latency.minute_percentiles(_observations(spark, data_dir))


def straggler_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag executors whose tasks are much slower than those of their peers."""
    return latency.straggler_executors(_observations(spark, data_dir))


def heap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained high heap usage."""
    return heap.heap_episodes(heap.heap_readings(_observations(spark, data_dir)))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high heap usage episodes into incidents spanning hosts and applications."""
    return incidents.incident_groups(
        heap_alerts(spark, data_dir), read_table(spark, data_dir, "emitters")
    )


def calls_with_heap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each timed call with its emitter's heap usage as of the call."""
    return heap.calls_with_heap(_observations(spark, data_dir))


def application_heap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each application's heap bytes over time."""
    return heap.application_heap_totals(_observations(spark, data_dir))


def heap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each heap will be full by extrapolating its linear trend."""
    return heap.heap_forecast(heap.heap_readings(_observations(spark, data_dir)))


def heap_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each heap's history into phases with different mean usage."""
    return level_shifts.heap_phases(heap.heap_readings(_observations(spark, data_dir)))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative quantiles of histograms and timers per minute."""
    return sketches.approx_percentiles(
        sketches.distribution_updates(_observations(spark, data_dir))
    )


def sample_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 1,028 values from each histogram and timer."""
    return sketches.sample_distributions(
        sketches.distribution_updates(_observations(spark, data_dir))
    )


def fleet_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly latency summaries and roll them up into daily and overall fleet-wide quantiles."""
    summaries_path = f"{working_folder(spark, 'latency')}/hourly_summaries"
    sketches.store_hourly_latencies(
        latency.timed_calls(_observations(spark, data_dir)), summaries_path
    )
    return sketches.roll_up_latencies(spark, summaries_path)


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and process counts per hour, per day and overall."""
    return sketches.approx_series_counts(_observations(spark, data_dir))
