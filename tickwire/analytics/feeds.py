"""Metrics pipeline health: arrival delays, missing reports, counter resets and delivery failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tickwire.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
)
from tickwire.functions.numbers import floor_div
from tickwire.operators.ticks import DEFAULT_PERIOD
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.ranks import group_quantiles
from tickwire.scale.sliced import max_agg, sliced_window, count_agg, time_slice
from tickwire.schemas import EMITTER_KEY, KINDS, REPORT_KEY_COLUMNS, SERIES_KEY
from tickwire.sinks.delivery import attempt_succeeded
from tickwire.sources.observations import select_distinct_updates, filter_identified

DELAY_LIMITS = {"over_5s": 5, "over_60s": MINUTE, "over_1h": HOUR}

# Reports are seconds apart, so buckets of this size stay small while still making pre-aggregation worthwhile.
_REPORT_BUCKET_SECONDS = 10 * MINUTE


def arrival_delays(observations_df: DataFrame) -> DataFrame:
    """Compute collector arrival delay statistics (in seconds) and out-of-order update counts per process."""
    updates_df = select_distinct_updates(observations_df, None, "received_at")
    delay_micros = micros_between("ts", "received_at")
    # Rows with the same arrival time are not out of order relative to each other, so collapse them before windowing.
    arrival_keys = [*EMITTER_KEY, "received_at"]
    preceding_aggs = {"newest": max_agg("latest")}
    arrivals_df = (
        filter_identified(observations_df)
        .groupBy(*arrival_keys)
        .agg(F.max("ts").alias("latest"))
    )
    arrivals_df = sliced_window(
        arrivals_df,
        EMITTER_KEY,
        time_slice("received_at"),
        ["received_at"],
        preceding=preceding_aggs,
    )
    counts_df = (
        skew_aware_join(updates_df, arrivals_df, arrival_keys, "left")
        .groupBy(*EMITTER_KEY)
        .agg(
            count("*").alias("updates"),
            count_if(delay_micros < 0).alias("early"),
            *(
                count_if(delay_micros > limit * MICROS).alias(name)
                for name, limit in DELAY_LIMITS.items()
            ),
            count_if(col("newest") > col("ts")).alias("out_of_order"),
            F.max(delay_micros).alias("max_delay"),
        )
    )
    delays_df = filter_identified(observations_df).select(
        "seq", *EMITTER_KEY, delay_micros.alias("delay")
    )
    quantiles_df = group_quantiles(
        delays_df,
        EMITTER_KEY,
        "delay",
        {"median_delay": 500, "p99_delay": 990},
        has_copies=True,
    )
    delay_seconds_cols = [
        (col(name) / MICROS).alias(name)
        for name in ("median_delay", "p99_delay", "max_delay")
    ]
    return skew_aware_join(counts_df, quantiles_df, EMITTER_KEY).select(
        *counts_df.columns[:-1], *delay_seconds_cols
    )


def report_gaps(snapshots_df: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Find gaps of more than 1.5 periods between a process's consecutive reports and count the `missed` reports."""
    reports_df = (
        snapshots_df.select(*REPORT_KEY_COLUMNS)
        .distinct()
        .withColumnRenamed("report_ts", "gap_end")
    )
    intervals_df = sliced_window(
        reports_df,
        EMITTER_KEY,
        time_slice("gap_end", _REPORT_BUCKET_SECONDS),
        ["gap_end"],
        preceding={"gap_start": max_agg("gap_end")},
    )
    gap_micros = micros_between("gap_start", "gap_end")
    period_micros = period * MICROS
    return intervals_df.filter(gap_micros > period_micros + period_micros // 2).select(
        *EMITTER_KEY,
        "gap_start",
        "gap_end",
        (gap_micros / MICROS).alias("seconds"),
        (floor_div(gap_micros + period_micros // 2, period_micros) - 1).alias("missed"),
    )


def counter_increases(snapshots_df: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate of each count since the previous report in its series.

    Only counters can be decremented. For any other metric kind, a decrease is treated as a reset to 0.
    """
    kinds_with_count = [kind for kind in KINDS if kind != "gauge"]
    counts_df = snapshots_df.filter(
        col("kind").isin(kinds_with_count) & col("count").isNotNull()
    )
    lagged_df = sliced_window(
        counts_df.select(*SERIES_KEY, "report_ts", "count").distinct(),
        SERIES_KEY,
        time_slice("report_ts", _REPORT_BUCKET_SECONDS),
        ["report_ts"],
        preceding={"before": max_agg(struct("report_ts", "count"))},
    )
    elapsed_seconds = seconds_between("before.report_ts", "report_ts")
    is_reset = (col("count") < col("before.count")) & (col("kind") != "counter")
    increase = when(is_reset, col("count")).otherwise(
        try_subtract("count", "before.count")
    )
    return lagged_df.filter(col("before").isNotNull()).select(
        *REPORT_KEY_COLUMNS,
        "kind",
        "name",
        elapsed_seconds.alias("seconds"),
        is_reset.alias("restarted"),
        increase.alias("increase"),
        (increase / elapsed_seconds).alias("per_second"),
    )


def delivery_health(attempts_df: DataFrame) -> DataFrame:
    """Aggregate attempts, errors, duplicate deliveries and latency per destination and UTC hour.

    Every success after a report's first is a duplicate, so duplicates are total successes minus first successes.
    """
    group_keys = ["url", "hour_start"]
    succeeded = attempt_succeeded()
    attempts_df = attempts_df.distinct().withColumn(
        "hour_start", floor_time("attempted_at", HOUR)
    )
    first_success = min_by(
        struct(*group_keys), struct("attempted_at", "attempt_id")
    ).alias("first")
    first_success_counts_df = (
        attempts_df.filter(succeeded)
        .groupBy("report_id")
        .agg(first_success)
        .select("first.*")
        .groupBy(*group_keys)
        .count()
    )
    hourly_df = attempts_df.groupBy(*group_keys).agg(
        count("*").alias("attempts"),
        count_distinct("report_id").alias("reports"),
        count("error").alias("io_errors"),
        count_if(col("error").isNull() & ~succeeded).alias("http_errors"),
        count_if(succeeded).alias("double_deliveries"),
        (count_if(~succeeded) / count("*")).alias("failure_share"),
        avg("elapsed_ms").alias("mean_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    duplicate_count = col("double_deliveries") - zeroifnull("count")
    return (
        hourly_df.join(first_success_counts_df, group_keys, "left")
        .withColumn("double_deliveries", duplicate_count)
        .drop("count")
    )


def destination_outages(attempts_df: DataFrame, min_failures: int = 3) -> DataFrame:
    """Detect outages, defined as at least `min_failures` consecutive failed attempts for one URL.

    `starts_at` is the first failure and `ends_at` is the next success, or null if there is none. Attempts are
    grouped by their count of preceding successes, which an outage's failures share with the success that ends it.
    """
    succeeded = attempt_succeeded()
    attempted_at = col("attempted_at")
    with_run_id_df = sliced_window(
        attempts_df.distinct(),
        ["url"],
        time_slice(attempted_at, HOUR),
        [attempted_at, "attempt_id"],
        preceding={"run": count_agg(succeeded)},
    )
    runs_df = with_run_id_df.groupBy("url", "run").agg(
        F.min(attempted_at).alias("starts_at"),
        F.max(when(succeeded, attempted_at)).alias("ends_at"),
        count_if(~succeeded).alias("failures"),
        count_distinct(when(~succeeded, col("report_id"))).alias("reports"),
    )
    return runs_df.filter(col("failures") >= min_failures).drop("run")
