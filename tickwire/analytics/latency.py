"""Latency analytics for timed calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tickwire.functions.clock import HOUR, MINUTE, floor_time, utc_day
from tickwire.functions.names import is_metric, strip_name_prefix
from tickwire.functions.numbers import (
    all_finite,
    floor_div,
    from_ordinal,
    to_ordinal,
    widen_integer,
)
from tickwire.functions.units import convert_duration
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.ranks import group_quantiles, rank_values
from tickwire.scale.selection import MAX_GROUP_CELLS, select_in_passes
from tickwire.scale.sliced import (
    hash_slice,
    max_agg,
    min_agg,
    sliced_window,
    time_slice,
    sum_agg,
)
from tickwire.schemas import EMITTER_KEY, TASK_TIME
from tickwire.sources.observations import (
    select_distinct_updates,
    filter_identified,
    is_update_of,
)
from tickwire.storage.folders import materialize


def timed_calls(observations: DataFrame) -> DataFrame:
    """Return deduplicated calls with their `metric` (the name without the emitter prefix) and `duration`."""
    metric = strip_name_prefix().alias("metric")
    duration = col("long_value").alias("duration")
    return select_distinct_updates(
        observations, is_update_of("timer"), metric, duration
    )


def slowest_calls(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest calls per metric and UTC day across the fleet.

    Spark pushes the row number limit below the shuffle, so each task emits only its local top N per group.
    """
    group_key = ["metric", "call_day"]
    calls = calls.withColumn("call_day", utc_day("ts"))
    ranked = calls.withColumn(
        "place",
        row_number().over(
            Window.partitionBy(*group_key).orderBy(desc("duration"), "seq")
        ),
    )
    totals = calls.groupBy(*group_key).agg(count("*").alias("calls"))
    slowest = ranked.filter(col("place") <= top_n).join(totals, group_key)
    return slowest.select(
        *group_key,
        "place",
        "seq",
        *EMITTER_KEY,
        "ts",
        convert_duration("duration").alias("seconds"),
        "calls",
    )


def minute_percentiles(observations: DataFrame) -> DataFrame:
    """Compute exact latency quantiles, in nanoseconds, per application, metric and UTC minute."""
    calls = filter_identified(observations).filter(is_update_of("timer"))
    metric = strip_name_prefix().alias("metric")
    minute = floor_time("ts", MINUTE).alias("minute_start")
    durations = calls.select("seq", "app_id", metric, minute, "long_value")
    quantiles = group_quantiles(
        durations, ["app_id", "metric", "minute_start"], "long_value", has_copies=True
    )
    return quantiles.withColumnRenamed("size", "calls")


def pooled_timers(snapshots: DataFrame) -> DataFrame:
    """Pool timer statistics, in seconds, per application and metric from each process's latest valid snapshot."""
    stat_cols = ["min", "max", "mean", "stddev"]
    group_key = ["app_id", "metric"]
    valid_snapshots = snapshots.filter(
        (col("kind") == "timer") & (col("count") > 0) & all_finite(stat_cols)
    )
    latest = valid_snapshots.groupBy(*EMITTER_KEY, "name").agg(
        max_by(struct("count", *stat_cols), "report_ts").alias("state")
    )
    series = latest.select(*EMITTER_KEY, strip_name_prefix().alias("metric"), "state.*")

    weight = col("count").cast("double")
    mean = col("mean")
    stddev = col("stddev")
    group_aggs = {
        "weight": sum_agg(weight),
        "weighted": sum_agg(weight * mean),
        "least": min_agg(mean),
        "greatest": max_agg(mean),
    }
    # Clamp to the range of the input means so that identical means pool without rounding error.
    pooled_mean = greatest(least(col("weighted") / col("weight"), "greatest"), "least")
    salt = hash_slice(xxhash64("executor_id"))
    with_pooled_mean = sliced_window(
        series, group_key, salt, overall=group_aggs
    ).withColumn("pooled", pooled_mean)
    deviation = mean - col("pooled")
    variance = F.sum(weight * (stddev * stddev + deviation * deviation)) / F.sum(weight)
    return with_pooled_mean.groupBy(*group_key).agg(
        count("*").alias("series"),
        F.sum(widen_integer("count")).try_cast("bigint").alias("calls"),
        convert_duration(F.min("min")).alias("min_seconds"),
        convert_duration(F.max("max")).alias("max_seconds"),
        convert_duration(F.max("pooled")).alias("mean_seconds"),
        convert_duration(sqrt(variance)).alias("stddev_seconds"),
    )


def straggler_executors(
    observations: DataFrame,
    min_tasks: int = 5,
    min_peers: int = 3,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Flag stragglers by comparing each executor's mean task time with the median of its application's executors."""
    tasks = select_distinct_updates(
        observations, is_metric(*TASK_TIME) & is_update_of("timer"), "long_value"
    )
    executors = (
        tasks.groupBy(*EMITTER_KEY)
        .agg(
            count("*").alias("tasks"),
            (F.sum(widen_integer("long_value")).cast("double") / count("*")).alias(
                "mean"
            ),
        )
        .filter(col("tasks") >= min_tasks)
    )
    median_ranks = [floor_div(col("size") - 1, 2), floor_div("size", 2)]
    lower, upper = (
        F.max(when(col("below") <= rank, col("mean"))) for rank in median_ranks
    )
    app_medians = (
        rank_values(executors, ["app_id"], "mean")
        .groupBy("app_id")
        .agg(F.max("size").alias("peers"), ((lower + upper) / 2).alias("median"))
    )
    ratio = try_divide("mean", "median")
    return skew_aware_join(executors, app_medians, ["app_id"]).select(
        *EMITTER_KEY,
        "tasks",
        "peers",
        convert_duration("mean").alias("mean_seconds"),
        convert_duration("median").alias("median_seconds"),
        ratio.alias("ratio"),
        coalesce((col("peers") >= min_peers) & (ratio > max_ratio), lit(False)).alias(
            "straggler"
        ),
    )


def compare_runs(observations: DataFrame, emitters: DataFrame) -> DataFrame:
    """Compare each application's mean duration per timer with the median of earlier runs with the same name.

    The baseline is computed as a cumulative quantile. This avoids a pairwise self-join of runs and keeps an
    application name with many runs from being processed by a single task.
    """
    start_times = (
        filter_identified(observations)
        .groupBy("app_id")
        .agg(F.min("ts").alias("started_at"))
    )
    app_names = emitters.groupBy("app_id").agg(
        max_by("app_name", "registration_id").alias("app_name")
    )
    mean = convert_duration(
        F.sum(widen_integer("duration")).cast("double") / count("*")
    )
    runs = (
        timed_calls(observations)
        .groupBy("app_id", "metric")
        .agg(count("*").alias("calls"), mean.alias("mean"))
    )
    runs = materialize(
        skew_aware_join(runs, start_times.join(app_names, "app_id", "left"), ["app_id"])
    )

    job_key = ["app_name", "metric"]
    baseline_key = ["app_name", "metric", "started_at"]
    named_runs = runs.filter(col("app_name") != "")
    cells = named_runs.withColumns(
        {
            "report_ts": col("started_at"),
            "value": to_ordinal("mean"),
            "weight": lit(1.0),
        }
    )
    hour_slice = time_slice("started_at", HOUR)
    earlier_runs_agg = {"earlier_runs": sum_agg("count")}
    run_counts = sliced_window(
        named_runs.groupBy(*baseline_key).count(),
        job_key,
        hour_slice,
        ["started_at"],
        preceding=earlier_runs_agg,
    )
    median_ranks = array(
        floor_div(col("earlier_runs") - 1, 2), floor_div("earlier_runs", 2)
    ).cast("array<double>")
    cutoff_ts = timestamp_micros(unix_micros("started_at") - 1)
    probes = run_counts.filter("earlier_runs > 0").withColumns(
        {"report_ts": cutoff_ts, "targets": median_ranks}
    )
    median = (
        (from_ordinal(get("found", 0)) + from_ordinal(get("found", 1))) / 2
    ).alias("median")
    baselines = select_in_passes(cells, probes, job_key, MAX_GROUP_CELLS).select(
        *baseline_key, "earlier_runs", median
    )
    return skew_aware_join(runs, baselines, baseline_key, "left").select(
        *["app_id", "metric", "app_name", "started_at", "calls"],
        col("mean").alias("mean_seconds"),
        zeroifnull("earlier_runs").alias("earlier_runs"),
        col("median").alias("baseline_seconds"),
        try_divide("mean", "median").alias("ratio"),
    )
