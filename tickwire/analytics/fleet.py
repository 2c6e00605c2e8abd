"""Fleet analytics: process placement, uptime and workload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    lit,
    nullifzero,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tickwire.analytics.heap import is_heap_reading
from tickwire.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
    next_tick,
)
from tickwire.functions.names import is_metric
from tickwire.functions.numbers import difference, widen_integer
from tickwire.functions.units import convert_duration
from tickwire.operators.identity import attach_identity
from tickwire.operators.ticks import DEFAULT_PERIOD, expand_ticks
from tickwire.scale.groups import sorted_groups
from tickwire.scale.joins import skew_aware_join
from tickwire.schemas import (
    BYTES_FETCHED,
    EMITTER_KEY,
    GC_MILLIS,
    ROWS_SCANNED,
    SERIES_KEY,
    TASK_TIME,
)
from tickwire.sources.observations import select_distinct_updates, filter_identified

POLL_UNITS = {"seconds": 1, "minutes": MINUTE, "hours": HOUR}


def extract_health_metrics(observations_df: DataFrame) -> DataFrame:
    """Deduplicate updates and project matching values into `heap`, `gc_millis`, `rows`, `bytes` or `task`.

    The long metric names are dropped before deduplication to reduce shuffle size.
    """
    value = col("long_value")
    return select_distinct_updates(
        observations_df,
        None,
        when(is_heap_reading(), col("double_value")).alias("heap"),
        when(is_metric(*GC_MILLIS), value).alias("gc_millis"),
        when(is_metric(*ROWS_SCANNED), value).alias("rows"),
        when(is_metric(*BYTES_FETCHED), value).alias("bytes"),
        when(is_metric(*TASK_TIME) & (value >= 0), value).alias("task"),
    )


def gc_time_ratio() -> Column:
    """Aggregate health metrics into the fraction of time spent in GC between the first and last GC readings."""
    gc_reading = when(col("gc_millis").isNotNull(), struct("ts", "seq", "gc_millis"))
    first, last = F.min(gc_reading), F.max(gc_reading)
    elapsed_millis = micros_between(first["ts"], last["ts"]) / 1_000
    return try_divide(difference(last["gc_millis"], first["gc_millis"]), elapsed_millis)


def _total(col_name: str) -> Column:
    return zeroifnull(F.sum(widen_integer(col_name))).try_cast("bigint")


def executor_overview(
    observations_df: DataFrame, emitters_df: DataFrame, exits_df: DataFrame
) -> DataFrame:
    """Return one dashboard summary row per process."""
    aggs = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "peak_heap": F.max("heap"),
        "gc_share": gc_time_ratio(),
        "rows_scanned": _total("rows"),
        "bytes_fetched": _total("bytes"),
        "tasks": count("task"),
        "task_seconds": convert_duration(
            zeroifnull(F.sum(widen_integer("task"))).cast("double")
        ),
    }
    by_process = sorted_groups(extract_health_metrics(observations_df), *EMITTER_KEY)
    process_stats_df = by_process.agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    enriched_df = attach_identity(process_stats_df, emitters_df).join(
        exits_df, EMITTER_KEY, "left"
    )
    return enriched_df.select(*EMITTER_KEY, "host", *aggs, "failed")


def _fill_gaps(
    df: DataFrame, time_col: str, period: Column | int, count_cols: list[str]
) -> DataFrame:
    """Forward-fill missing periods between each emitter's rows, setting `count_cols` to 0 in the added rows."""
    next_ts = lead(time_col).over(Window.partitionBy(*EMITTER_KEY).orderBy(time_col))
    intervals_df = df.withColumns(
        {
            "since": col(time_col),
            "until": coalesce(add_seconds(next_ts, -period), time_col),
        }
    )
    filled_df = expand_ticks(intervals_df, "since", "until", period, time_col)
    is_original = col(time_col) == col("since")
    return filled_df.withColumns(
        {name: when(is_original, col(name)).otherwise(0) for name in count_cols}
    )


def host_load(observations_df: DataFrame, emitters_df: DataFrame) -> DataFrame:
    """Count processes, applications, updates and bytes fetched per host and UTC minute.

    A process is counted in every minute from its first update to its last, including minutes with no updates.
    """
    bytes_fetched = when(is_metric(*BYTES_FETCHED), col("long_value")).alias("bytes")
    by_minute = select_distinct_updates(observations_df, None, bytes_fetched).groupBy(
        *EMITTER_KEY, floor_time("ts", MINUTE).alias("minute_start")
    )
    activity_df = by_minute.agg(
        count("*").alias("updates"), _total("bytes").alias("bytes")
    )
    filled_df = attach_identity(
        _fill_gaps(activity_df, "minute_start", MINUTE, ["updates", "bytes"]),
        emitters_df,
    )
    return (
        filled_df.filter(col("host").isNotNull())
        .groupBy("host", "minute_start")
        .agg(
            count("*").alias("emitters"),
            count_distinct("app_id").alias("applications"),
            F.sum("updates").alias("updates"),
            _total("bytes").alias("bytes_fetched"),
        )
    )


def configured_period() -> Column:
    """Parse `poll_period` and `poll_unit` into seconds, returning null if either is invalid."""
    amount = trim("poll_period")
    unit = trim(coalesce("poll_unit", lit("seconds")))
    unit_seconds = coalesce(
        *(
            when(unit.rlike(rf"(?i)\A{name}\z"), seconds)
            for name, seconds in POLL_UNITS.items()
        )
    )
    return (
        nullifzero(when(amount.rlike(r"\A[0-9]{1,6}\z"), amount.try_cast("bigint")))
        * unit_seconds
    )


def report_schedule(
    observations_df: DataFrame,
    settings_df: DataFrame,
    default_period: int = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each process's ticks at its application's period, counting new `updates` and cumulative `series`."""
    second = floor_time("ts", 1).alias("second")
    update_counts_df = (
        select_distinct_updates(observations_df, None)
        .groupBy(*EMITTER_KEY, second)
        .agg(count("*").alias("updates"))
    )
    first_updates_df = (
        filter_identified(observations_df)
        .groupBy(*SERIES_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    new_series_df = first_updates_df.select(
        *EMITTER_KEY, second, lit(1).alias("debuts")
    )
    periods_df = settings_df.select(
        "app_id", configured_period().alias("period_seconds")
    )
    activity_df = skew_aware_join(
        update_counts_df.unionByName(new_series_df, allowMissingColumns=True),
        periods_df,
        ["app_id"],
        "left",
    )
    period = col("period_seconds")
    ticks_df = (
        activity_df.fillna({"period_seconds": default_period})
        .groupBy(*EMITTER_KEY, period, next_tick("second", period).alias("report_ts"))
        .agg(F.sum("updates").alias("updates"), count("debuts").alias("debuts"))
        .withColumn(
            "series",
            F.sum("debuts").over(Window.partitionBy(*EMITTER_KEY).orderBy("report_ts")),
        )
    )
    schedule_df = _fill_gaps(ticks_df, "report_ts", period, ["updates"])
    return schedule_df.select(*EMITTER_KEY, "report_ts", period, "updates", "series")
