"""Heap usage analytics: high-usage episodes, application totals and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tickwire.functions.clock import MINUTE, add_seconds, seconds_between
from tickwire.functions.names import is_metric
from tickwire.functions.numbers import is_finite, widen_integer
from tickwire.functions.units import convert_duration
from tickwire.operators.scalars import gauge_points
from tickwire.operators.ticks import DEFAULT_PERIOD, expand_ticks, with_tick
from tickwire.scale.sliced import max_agg, sliced_window, count_agg, time_slice
from tickwire.schemas import EMITTER_KEY, HEAP_BYTES, HEAP_USAGE
from tickwire.sources.observations import (
    select_distinct_updates,
    filter_identified,
    is_update_of,
)


def is_heap_reading() -> Column:
    return is_metric(*HEAP_USAGE) & is_finite("double_value")


def heap_readings(observations: DataFrame) -> DataFrame:
    """Return deduplicated, finite readings of the heap usage ratio as `heap_usage`."""
    return select_distinct_updates(
        observations, is_heap_reading(), col("double_value").alias("heap_usage")
    )


def heap_episodes(
    readings: DataFrame, threshold: float = 0.85, min_readings: int = 3
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings at or above the threshold.

    Uses gaps-and-islands grouping: the readings in a run, and the low reading that clears it, share the same
    count of preceding low readings.
    """
    is_high = col("heap_usage") >= threshold
    with_run_id = sliced_window(
        readings,
        EMITTER_KEY,
        time_slice("ts"),
        ["ts", "seq"],
        preceding={"run": count_agg(~is_high)},
    )
    runs = with_run_id.groupBy(*EMITTER_KEY, "run").agg(
        min_by("seq", struct("ts", "seq")).alias("first_seq"),
        F.min("ts").alias("started_at"),
        F.max(when(is_high, col("ts"))).alias("ended_at"),
        F.max(when(~is_high, col("ts"))).alias("cleared_at"),
        count_if(is_high).alias("readings"),
        F.max("heap_usage").alias("peak"),
    )
    episodes = runs.filter(col("readings") >= min_readings)
    return episodes.select(
        "first_seq",
        *EMITTER_KEY,
        "started_at",
        "ended_at",
        "cleared_at",
        "readings",
        "peak",
    )


def calls_with_heap(observations: DataFrame, max_age: int = 30) -> DataFrame:
    """Enrich each timed call with its emitter's latest heap reading, if at most `max_age` seconds old.

    This as-of join uses a single window over calls and readings, so each call matches at most one reading.
    """
    is_call = is_update_of("timer")
    events = select_distinct_updates(
        observations,
        is_call | is_heap_reading(),
        is_call.alias("is_call"),
        when(is_call, col("name")).alias("name"),
        when(is_call, convert_duration("long_value"))
        .otherwise(col("double_value"))
        .alias("value"),
    )
    latest_reading_agg = {
        "reading": max_agg(when(~col("is_call"), struct("ts", "seq", "value")))
    }
    calls = sliced_window(
        events,
        EMITTER_KEY,
        time_slice("ts"),
        ["ts", "is_call"],
        preceding=latest_reading_agg,
    ).filter("is_call")
    fresh_reading = when(
        col("ts") <= add_seconds("reading.ts", max_age), col("reading")
    )
    return calls.select(
        "seq",
        *EMITTER_KEY,
        "name",
        "ts",
        col("value").alias("seconds"),
        fresh_reading["value"].alias("heap_usage"),
        fresh_reading["ts"].alias("heap_ts"),
    )


def application_heap_totals(
    observations: DataFrame, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate heap bytes per application and tick, forward-filling each process from its first to last reading."""
    is_reading = is_metric(*HEAP_BYTES) & col("long_value").isNotNull()
    points = gauge_points(
        with_tick(filter_identified(observations).filter(is_reading), period),
        ["long_value"],
    )
    forward_filled = expand_ticks(
        points,
        "report_ts",
        coalesce(add_seconds("next_ts", -period), "report_ts"),
        period,
    )
    return forward_filled.groupBy("app_id", "report_ts").agg(
        count("*").alias("emitters"),
        F.sum(widen_integer("long_value")).try_cast("bigint").alias("total_bytes"),
        F.max("long_value").alias("max_bytes"),
        F.min(struct(bitwise_not("long_value"), "executor_id"))["executor_id"].alias(
            "max_executor_id"
        ),
    )


def heap_forecast(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares trend per emitter and estimate the seconds from its last reading until usage reaches 1."""
    with_last_ts = sliced_window(
        readings, EMITTER_KEY, time_slice("ts"), overall={"last_ts": max_agg("ts")}
    )
    # Measure time relative to the last reading so that doubles retain microsecond precision.
    seconds = seconds_between("last_ts", "ts")
    usage = col("heap_usage")
    is_constant = F.min(usage) == F.max(usage)
    trends = with_last_ts.groupBy(*EMITTER_KEY).agg(
        count("*").alias("readings"),
        (F.min("ts") < F.max("ts")).alias("spans_time"),
        when(is_constant, 0.0).otherwise(regr_slope(usage, seconds)).alias("slope"),
        when(is_constant, F.min(usage))
        .otherwise(regr_intercept(usage, seconds))
        .alias("fitted_last"),
    )
    slope = col("slope")
    fitted_last = col("fitted_last")
    return trends.filter((col("readings") >= min_readings) & col("spans_time")).select(
        *EMITTER_KEY,
        "readings",
        (slope * MINUTE).alias("slope_per_minute"),
        fitted_last,
        when(fitted_last >= 1, 0.0)
        .when(slope > 0, (1 - fitted_last) / slope)
        .alias("seconds_to_full"),
    )
