"""Sketches and samples that summarize long histories with known error."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    ln,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickwire.functions.clock import HOUR, MINUTE, floor_time, format_time
from tickwire.operators.ticks import with_tick
from tickwire.scale.groups import split_hot_keys
from tickwire.scale.sliced import hash_slice, sliced_window, count_agg
from tickwire.scale.summaries import RankSummary
from tickwire.schemas import DISTRIBUTION_KINDS, EMITTER_KEY, QUANTILES, SERIES_KEY
from tickwire.sources.observations import (
    select_distinct_updates,
    filter_identified,
    is_update_of,
)
from tickwire.storage.daily import read_days, write_days

# For high-volume periods, the sketch's rank error is the quantile grid spacing divided by this factor.
_SKETCH_ACCURACY_FACTOR = 5

# Latency bucket boundaries grow by 1%, so a bucket's midpoint is within 0.5% of every value in it.
BUCKET_GROWTH = 1.01
_ZERO_BUCKET = -1
_SUMMARY_SCHEMA = (
    "metric string, hour_start timestamp, calls bigint, buckets map<int, bigint>"
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14

_DAY_SPAN = "yyyy-MM-dd"
_HOUR_SPAN = "yyyy-MM-dd'T'HH"


def _rollup_periods(*patterns: str) -> Column:
    """Explode `hour_start` into one rollup period label per date pattern, followed by `all`."""
    return explode(
        array(*(format_time("hour_start", pattern) for pattern in patterns), lit("all"))
    )


def distribution_updates(observations: DataFrame) -> DataFrame:
    """Return deduplicated, valid histogram and timer updates."""
    return select_distinct_updates(
        observations, is_update_of(*DISTRIBUTION_KINDS), "kind", "name", "long_value"
    )


def period_summaries(updates: DataFrame, period: int, rank_error: float) -> DataFrame:
    """Return the `count` and sorted `values` per series and period, using evenly spaced quantiles for large groups.

    Spark sketches large groups before the shuffle, so no task receives all values of a high-volume series.
    """
    group_key = [*SERIES_KEY, "report_ts"]
    steps = math.ceil(2 / rank_error)
    value = col("long_value").cast("double")
    count = F.count("*").alias("count")
    small, large = split_hot_keys(with_tick(updates, period), group_key, 10 * steps)
    summaries = small.groupBy(*group_key).agg(
        count, sort_array(collect_list(value)).alias("values")
    )
    if large is None:
        return summaries
    quantile_grid = expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    return summaries.union(
        large.groupBy(*group_key).agg(
            count,
            percentile_approx(value, quantile_grid, _SKETCH_ACCURACY_FACTOR * steps),
        )
    )


def _running_quantiles(
    rank_error: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted periods into one bounded-size summary per series, emitting quantiles after each period."""
    permilles = np.array(list(QUANTILES.values()))
    current_key = None
    summary = None
    for batch in batches:
        counts, estimates = [], []
        for key, count, values in zip(
            batch.select(SERIES_KEY).to_pylist(),
            batch["count"].to_pylist(),
            batch["values"],
        ):
            error_bound = (
                0
                if len(values) == count
                else count / (_SKETCH_ACCURACY_FACTOR * (len(values) - 1)) + 1
            )
            period_summary = RankSummary.of(
                values.values.to_numpy(), count, error_bound
            )
            current_key, summary = key, (
                summary.thinned(rank_error).merged(period_summary)
                if key == current_key
                else period_summary
            )
            counts.append(summary.size)
            estimates.append(summary.at(summary.size * permilles // 1_000))
        columns = {name: batch[name] for name in [*SERIES_KEY, "report_ts"]}
        yield pa.record_batch(
            {
                **columns,
                "count": counts,
                **dict(zip(QUANTILES, np.transpose(estimates))),
            }
        )


def approx_percentiles(
    updates: DataFrame, period: int = MINUTE, rank_error: float = 0.001
) -> DataFrame:
    """Compute each series' cumulative exact `count` and approximate quantiles after every period with an update."""
    periods = period_summaries(updates, period, rank_error)
    schema = ", ".join(
        [
            periods.drop("values").schema.toNullable().toDDL(),
            *(f"{name} double" for name in QUANTILES),
        ]
    )
    sorted_periods = periods.repartition(xxhash64(*SERIES_KEY)).sortWithinPartitions(
        *SERIES_KEY, "report_ts"
    )
    return sorted_periods.mapInArrow(partial(_running_quantiles, rank_error), schema)


def sample_distributions(
    updates: DataFrame, sample_size: int = 1_028, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` updates per series by keeping the lowest `seq` hashes (bottom-k)."""
    hashed_updates = updates.withColumn("ticket", xxhash64("seq", lit(seed)))
    ranked = sliced_window(
        hashed_updates,
        SERIES_KEY,
        hash_slice(col("ticket")),
        ["ticket", "seq"],
        preceding={"rank": count_agg()},
        overall={"population": count_agg()},
    )
    return ranked.filter(col("rank") < sample_size).select(
        "seq", *SERIES_KEY, "ts", "long_value", "population"
    )


def store_hourly_latencies(calls: DataFrame, path: str) -> None:
    """Write one histogram per metric and UTC hour, with logarithmic buckets (DDSketch, Masson et al., VLDB 2019).

    All 64-bit durations fit into 4,400 buckets, so summary size is bounded regardless of the number of calls.
    """
    bucket = coalesce(
        ceil(ln("duration") / math.log(BUCKET_GROWTH)), lit(_ZERO_BUCKET)
    ).cast("int")
    counts = calls.groupBy(
        "metric", floor_time("ts", HOUR).alias("hour_start"), bucket.alias("bucket")
    ).count()
    summaries = counts.groupBy("metric", "hour_start").agg(
        F.sum("count").alias("calls"),
        map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"),
    )
    write_days(summaries, path, "hour_start")


def roll_up_latencies(spark: SparkSession, path: str) -> DataFrame:
    """Roll up stored hourly summaries into each metric's call count, median, p95 and p99 per UTC day and overall."""
    summaries = read_days(spark, path, _SUMMARY_SCHEMA).withColumn(
        "span", _rollup_periods(_DAY_SPAN)
    )
    buckets = summaries.select(
        "metric", "span", explode("buckets").alias("bucket", "calls")
    )
    period_window = Window.partitionBy("metric", "span")
    cumulative_counts = buckets.groupBy("metric", "span", "bucket").agg(
        F.sum(F.sum("calls")).over(period_window.orderBy("bucket")).alias("through"),
        F.sum(F.sum("calls")).over(period_window).alias("total"),
    )
    midpoint = F.pow(lit(BUCKET_GROWTH), "bucket") * (2 / (1 + BUCKET_GROWTH))
    value = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(midpoint)
    estimates = [
        F.min(
            when(col("through") * 1_000 > col("total") * QUANTILES[name], value)
        ).alias(name)
        for name in ("median", "p95", "p99")
    ]
    return cumulative_counts.groupBy("metric", "span").agg(
        F.max("total").alias("calls"), *estimates
    )


def approx_series_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct series and emitter counts per UTC hour, per day and overall.

    A single table scan builds hourly HyperLogLog sketches, which are unioned for longer periods.
    """
    keys = {"series": SERIES_KEY, "emitters": EMITTER_KEY}
    hourly_sketches = (
        filter_identified(observations)
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(*key), REGISTER_BITS).alias(name)
                for name, key in keys.items()
            )
        )
    )
    by_period = hourly_sketches.withColumn(
        "span", _rollup_periods(_HOUR_SPAN, _DAY_SPAN)
    ).groupBy("span")
    return by_period.agg(
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys)
    )
