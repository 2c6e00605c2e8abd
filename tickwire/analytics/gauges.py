"""Downsampling and pairwise correlation of numeric gauge time series."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tickwire.functions.clock import MINUTE, add_seconds, floor_time, seconds_between
from tickwire.functions.numbers import floor_div, is_finite
from tickwire.scale.batches import map_group_batches
from tickwire.scale.groups import KEY_HASH, window_by, with_key_hash
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.sliced import time_slice
from tickwire.schemas import EMITTER_KEY
from tickwire.sources.observations import select_distinct_updates

_GAUGE = [*EMITTER_KEY, "name"]

# Values of this magnitude or larger are treated as sentinels rather than measurements.
MAX_MAGNITUDE = 1e100

SERIES_PER_TILE = 64
_CELLS_PER_BATCH = 1 << 20


def gauge_readings(observations_df: DataFrame) -> DataFrame:
    """Return deduplicated gauge updates that have a finite numeric `value`."""
    value = coalesce(col("long_value").cast("double"), "double_value")
    return select_distinct_updates(
        observations_df,
        (col("kind") == "gauge") & is_finite(value),
        "name",
        value.alias("value"),
    )


def downsample_gauges(readings_df: DataFrame, period: int = MINUTE) -> DataFrame:
    """Compute the count, min, max, latest value and time-weighted mean per series and non-empty period.

    Each value is carried forward until the next reading. Readings are sorted only within short time slices; the
    contribution of a slice's last value up to the next slice's first reading is computed from per-slice aggregates.
    """

    def period_fraction(start: Column | str, end: Column | str) -> Column:
        return seconds_between(start, end) / period

    slice_keys = [*_GAUGE, "minute_start", "slice"]
    sliced_df = readings_df.withColumns(
        {"minute_start": floor_time("ts", period), "slice": time_slice("ts")}
    )
    intervals_df = sliced_df.withColumn(
        "until", lead("ts").over(window_by(*slice_keys).orderBy("ts", "seq"))
    )
    slice_stats_df = intervals_df.groupBy(*slice_keys).agg(
        count("*").alias("readings"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(when(col("until").isNull(), col("value"))).alias("latest"),
        F.sum(col("value") * period_fraction("ts", coalesce("until", "ts"))).alias(
            "inner"
        ),
    )
    series_window = window_by(*_GAUGE).orderBy("first_ts")
    period_end = add_seconds("minute_start", period)
    carried_value = when(
        lag("minute_start").over(series_window) < col("minute_start"),
        lag("latest").over(series_window),
    )
    with_boundaries_df = slice_stats_df.withColumns(
        {
            "inherited": carried_value,
            "until": least(lead("first_ts").over(series_window), period_end),
        }
    )
    coverage_start = when(col("inherited").isNull(), col("first_ts")).otherwise(
        col("minute_start")
    )
    leading_area = zeroifnull("inherited") * period_fraction(coverage_start, "first_ts")
    trailing_area = col("latest") * period_fraction("last_ts", "until")
    area = leading_area + col("inner") + trailing_area
    return with_boundaries_df.groupBy(*_GAUGE, "minute_start").agg(
        F.sum("readings").alias("readings"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        max_by("latest", "last_ts").alias("latest_value"),
        (F.sum(area) / period_fraction(F.min(coverage_start), period_end)).alias(
            "held_mean"
        ),
    )


def _centre_and_normalise(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalise each row over the cells selected by `mask`. Rows constant there become NaN."""
    values = values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True)
    values = np.where(mask, values, 0.0)
    values /= values.max(axis=1, keepdims=True)
    values = np.where(
        mask,
        values - values.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True),
        0.0,
    )
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _correlate(
    min_spans: int, threshold: float, table: pa.Table, groups: np.ndarray
) -> pa.Table:
    """Find strongly correlated series in a batch of tile pairs. Each input row is one series, sorted by name."""
    point_lists = table["points"].combine_chunks()
    offsets, (spans, values) = point_lists.offsets.to_numpy(), (
        field.to_numpy() for field in point_lists.values.flatten()
    )
    tile_ids = table["tile"].to_numpy()
    is_same_tile = table["low_tile"].to_numpy() == table["high_tile"].to_numpy()
    group_bounds = np.searchsorted(groups, np.arange(groups[-1] + 2))
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    for start, end in zip(group_bounds[:-1], group_bounds[1:]):
        point_slice = slice(offsets[start], offsets[end])
        unique_spans, columns = np.unique(spans[point_slice], return_inverse=True)
        matrix = np.full((end - start, len(unique_spans)), np.nan)
        matrix[
            np.repeat(np.arange(end - start), np.diff(offsets[start : end + 1])),
            columns,
        ] = values[point_slice]
        pairs = np.argwhere(
            np.triu(
                is_same_tile[start]
                | (tile_ids[start:end, None] != tile_ids[start:end]),
                1,
            )
        )
        chunk_size = max(_CELLS_PER_BATCH // len(unique_spans), 1)
        for chunk_start in range(0, len(pairs), chunk_size):
            left, right = pairs[chunk_start : chunk_start + chunk_size].T
            overlap_mask = ~np.isnan(matrix[left] + matrix[right])
            with np.errstate(invalid="ignore", divide="ignore"):
                correlation = (
                    _centre_and_normalise(matrix[left], overlap_mask)
                    * _centre_and_normalise(matrix[right], overlap_mask)
                ).sum(axis=1)
            overlap_count = overlap_mask.sum(axis=1)
            is_correlated = (overlap_count >= min_spans) & (
                np.abs(correlation) >= threshold
            )
            results.append(
                (
                    start + left[is_correlated],
                    start + right[is_correlated],
                    overlap_count[is_correlated],
                    correlation[is_correlated].clip(-1, 1),
                )
            )
    left, right, overlap_count, correlation = map(np.concatenate, zip(*results))
    left_keys = table.select(_GAUGE).take(left).rename_columns({"name": "name_a"})
    columns = [
        *left_keys.columns,
        table["name"].take(right),
        overlap_count,
        correlation,
    ]
    return pa.table(
        columns, [*left_keys.column_names, "name_b", "spans", "correlation"]
    )


def gauge_correlations(
    readings_df: DataFrame,
    span_seconds: int = 10,
    min_spans: int = 10,
    threshold: float = 0.7,
    series_per_tile: int = SERIES_PER_TILE,
) -> DataFrame:
    """Find each emitter's gauge pairs with a strong Pearson correlation, using the latest value per time span.

    To avoid a self-join on readings, each series is collected into one row and an emitter's series are hashed into
    tiles. A task compares two tiles as matrices and returns only the qualifying pairs. A row holds one value per
    span, so its size grows with process lifetime rather than update rate.
    """
    span = floor_div(unix_seconds("ts"), span_seconds).alias("span")
    by_span = with_key_hash(
        readings_df.filter(F.abs("value") < MAX_MAGNITUDE), _GAUGE
    ).groupBy(KEY_HASH, *_GAUGE, span)
    series_df = (
        by_span.agg(max_by("value", struct("ts", "seq")).alias("value"))
        .groupBy(KEY_HASH, *_GAUGE)
        .agg(
            collect_list(struct("span", "value")).alias("points"),
            expr("min(value) < max(value) AS varies"),
        )
        .filter(col("varies") & (size("points") >= min_spans))
    )
    tile_counts_df = series_df.groupBy(*EMITTER_KEY).agg(
        ceil(count("*") / series_per_tile).alias("tiles")
    )
    tiled_df = skew_aware_join(series_df, tile_counts_df, EMITTER_KEY).select(
        *_GAUGE,
        "points",
        pmod(xxhash64("name"), "tiles").alias("tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("other"),
    )
    tile_pairs_df = tiled_df.withColumns(
        {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
    )
    return map_group_batches(
        tile_pairs_df,
        [*EMITTER_KEY, "low_tile", "high_tile"],
        ["name"],
        partial(_correlate, min_spans, threshold - 1e-9),
        "app_id string, executor_id string, name_a string, name_b string, spans bigint, correlation double",
    )
