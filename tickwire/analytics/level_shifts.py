"""Detect change points in heap usage with binary segmentation, splitting each history into phases.

A split with a readings on the left and b on the right has gain a * b / (a + b) * (difference of the means)^2.
The earliest split with the maximum gain is applied if the means differ enough, and both sides are segmented
recursively. A phase is identified by `start`, the index of its first reading.

Phases too large for one task are split with distributed Spark operations, one recursion level per pass. The
rest are segmented in memory within a task.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, row_number, when

from tickwire.scale.batches import map_group_batches
from tickwire.scale.groups import split_hot_keys
from tickwire.scale.joins import materialize_join_side
from tickwire.scale.sliced import sliced_window, count_agg, time_slice, sum_agg
from tickwire.schemas import EMITTER_KEY
from tickwire.storage.folders import materialize

MAX_TASK_READINGS = 500_000

# Gains within this relative tolerance of the maximum are treated as ties.
GAIN_TOLERANCE = 1e-9

_PHASE = [*EMITTER_KEY, "start"]


def _shift_and_gain(left_count, left_sum, size, total_sum):
    """Return the difference between the left and right means, and the split gain. Accepts NumPy arrays or Columns."""
    shift = left_sum / left_count - (total_sum - left_sum) / (size - left_count)
    return shift, left_count / size * (size - left_count) * shift * shift


def _phase_starts(values: np.ndarray, min_side: int, min_shift: float) -> np.ndarray:
    starts = np.zeros(len(values), dtype=np.int64)
    pending_phases = [(0, len(values))]
    while pending_phases:
        start, end = pending_phases.pop()
        if end - start < 2 * min_side:
            continue
        prefix_sums = np.cumsum(values[start:end])
        left_counts = np.arange(min_side, end - start - min_side + 1)
        shift, gain = _shift_and_gain(
            left_counts, prefix_sums[left_counts - 1], end - start, prefix_sums[-1]
        )
        best_index = np.argmax(gain >= gain.max() * (1 - GAIN_TOLERANCE))
        if abs(shift[best_index]) > min_shift:
            split_point = start + left_counts[best_index]
            starts[split_point] = split_point
            pending_phases += [(start, split_point), (split_point, end)]
    return np.maximum.accumulate(starts)


def _finish_phases(
    min_side: int, min_shift: float, table: pa.Table, groups: np.ndarray
) -> pa.Table:
    phases = np.split(
        table["heap_usage"].to_numpy(), np.flatnonzero(np.diff(groups)) + 1
    )
    offsets = np.concatenate(
        [_phase_starts(values, min_side, min_shift) for values in phases]
    )
    starts = pa.array(table["start"].to_numpy() + offsets)
    return table.set_column(table.schema.get_field_index("start"), "start", starts)


def _split_phases_once(
    readings: DataFrame, min_side: int, min_shift: float
) -> DataFrame:
    """Apply the best split to each phase. Readings in phases that do not split are marked `final`."""
    with_stats = materialize(
        sliced_window(
            readings,
            _PHASE,
            time_slice("ts"),
            ["ts", "seq"],
            preceding={"before": count_agg(), "sum_before": sum_agg("heap_usage")},
            overall={"size": count_agg(), "whole_sum": sum_agg("heap_usage")},
        )
    )
    left_count, size = col("before"), col("size")
    shift, gain = _shift_and_gain(left_count, col("sum_before"), size, col("whole_sum"))
    candidates = with_stats.filter(
        left_count.between(min_side, size - min_side)
    ).withColumns({"shift": F.abs(shift), "gain": gain})
    max_gains, _ = materialize_join_side(
        candidates.groupBy(*_PHASE).agg(F.max("gain").alias("greatest"))
    )
    best_splits, _ = materialize_join_side(
        candidates.join(max_gains, _PHASE)
        .filter(col("gain") >= col("greatest") * (1 - GAIN_TOLERANCE))
        .groupBy(*_PHASE)
        .agg(F.min(left_count).alias("cut"), min_by("shift", left_count).alias("shift"))
        .filter(col("shift") > min_shift)
    )
    new_start = col("start") + when(left_count >= col("cut"), col("cut")).otherwise(0)
    segmented = with_stats.join(best_splits, _PHASE, "left").withColumns(
        {"start": new_start, "final": col("cut").isNull()}
    )
    return materialize(segmented.select(*readings.columns, "final"))


def heap_phases(
    readings: DataFrame,
    min_side: int = 10,
    min_shift: float = 0.1,
    max_task_readings: int = MAX_TASK_READINGS,
) -> DataFrame:
    """Return each emitter's phases, numbered from 1. A split requires at least `min_side` readings on each side."""
    remaining = readings.select(
        *EMITTER_KEY, "ts", "seq", "heap_usage", lit(0).cast("bigint").alias("start")
    )
    small_dfs, final_dfs = [], []
    while True:
        small, oversized = split_hot_keys(remaining, _PHASE, max_task_readings)
        small_dfs.append(small)
        if oversized is None:
            break
        segmented = _split_phases_once(oversized, min_side, min_shift)
        final_dfs.append(segmented.filter("final").drop("final"))
        remaining = segmented.filter("NOT final").drop("final")

    small_phases = reduce(DataFrame.unionByName, small_dfs)
    segment_batch = partial(_finish_phases, min_side, min_shift)
    final_dfs.append(
        map_group_batches(
            small_phases,
            _PHASE,
            ["ts", "seq"],
            segment_batch,
            small_phases.schema.toNullable(),
        )
    )
    phases = (
        reduce(DataFrame.unionByName, final_dfs)
        .groupBy(*_PHASE)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("readings"),
            avg("heap_usage").alias("mean_usage"),
        )
    )
    phase_number = row_number().over(Window.partitionBy(*EMITTER_KEY).orderBy("start"))
    return phases.withColumn("start", phase_number).withColumnRenamed("start", "phase")
