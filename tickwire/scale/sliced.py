"""Window aggregates over groups that are too large for one task.

A standard window shuffles a whole group to one task, and one busy process can account for a third of a table.
This module splits each group into slices along its sort order. Each slice is first reduced to one row with
map-side aggregation. A window over those partial aggregates then gives each slice the contribution of the
other slices, so the window over the original rows only has to span one slice.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    shiftright,
    signum,
    sqrt,
    unix_micros,
    zeroifnull,
)

from tickwire.functions.clock import HOUR, MICROS
from tickwire.functions.numbers import ColumnOrName, to_column, floor_div
from tickwire.scale.groups import window_by


class MergeableAggregate(NamedTuple):
    """A mergeable aggregate of `value`: `reduce` aggregates rows and `combine` merges two partial results."""

    value: Column
    reduce: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def sum_agg(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        to_column(value),
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def count_agg(condition: Column | None = None) -> MergeableAggregate:
    """Return an aggregate that counts all rows, or only those matching `condition`."""
    return sum_agg(lit(1) if condition is None else condition.cast("int"))


def max_agg(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(to_column(value), F.max, greatest)


def min_agg(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(to_column(value), F.min, least)


def shuffle_partitions() -> int:
    """Return the number of shuffle partitions to spread a large group over. Clusters raise it with data volume."""
    return int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))


def time_slice(ts: ColumnOrName, max_seconds: int = 20) -> Column:
    """Bucket timestamps into slices of at most `max_seconds`, short enough to spread an hour over all tasks."""
    return floor_div(
        unix_micros(ts),
        min(max_seconds * MICROS, HOUR * MICROS // shuffle_partitions()),
    )


def value_slice(value: ColumnOrName) -> Column:
    """Bucket integers by square root, so that n distinct values give at most 2 * sqrt(n) per slice."""
    return floor(signum(value) * sqrt(F.abs(to_column(value).cast("double"))))


def hash_slice(hash_col: Column) -> Column:
    """Bucket a 64-bit hash into ranges, with a few slices per shuffle partition."""
    return shiftright(hash_col, 62 - shuffle_partitions().bit_length())


def sliced_window(
    df: DataFrame,
    keys: list[str],
    slice_by: Column,
    order_by: list[ColumnOrName] | None = None,
    *,
    preceding: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by `keys`, which must be non-null.

    `overall` columns aggregate the whole group. `preceding` columns aggregate the rows before the current one in
    `order_by` order, and require `slice_by` to be non-decreasing in that order.
    """
    preceding, overall = preceding or {}, overall or {}
    df = df.withColumn("_slice", slice_by)
    partial_aggs = df.groupBy(*keys, "_slice").agg(
        *(
            agg.reduce(agg.value).alias(name)
            for name, agg in {**preceding, **overall}.items()
        )
    )
    group_window = window_by(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    overall_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_slice_aggs = partial_aggs.select(
        *keys,
        "_slice",
        *(
            agg.reduce(name).over(preceding_window).alias(name)
            for name, agg in preceding.items()
        ),
        *(
            agg.reduce(name).over(overall_window).alias(name)
            for name, agg in overall.items()
        ),
    )
    df = df.join(cross_slice_aggs, [*keys, "_slice"], "left")
    if preceding:
        within_slice_window = (
            window_by(*keys, "_slice")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumns(
            {
                name: agg.combine(name, agg.reduce(agg.value).over(within_slice_window))
                for name, agg in preceding.items()
            }
        )
    return df.drop("_slice")
