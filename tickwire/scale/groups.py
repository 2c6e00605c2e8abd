"""Utilities for efficient sort-based grouping and for isolating groups that are too large for one task.

Spark sorts on an eight-byte prefix of the first key and compares full rows only when prefixes are equal. Ids
often share a prefix, so a hash of the keys is used as the leading sort key.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import array, col, explode, xxhash64

from tickwire.functions.numbers import ColumnOrName
from tickwire.scale.joins import materialize_join_side

KEY_HASH = "key_hash"

# Target row count for a task that sorts several times, and the minimum row count that justifies a task.
ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 2_000


def estimate_num_partitions(df: DataFrame, size: int) -> int:
    """Return the number of partitions needed for about `size` rows."""
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, size // MIN_ROWS_PER_TASK
    )
    return max(parallelism, size // ROWS_PER_TASK + 1)


def repartition_by_size(df: DataFrame, keys: list[str], size: int | None) -> DataFrame:
    """Repartition by `keys` into enough partitions for about `size` rows. If `size` is None, Spark picks the count.

    Spark coalesces partitions by compressed size, which is a poor estimate of the memory that later sorts need.
    """
    if size is None:
        return df.repartition(*keys)
    return df.repartition(estimate_num_partitions(df, size), *keys)


def with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the KEY_HASH column so that consecutive windows and aggregations can share one sort."""
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def window_by(*keys: ColumnOrName) -> WindowSpec:
    """Return a hash-prefixed `Window.partitionBy`, for a window that does not share its sort."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def sorted_groups(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by `keys` for sort-based aggregation of strings, structs or arrays. The result includes KEY_HASH."""
    return df.groupBy(xxhash64(*keys).alias(KEY_HASH), *keys)


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where `flag_col` is true and all other rows. Both branches reuse the upstream shuffles.

    The `explode` stops the optimiser from pushing down the two filters, which would compute the input twice.
    """
    df = df.withColumn(flag_col, explode(array(flag_col)))
    return df.filter(col(flag_col)), df.filter(~col(flag_col).eqNullSafe(True))


class SkewSplit(NamedTuple):
    """Rows split by group size. `crowded` holds the rows with hot keys, or is None if there are none."""

    ordinary: DataFrame
    crowded: DataFrame | None


def split_hot_keys(
    df: DataFrame, keys: list[str], limit: int, key_counts: DataFrame | None = None
) -> SkewSplit:
    """Split off groups with more than `limit` rows. Uses `count` from `key_counts` if given, or else counts them."""
    key_counts = df.groupBy(*keys).count() if key_counts is None else key_counts
    hot_keys, num_hot_keys = materialize_join_side(
        key_counts.filter(col("count") > limit).select(*keys)
    )
    if not num_hot_keys:
        return SkewSplit(df, None)
    return SkewSplit(
        df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi")
    )
