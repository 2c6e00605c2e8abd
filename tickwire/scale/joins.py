"""Helpers for many-to-one joins that do not assume the lookup table is small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickwire.storage.folders import materialize

MAX_BROADCAST_ROWS = 200_000


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join in a way that lets Spark split skewed partitions, or broadcast `lookup_df` if it is small enough.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. That rules out joins right after or before an aggregation on the
    join key. Also joining on the key's hash gives the join a partitioning that no other operator shares.

    If there are no hot keys, set `tasks` to fix the partition count instead and bound how much each task sorts.
    """
    left, right = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    if tasks is not None:
        left, right = (
            side.repartition(tasks, "_hash", *keys) for side in (left, right)
        )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def materialize_join_side(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise and count a narrow DataFrame of keys and numbers, adding a broadcast hint only if it is small."""
    materialized = materialize(df)
    num_rows = materialized.count()
    return (
        materialized.hint("broadcast")
        if num_rows <= MAX_BROADCAST_ROWS
        else materialized
    ), num_rows
