"""Exact order statistics for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, get, sort_array, when

from tickwire.functions.numbers import floor_div
from tickwire.scale.groups import sorted_groups, split_hot_keys
from tickwire.scale.sliced import sliced_window, sum_agg, value_slice
from tickwire.schemas import QUANTILES

MAX_SORTED_VALUES = 100_000


def rank_values(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return each distinct value per group, with the number of rows `below` it and the group's `size`."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("times"))
    count_sum = sum_agg("times")
    ranked = sliced_window(
        value_counts,
        keys,
        value_slice(value_col),
        [value_col],
        preceding={"below": count_sum},
        overall={"size": count_sum},
    )
    return ranked.drop("times")


def group_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: Mapping[str, int] = QUANTILES,
    has_copies: bool = False,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's `size` and, for each quantile m in thousandths, the value at index floor(m * size / 1000).

    If `has_copies` is set, rows are deduplicated on all columns. Groups with at most `max_sorted` rows are
    collected into sorted arrays, while larger groups are ranked with a sliced window.
    """

    def deduplicate_if_needed(subset: DataFrame) -> DataFrame:
        return subset.distinct() if has_copies else subset

    positions = {
        name: floor_div(col("size") * permille, 1_000)
        for name, permille in quantiles.items()
    }
    small_groups, large_groups = split_hot_keys(df, keys, max_sorted)
    sorted_arrays = sorted_groups(
        deduplicate_if_needed(small_groups.repartition(*keys)), *keys
    ).agg(count("*").alias("size"), sort_array(collect_list(value_col)).alias("values"))
    quantile_columns = (
        get("values", position.cast("int")).alias(name)
        for name, position in positions.items()
    )
    small_group_quantiles = sorted_arrays.select(*keys, "size", *quantile_columns)
    if large_groups is None:
        return small_group_quantiles
    quantile_aggs = (
        F.max(when(col("below") <= position, col(value_col))).alias(name)
        for name, position in positions.items()
    )
    return small_group_quantiles.unionByName(
        rank_values(deduplicate_if_needed(large_groups), keys, value_col)
        .groupBy(*keys, "size")
        .agg(*quantile_aggs)
    )
