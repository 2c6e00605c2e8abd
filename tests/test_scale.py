"""Tests for the utilities that handle large and skewed data, and for the query plans that use them."""

import random
import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    spark_partition_id,
    timestamp_millis,
)

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import create_df, snapshot, update, write_table
from tickwire.catalog import QUERIES
from tickwire.operators.ticks import expand_ticks
from tickwire.scale import groups, joins
from tickwire.scale.components import connected_components
from tickwire.scale.groups import split_hot_keys
from tickwire.scale.ranks import group_quantiles
from tickwire.scale.sliced import (
    max_agg,
    sliced_window,
    count_agg,
    time_slice,
    sum_agg,
    value_slice,
)
from tickwire.sources.tables import read_table


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_sliced_window_matches_standard_window(spark):
    rng = random.Random(1)
    rows = [
        {"k": rng.choice("aaab"), "n": n, "v": rng.choice([None, rng.randrange(99)])}
        for n in range(-150, 150)
    ]
    result_df = sliced_window(
        create_df(spark, "k string, n bigint, v bigint", rows),
        ["k"],
        value_slice("n"),
        ["n"],
        preceding={"sum": sum_agg("v"), "peak": max_agg("v")},
        overall={"size": count_agg()},
    )
    for row in rows:
        group = [other for other in rows if other["k"] == row["k"]]
        preceding_values = [
            other["v"]
            for other in group
            if other["n"] < row["n"] and other["v"] is not None
        ]
        row.update(
            sum=sum(preceding_values),
            peak=max(preceding_values, default=None),
            size=len(group),
        )
    assert_same_rows(result_df, rows, ["n"])


def test_time_slices_per_hour_scale_with_shuffle_partitions(spark):
    hour_df = spark.range(36_000).select(timestamp_millis(col("id") * 100).alias("ts"))
    with configured(spark, {"spark.sql.shuffle.partitions": "18000"}):
        large_cluster_slice = time_slice("ts")
    assert tuple(
        hour_df.agg(
            *map(count_distinct, (time_slice("ts"), large_cluster_slice))
        ).first()
    ) == (180, 18_000)


def test_splits_hot_keys_without_dropping_rows(spark):
    df = spark.range(30).selectExpr("IF(id % 3 = 0, -1, nullif(id, 1)) AS k")
    regular_df, hot_df = split_hot_keys(df, ["k"], limit=9)
    assert (regular_df.count(), [row.k for row in hot_df.collect()]) == (20, [-1] * 10)
    assert split_hot_keys(df, ["k"], limit=10).crowded is None


@pytest.mark.parametrize("max_sorted", [10, 1_000])
def test_quantiles_over_full_bigint_range(spark, max_sorted):
    values = sorted([-(2**63), 2**63 - 1, 2**63 - 2, *range(-40, 40), *[0] * 30])
    df = create_df(
        spark, "k string, v bigint", [{"k": "a", "v": value} for value in values]
    )
    quantiles = {
        f"q{permille}": permille for permille in (0, 9, 400, 500, 700, 990, 999)
    }
    expected = {
        name: values[permille * len(values) // 1_000]
        for name, permille in quantiles.items()
    }
    result_df = group_quantiles(df, ["k"], "v", quantiles, max_sorted=max_sorted)
    assert collect_rows(result_df) == [{"k": "a", "size": len(values), **expected}]


def test_quantiles_deduplicate_small_and_large_groups(spark):
    df = spark.range(24).selectExpr("id", "id < 4 AS small", "id div 2 AS v")
    result_df = group_quantiles(
        df.union(df.filter("v = 0 OR v = 2")), ["small"], "v", {"median": 500}, True, 10
    )
    assert sorted(map(tuple, result_df.collect())) == [(False, 20, 7), (True, 4, 1)]


def test_connected_components_of_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    components_df = connected_components(
        create_df(
            spark, "a bigint, b bigint", [dict(zip("ab", edge)) for edge in edges]
        )
    )
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([999, *range(501, 600)], 500)
        | {801: 800}
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_skew_aware_join_splits_hot_key_between_two_aggregations(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, settings):
        df = spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 1000) AS k", "xxhash64(id) AS v"
        )
        counts_df = df.groupBy("k").count()
        result_df = (
            joins.skew_aware_join(df, counts_df, ["k"])
            .groupBy("k", "count")
            .agg(count_if(col("v") != 0).alias("seen"))
        )
        assert all(row["count"] == row.seen for row in result_df.collect())
        assert "skew=true" in get_plan(result_df, capsys)


def test_join_side_is_broadcast_only_within_row_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_rows in (5, 6):
            right_df, count = joins.materialize_join_side(spark.range(num_rows))
            assert count == num_rows
            assert (
                "BroadcastHashJoin"
                in get_plan(spark.range(9).join(right_df, "id"), capsys)
            ) == (num_rows == 5)


def test_expand_ticks_distributes_long_span_across_partitions(spark):
    span_df = spark.range(1).selectExpr(
        "timestamp_seconds(id) AS first", "timestamp_seconds(1000000) AS last"
    )
    sizes = (
        expand_ticks(span_df, "first", "last", 5)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in sizes) == 200_001
        and max(row["count"] for row in sizes) < 100_000
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dirs, capsys):
    plan = get_plan(QUERIES["heap_alerts"](spark, data_dirs["odd"]), capsys)
    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,gauge\).*StringEndsWith\(name,jvm.heap.usage\)",
        plan,
    )
    assert not re.search("ReadSchema: .*(json_value|long_value|received_at)", plan)


def test_slowest_calls_applies_partial_limit_before_shuffle(spark, data_dirs, capsys):
    assert "10, Partial" in get_plan(
        QUERIES["slowest_calls"](spark, data_dirs["odd"]), capsys
    )


def task_counts(plan: str) -> set[int]:
    """Return the explicit partition counts of the plan's shuffles by series or report key."""
    return set(
        map(
            int,
            re.findall(
                r"hashpartitioning\(app_id#[^()]*, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        )
    )


@pytest.fixture
def tasks_of(spark, tmp_path, capsys, monkeypatch):
    """Return a function that gets a query's `task_counts` for half and full input, with `ROWS_PER_TASK` set to 30."""
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 30)

    def get_task_counts(name: str, table: str, rows: list[dict]) -> list[set[int]]:
        rows_by_dir = {tmp_path / "half": rows[::2], tmp_path / "all": rows}
        for data_dir, input_rows in rows_by_dir.items():
            write_table(data_dir / f"{table}.parquet", table, input_rows)
        return [
            task_counts(get_plan(QUERIES[name](spark, str(data_dir)), capsys))
            for data_dir in rows_by_dir
        ]

    return get_task_counts


def make_updates(kind: str) -> list[dict]:
    return [update(kind, f"m{i % 10}", i, i) for i in range(100)]


def test_task_count_scales_with_leaf_count(tasks_of):
    rows = [snapshot("timer", "t", 1, seconds=i) for i in range(60)]
    assert tasks_of("resolve_collisions", "snapshots", rows) == [{5}, {9}]


def test_audit_task_count_scales_with_report_count(tasks_of):
    rows = [snapshot("meter", "m", 1, seconds=i) for i in range(60)]
    assert tasks_of("strict_report_check", "snapshots", rows) == [{5}, {9}]


class PlanCaptureSink:
    """A sink that captures the query plan of the reports DataFrame."""

    def __init__(self, capsys) -> None:
        self._capsys = capsys

    def write(self, reports, batch=None) -> None:
        self._plan = get_plan(reports, self._capsys)

    def read(self) -> str:
        return self._plan
