"""Tests for idempotent, fault-tolerant table writes and the table maintenance jobs."""

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import collect_rows
from tests.support.rows import at, create_df, snapshot, update
from tickwire.functions.clock import DAY
from tickwire.plans.maintenance import CounterTotals, CurrentMetrics
from tickwire.storage.folders import shared_root, working_folder
from tickwire.storage.tables import BatchTable, KeyedTable

KEY_VALUE_SCHEMA = "k string, v bigint"


def create_key_value_df(spark, *rows: tuple):
    return create_df(spark, KEY_VALUE_SCHEMA, [dict(zip("kv", row)) for row in rows])


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(create_key_value_df(spark, ("a", 1)), batch=4)
    reopened = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    reopened.append(create_key_value_df(spark, ("again", 2)), batch=4)
    assert reopened.append(create_key_value_df(spark, ("b", 3))) == 5
    assert collect_sorted(reopened.read(numbered=True)) == [("a", 1, 4), ("b", 3, 5)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    table.upsert(create_key_value_df(spark, ("a", 1)))
    failing_expr = expr("IF(k = 'b', raise_error('lost'), v)")
    failing_df = (
        create_key_value_df(spark, ("a", 2), ("b", 3))
        .repartition(2)
        .withColumn("v", failing_expr)
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    reopened = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    assert collect_sorted(reopened.read()) == [("a", 1)]
    reopened.upsert(create_key_value_df(spark, ("b", 4)))
    assert collect_sorted(reopened.read()) == [("a", 1), ("b", 4)]


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], compact_after=2)
    for rows in (
        [("a", 1), ("a", 2)],
        [("b", 3)],
        [("a", 4)],
        [("c", 5)],
        [("b", 6), ("b", 7)],
    ):
        table.upsert(create_key_value_df(spark, *rows))
    assert collect_sorted(table.read()) == [("a", 4), ("b", 6), ("b", 7), ("c", 5)]
    assert collect_sorted(table.read(before=1)) == [("a", 1), ("a", 2)]
    assert collect_sorted(
        table.matching(create_key_value_df(spark, ("b", 0)), before=4)
    ) == [("b", 3)]


def test_working_folders_are_on_shared_storage(spark):
    assert working_folder(spark, "x").startswith(shared_root(spark))
    assert shared_root(spark) == spark.conf.get(
        "spark.checkpoint.dir", shared_root(spark)
    ).rstrip("/")


def test_current_metrics_are_independent_of_batch_order(spark, tmp_path):
    batches = [
        [snapshot("gauge", "g", None, seconds=9)],
        [snapshot("gauge", "g", 1, seconds=2), snapshot("Gauge", "g")],
    ]
    for batch_index in (0, 1, 0):
        CurrentMetrics(spark, str(tmp_path)).merge(
            create_df(spark, "snapshots", batches[batch_index])
        )
    (row,) = collect_rows(CurrentMetrics(spark, str(tmp_path)).read())
    assert (row["report_ts"], row["first_ts"], row["long_value"]) == (
        at(9),
        at(2),
        None,
    )


def test_late_counter_merge_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    def open_totals() -> CounterTotals:
        return CounterTotals(spark, str(tmp_path))

    rows = [
        update("counter", "c", 1, 10),
        update("counter", "c", 21, 1),
        update("counter", "c", 11, 5, delay=61),
    ]
    initial_df = create_df(spark, "observations", rows)
    complete_df = create_df(
        spark, "observations", [*rows, update("counter", "c", -4, 100, delay=99)]
    )
    with pytest.raises(RuntimeError, match="first load"):
        open_totals().merge_late(initial_df)
    open_totals().load(initial_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *args: 1 / 0)
        open_totals().merge_late(initial_df)
    for _ in range(2):
        open_totals().merge_late(complete_df)
    result_df = (
        open_totals()
        .read()
        .orderBy("report_ts")
        .select("total", "first_total", "action")
    )
    assert list(map(tuple, result_df.collect())) == [
        (100, None, "inserted"),
        (110, 10, "updated"),
        (115, None, "inserted"),
        (116, 11, "updated"),
    ]


def test_incremental_run_includes_new_on_time_updates(spark, tmp_path):
    rows = [update("counter", "c", 1, 1), update("counter", "c", 7, 10)]
    for num_rows in (1, 2):
        totals = CounterTotals(spark, str(tmp_path))
        observations_df = create_df(spark, "observations", rows[:num_rows])
        totals.load(observations_df)
        totals.merge_late(observations_df)
    assert collect_sorted(totals.read().select("total")) == [(1,), (11,)]


def test_merges_and_compactions_touch_only_affected_day_partitions(spark, tmp_path):
    def create_daily_df(*entries: tuple[int, int]):
        return create_df(
            spark,
            "ts timestamp, v bigint",
            [{"ts": at(day * DAY), "v": value} for day, value in entries],
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        "ts timestamp, v bigint",
        ["ts"],
        day_of="ts",
        compact_after=2,
    )
    for entries in ([(0, 1), (1, 2)], [(1, 3)], [], [(2, 4)], [(1, 5)], [(3, 6)]):
        table.upsert(create_daily_df(*entries))
    assert collect_sorted(table.read().select("v")) == [(1,), (4,), (5,), (6,)]
    assert sorted(path.name for path in tmp_path.glob("compacted/4_*/day=*")) == [
        "day=2024-12-29",
        "day=2024-12-30",
    ]
    matched_df = table.matching(create_daily_df((0, 0)))
    assert collect_sorted(matched_df.select("v")) == [(1,)]
    assert all("day=2024-12-28" in file for file in matched_df.inputFiles())
