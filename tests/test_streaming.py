"""Streaming job tests: out-of-order data, duplicates across micro-batches, flushes, crashes and restarts."""

import json
import random
import threading
import time
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from tests.support.compare import collect_rows
from tests.support.rows import at, snapshot, update, write_table
from tickwire.catalog import QUERIES
from tickwire.functions.clock import DAY, HOUR
from tickwire.functions.units import Units
from tickwire.options import ReportOptions
from tickwire.sinks.recording import dry_run
from tickwire.sources.tables import read_stream
from tickwire.storage.folders import resolve_task_filesystem
from tickwire.storage.tables import KeyedTable
from tickwire.streaming import replay
from tickwire.streaming.alerts import HeapAlertStream
from tickwire.streaming.ingest import ObservationIngest, ReportForwarder
from tickwire.streaming.live import CurrentValues, EmitterSessions, TimerWindows
from tickwire.streaming.wall_clock import WallClockReporter


class StreamHarness:
    """Write test input to a file stream and create a new job instance for each use, simulating a restart."""

    def __init__(
        self, spark, base_dir, job_cls, *args, table="observations", **kwargs
    ) -> None:
        self._input, self._table = base_dir / "in", table
        self._input.mkdir()
        stream = read_stream(spark, str(self._input), table)
        self.job = lambda: job_cls(stream, str(base_dir / "out"), *args, **kwargs)

    def add(self, *rows: dict):
        filename = f"{len(list(self._input.iterdir()))}.parquet"
        write_table(self._input / f".{filename}", self._table, list(rows))
        (self._input / f".{filename}").rename(self._input / filename)
        return self.job()

    def crash_after(self, method_name: str, action: str = "drain") -> None:
        """Run the job and inject a failure after the method completes but before its progress is committed."""
        job = self.job()
        original_method = getattr(job, method_name)

        def call_then_fail(*args) -> None:
            original_method(*args)
            raise RuntimeError("crash")

        setattr(job, method_name, call_then_fail)
        with pytest.raises((StreamingQueryException, RuntimeError), match="crash"):
            getattr(job, action)()


def test_alerts_resume_after_interrupted_flush(spark, tmp_path):
    def make_heap_reading(seconds: float, usage: float, delay: float = 0) -> dict:
        return update("gauge", "jvm.heap.usage", seconds, usage, delay=delay)

    harness = StreamHarness(spark, tmp_path, HeapAlertStream)
    trigger_reading = make_heap_reading(10, 0.9, delay=30)
    job = harness.add(make_heap_reading(20, 0.95), make_heap_reading(30, 0.8))
    job.drain()
    assert job.events.read().isEmpty()
    harness.add(trigger_reading).drain()
    harness.crash_after("publish", "flush")
    harness.add(
        trigger_reading,
        make_heap_reading(50, 0.99),
        make_heap_reading(60, 0.79),
        make_heap_reading(200, 0.1),
    ).drain()
    job = harness.add(make_heap_reading(210, 1.0))
    job.flush()
    events = [
        (row["ts"], row["event"])
        for row in collect_rows(job.events.read().orderBy("ts"))
    ]
    assert events == [(at(10), "raised"), (at(60), "cleared"), (at(210), "raised")]


def test_large_fleet_alerts_share_state_rows_with_independent_timers(spark, tmp_path):
    executor_ids = range(3_000)
    rows = [
        update("gauge", "jvm.heap.usage", i, 0.95, executor=str(i))
        for i in executor_ids
    ]
    rows += [
        update("gauge", "jvm.heap.usage", i + 1, 0.5, executor=str(i))
        for i in executor_ids[::2]
    ]
    harness = StreamHarness(spark, tmp_path, HeapAlertStream)
    query = harness.add(*rows)._run(availableNow=True)
    query.awaitTermination()
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 1_024
    )
    job = harness.job()
    raised_before_flush = [
        row["ts"]
        for row in collect_rows(
            job.events.read().filter("event = 'raised'").orderBy("ts")
        )
    ]
    assert 2_900 < len(raised_before_flush) <= 2_940 and raised_before_flush == [
        at(i) for i in range(len(raised_before_flush))
    ]
    job.flush()
    expected = [
        (row["seq"], "raised" if row["double_value"] > 0.9 else "cleared")
        for row in rows
    ]
    assert (
        sorted((row.seq, row.event) for row in job.events.read().collect()) == expected
    )


@pytest.mark.parametrize("action", ["drain", "flush"])
def test_future_received_at_does_not_drop_other_rows(spark, tmp_path, action):
    def make_heap_reading(seconds: float, usage: float, **kwargs) -> dict:
        return update("gauge", "jvm.heap.usage", seconds, usage, **kwargs)

    harness = StreamHarness(spark, tmp_path, HeapAlertStream)
    getattr(
        harness.add(
            make_heap_reading(10, 0.1),
            make_heap_reading(20, 0.1, executor="2"),
            make_heap_reading(DAY, 0.1),
        ),
        action,
    )()
    job = harness.add(
        make_heap_reading(5, 0.99, delay=30),
        make_heap_reading(15, 0.99, executor="2", delay=30),
    )
    job.flush()
    events = sorted(
        (row["executor_id"], row["ts"], row["event"])
        for row in collect_rows(job.events.read())
    )
    assert [event[1:] for event in events] == list(
        zip(map(at, (5, 10, 15, 20)), ["raised", "cleared"] * 2)
    )
    assert job.set_aside.read().isEmpty()


def test_live_table_reads_only_affected_day_partitions(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, CurrentValues)
    scanned_files = []
    original_matching = KeyedTable.matching

    def spy_matching(*args, **kwargs):
        matched_df = original_matching(*args, **kwargs)
        scanned_files.extend(matched_df.inputFiles())
        return matched_df

    harness.add(update("counter", "c", 0, 1), update("counter", "c", DAY, 2)).drain()
    monkeypatch.setattr(KeyedTable, "matching", spy_matching)
    job = harness.add(update("counter", "c", DAY + 1, 4))
    job.drain()
    assert scanned_files and all("day=2024-12-29" in file for file in scanned_files)
    assert [row.long_value for row in job.read().collect()] == [7]


def test_timer_windows_count_call_two_hours_out_of_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TimerWindows)
    for seconds in (2 * HOUR, 2 * HOUR + 1, 0):
        job = harness.add(update("timer", "t", seconds, 1))
        job.drain()
    assert sum(row.calls for row in job.read().collect()) == 3 * 4


def test_out_of_order_row_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EmitterSessions)
    rows = [update("x", "m", seconds) for seconds in (0, 60, 90.000001)]
    job = harness.add(*rows)
    job.drain()
    assert job.read().count() == 3
    harness.add(update("x", "m", 30, delay=60), rows[2])
    harness.crash_after("process")
    job = harness.job()
    job.flush()
    stored_rows = collect_rows(job.read().orderBy("started_at"))
    sessions = [
        (row["started_at"], row["ended_at"], row["updates"]) for row in stored_rows
    ]
    assert sessions == [(at(0), at(60), 3), (at(90.000001), at(90.000001), 1)]


def test_future_event_time_does_not_close_windows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TimerWindows)
    timer_update = update("timer", "t", 1, 10**9)
    harness.add(timer_update, update("timer", "t", 10**7, 5, delay=2 - 10**7)).drain()
    job = harness.add(timer_update, update("timer", "t", 3, 3 * 10**9))
    job.flush()
    early_windows = [
        row for row in collect_rows(job.read()) if row["window_start"] <= at(0)
    ]
    assert [
        (row["calls"], row["mean_seconds"], row["max_seconds"]) for row in early_windows
    ] == [(2, 2, 3)] * 4


def test_current_values_are_idempotent_on_batch_retry(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CurrentValues)
    increment = update("counter", "c", 0, 5)
    harness.add(increment, update("gauge", "g", 10**6, None)).drain()
    harness.add(increment, update("counter", "c", 1, 2), update("gauge", "g", 5, 0.5))
    harness.crash_after("process")
    job = harness.add(update("counter", "c", 2, 1))
    job.flush()
    result_df = job.read().select("kind", "updates", "long_value", "double_value")
    assert sorted(map(tuple, result_df.collect())) == [
        ("counter", 3, 8, None),
        ("gauge", 2, None, None),
    ]


def test_running_job_ingests_each_update_exactly_once(spark, tmp_path):
    rows = [
        update("gauge", "g", 0),
        update("gauge", "g", 10**6, delay=61),
        update("counter", "c", 5),
    ]
    harness = StreamHarness(spark, tmp_path, ObservationIngest)
    job = harness.add(*rows, rows[0])
    job.interval = 0
    job.start().processAllAvailable()
    harness.add(*rows, update("gauge", "g", 1))
    job.flush()
    assert len(spark.streams.active) == 1
    job.stop()
    assert spark.streams.active == []
    assert dict(job.read().groupBy("destination").count().collect()) == {
        "current": 2,
        "late": 1,
        "quarantine": 1,
    }


def test_forwarder_skips_duplicates_and_completed_batches(spark, tmp_path):
    reports = [
        {
            "report_id": i,
            "app_id": "a",
            "executor_id": "1",
            "report_ts": at(i),
            "json": "{}",
        }
        for i in range(3)
    ]
    sender, network = dry_run(spark)
    harness = StreamHarness(
        spark, tmp_path, ReportForwarder, "http://web.test", sender, table="outbox"
    )
    harness.add(*reports[:2], reports[0])
    harness.crash_after("process")
    harness.add(*reports).flush()
    assert sorted(row.report_id for row in network.requests().collect()) == [0, 1, 2]


def wall_clock_history(job, executor_id: str = "1") -> dict[float, dict]:
    reports = [json.loads(row.json) for row in job.sink.read().collect()]
    executor_reports = sorted(
        (report["date"], report["metrics"])
        for report in reports
        if report["executor"]["id"] == executor_id
    )
    return {
        datetime.fromisoformat(date).timestamp(): metrics
        for date, metrics in executor_reports
    }


def test_wall_clock_reports_every_tick_and_excludes_updates_until_received(
    spark, tmp_path
):
    options = ReportOptions(period=1, metric_filter="kind = 'counter'")
    harness = StreamHarness(spark, tmp_path, WallClockReporter, None, options=options)
    increment = update("counter", "c", 0, 5)
    start_time = time.time()
    future_update = update("counter", "c", 10**10, 1, delay=-(10**10))
    excluded_update = update("gauge", "g", 0, 1, executor="2")
    harness.add(increment, increment, future_update, excluded_update).drain()
    time.sleep(3)
    job = harness.add(increment, update("counter", "c", -2 * HOUR, 100))
    arrival_time = time.time()
    job.drain()
    time.sleep(1)
    harness.job().drain()

    history = wall_clock_history(job)
    assert list(history) == [min(history) + tick for tick in range(len(history))]
    assert start_time <= min(history) < arrival_time - 1 and max(history) <= time.time()
    assert all(
        metrics == {"c": 6}
        for report_time, metrics in history.items()
        if report_time <= arrival_time
    )
    assert history[max(history)] == {"c": 106}
    assert wall_clock_history(job, "2") == dict.fromkeys(history, {})


def test_wall_clock_evicts_idle_processes_when_ttl_is_set(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        WallClockReporter,
        None,
        options=ReportOptions(period=1),
        forget_after=2,
    )
    harness.add(update("counter", "c", 0, 5)).drain()
    time.sleep(3)
    job = harness.job()
    job.drain()
    assert list(wall_clock_history(job).values()) == [{"c": 5}] * 2


def test_wall_clock_tick_skips_state_updates_and_tree_rebuilds_for_idle_processes(
    spark, tmp_path, capsys
):
    metric_trees = []

    class RecordingSink:
        def write(self, reports, batch=None) -> None:
            metric_trees.extend(
                json.loads(row.json)["metrics"] for row in reports.collect()
            )
            reports.explain()

    harness = StreamHarness(
        spark,
        tmp_path,
        WallClockReporter,
        None,
        RecordingSink(),
        ReportOptions(period=1),
    )
    job = harness.add(
        *(update("counter", "c", 0, 5, executor=str(i)) for i in range(20))
    )
    job.drain()
    time.sleep(2)
    query = job._run(once=True)
    query.awaitTermination()
    process_operator, dedup_operator = query.lastProgress.stateOperators
    assert (
        len(metric_trees) >= 40
        and len(metric_trees) % 20 == 0
        and all(tree == {"c": 5} for tree in metric_trees)
    )
    assert (
        process_operator.numRowsUpdated == 1 and "Window" not in capsys.readouterr().out
    )
    assert "rocksdbGetCount" in dedup_operator.customMetrics
    assert not any(spark.conf.get(key, None) for key in job.stream_settings)


def replayed_parts(
    spark, tmp_path, table: str, rows: list[dict], order_by: str | None, **kwargs
) -> list[list[dict]]:
    write_table(tmp_path / "table.parquet", table, rows)
    table_replay = replay.TableReplay(
        spark, str(tmp_path / "table.parquet"), table, order_by, **kwargs
    )
    _, replay_dir = resolve_task_filesystem(table_replay._folder.path)
    return [
        pq.read_table(f"{replay_dir}/held/{part}").to_pylist()
        for part in table_replay.remaining
    ]


def test_replay_by_process_adds_parts_only_for_high_volume_process(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_PART_ROWS", 10)
    rows = [update("counter", "c", i, 1, executor=str(i // 2)) for i in range(200)]
    rows += [
        update("gauge", "g", 200 + i, 1, executor="busy", app_id=None)
        for i in range(25)
    ]
    parts = replayed_parts(
        spark, tmp_path, "observations", rows, "received_at", by_process=True
    )
    assert (
        len(parts) == 5
        and max(sum(row["kind"] == "gauge" for row in part) for part in parts) <= 10
    )
    assert [seq for part in parts for seq in sorted(row["seq"] for row in part)] == [
        row["seq"] for row in rows
    ]


def count_replayed_parts(spark, tmp_path, monkeypatch, query_name: str) -> int:
    """Count a query's replay parts for a fleet of 10 * MAX_PART_ROWS executors, without running its job."""
    part_counts, executor_ids = [], range(100)
    monkeypatch.setattr(replay, "MAX_PART_ROWS", 10)
    monkeypatch.setattr(
        replay.TableReplay,
        "run_live",
        lambda self, job: part_counts.append(len(self.remaining)),
    )
    monkeypatch.setattr(
        replay.TableReplay,
        "run",
        lambda self, job_factory: self.run_live(None) or job_factory(self.stream),
    )
    tables = {
        "observations": [
            update("gauge", "jvm.heap.usage", i, 0.5, executor=str(i))
            for i in executor_ids
        ],
        "snapshots": [
            snapshot("counter", "c", 1, executor=str(i)) for i in executor_ids
        ],
        "emitters": [],
    }
    for table, rows in tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)
    QUERIES[query_name](spark, str(tmp_path))
    return part_counts[0]


def test_wall_clock_micro_batch_count_does_not_grow_with_fleet_size(
    spark, tmp_path, monkeypatch
):
    assert count_replayed_parts(spark, tmp_path, monkeypatch, "wall_clock_reports") == 3


@pytest.mark.parametrize("count", [3, 30])
def test_replay_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch, count
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    original_limit = spark.conf.get(conf_key)

    def spy_parquet(writer, path: str) -> None:
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    rows = [update("counter", "c", i, 1) for i in range(90)]
    parts = replayed_parts(
        spark, tmp_path, "observations", rows[::-1], "received_at", parts=count
    )
    assert (
        writer_limits[0] > 3
        and spark.conf.get(conf_key) == original_limit
        and len(parts) == count
    )
    assert [seq for part in parts for seq in sorted(row["seq"] for row in part)] == [
        row["seq"] for row in rows
    ]
