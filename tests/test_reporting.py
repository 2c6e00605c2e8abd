"""Tests for report documents and the batch jobs that write them."""

import json
from pathlib import Path

import pytest

from tests.support.compare import close, collect_rows
from tests.support.rows import at, document, create_df, snapshot, update
from tickwire.functions.units import Units
from tickwire.operators.documents import build_reports, document_summaries
from tickwire.operators.leaves import COLLISION_FREE, assign_series_paths
from tickwire.options import ReportOptions
from tickwire.schemas import RATES, STATISTICS


def parse_reports(documents_df) -> list[dict]:
    reports = (json.loads(row["json"]) for row in collect_rows(documents_df))
    return sorted(
        reports, key=lambda report: (report["executor"]["id"], report["date"])
    )


def statistics(value: float) -> dict:
    return dict.fromkeys(STATISTICS, value) | {"stddev": 0.0}


def distribution(value: float) -> dict:
    percentiles = dict.fromkeys(["75th", "95th", "98th", "99th", "999th"], value)
    summary_stats = dict.fromkeys(["min", "max", "mean", "median"], value)
    return {"count": 1, "stddev": 0, "percentile": percentiles, **summary_stats}


def rate(value: float) -> dict:
    return {"rate": dict.fromkeys(["mean", "1m", "5m", "15m"], value)}


ALL_KINDS = [
    snapshot("gauge", "jvm.heap.usage", 0.123456789012),
    snapshot("gauge", "jvm.PS-MarkSweep.count", 3),
    snapshot("counter", "HiveExternalCatalog.fileCacheHits", 7),
    snapshot("histogram", "CodeGenerator.sourceCodeSize", 1, **statistics(2_000.0)),
    snapshot(
        "meter",
        "shuffleService.blockTransferRateBytes",
        10,
        **dict.fromkeys(RATES, 2.0),
    ),
    snapshot(
        "timer",
        "DAGScheduler.messageProcessingTime",
        1,
        **statistics(5e8),
        **dict.fromkeys(RATES, 0.2),
    ),
]


def test_builds_full_report_with_all_metric_kinds(spark):
    emitter = {
        "registration_id": 1,
        "app_id": "a",
        "executor_id": "1",
        "app_name": "job-1",
        "host": "host-0",
    }
    input_dfs = create_df(spark, "snapshots", ALL_KINDS), create_df(
        spark, "emitters", [emitter]
    )
    assert parse_reports(
        build_reports(*input_dfs, ReportOptions(short_floats=True))
    ) == [
        {
            "hostName": "host-0",
            "application": {"name": "job-1", "id": "a"},
            "executor": {"id": "1"},
            "date": "2024-12-28T00:00:00.000+0000",
            "metrics": {
                "jvm": {"heap": {"usage": 0.12345679}, "ps_mark_sweep": {"count": 3}},
                "hive_external_catalog": {"file_cache_hits": 7},
                "code_generator": {"source_code_size": distribution(2e-6)},
                "shuffle_service": {
                    "block_transfer_rate_bytes": {"count": 10, **rate(2)}
                },
                "dag_scheduler": {
                    "message_processing_time": distribution(0.5) | rate(0.2)
                },
            },
        }
    ]


def test_applies_units_metric_filter_and_time_zone(spark):
    options = ReportOptions(
        metric_filter="kind IN ('histogram', 'timer')",
        units=Units("milliseconds", "minutes", False),
        zone="-05:00",
    )
    (report,) = parse_reports(
        build_reports(create_df(spark, "snapshots", ALL_KINDS), None, options)
    )
    assert "hostName" not in report and report["application"]["name"] == ""
    assert report["date"] == "2024-12-27T19:00:00.000-0500"
    assert report["metrics"] == {
        "code_generator": {"source_code_size": distribution(2_000)},
        "dag_scheduler": {"message_processing_time": distribution(500) | rate(12)},
    }


def test_type_mismatch_nulls_only_the_affected_summary_metric(spark):
    invalid_values = ["NaN", "0.5", "", True, [0.5], {"usage": 1}]
    invalid_trees = [
        *({"heap": {"usage": value}} for value in invalid_values),
        7,
        [{"heap": {"usage": 1}}],
        {"heap": []},
    ]
    rows = [
        {
            "json": document({"jvm": tree, "executor": {"rows_scanned": 3}}).replace(
                " ", ""
            )
        }
        for tree in invalid_trees
    ]
    summaries_df = document_summaries(create_df(spark, "json string", rows))
    summary_rows = summaries_df.select(
        "app_id", "heap_usage", "rows_scanned", "leaf_count"
    ).collect()
    assert list(map(tuple, summary_rows)) == [("a", None, 3, 2)] * len(rows)


def test_flags_only_series_with_colliding_paths(spark):
    series = [
        ("gauge", "queue", "1"),
        ("timer", "queue.wait", "1"),
        ("gauge", "queued", "1"),
        ("gauge", "queue", "2"),
    ]
    series += [("gauge", "heapUsed", "2"), ("counter", "heap_used", "2")]
    rows = [
        snapshot(kind, metric, executor=executor) for kind, metric, executor in series
    ]
    paths_df = assign_series_paths(create_df(spark, "snapshots", rows))
    assert {row.name for row in paths_df.filter(COLLISION_FREE).collect()} == {
        "a.1.queued",
        "a.2.queue",
    }
