"""Tests for ingesting tables, JSON lines and metric files. The malformed lines are synthetic test data."""

import json
import math

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, document, create_df, update, write_table
from tickwire.functions.clock import DAY
from tickwire.plans.ingest import (
    MetricFileFollower,
    ReceivedReports,
    ingest_observations,
    ingest_snapshot_lines,
    load_metric_files,
)
from tickwire.sources import text_files
from tickwire.sources.metric_files import HEADERS
from tickwire.sources.tables import read_table

T = int(at(0).timestamp())

GAUGE_LINES = [
    "7",
    "9223372036854775808",
    "-1.5E3",
    "-Infinity",
    "null",
    "",
    "true",
    'é,"b"',
    "0x10",
    " 1",
    "1d",
]
FILES = {
    "a.1.jvm.odd 'name':[x].csv": "t,value\r\n"
    + "".join(f"{T + n},{text}\r\n" for n, text in enumerate(GAUGE_LINES)),
    "_a.1.count.csv": f"t,count\n{T},1\nt,count\n\n{T},2\n{T},n/a\n{T + 1},1,1\n{'9' * 18},1\n{T + 2},3",
    "sub/folder/a.2.wait.csv": (
        f"{HEADERS['timer']}\n{T},3,500,2,1,4,5,6,7,8,9,10,0.1,0.2,0.3,0.4,calls/second,milliseconds\n"
    ),
    "a.2.size.csv": f"{HEADERS['histogram']}\n{T},3,2000,2,1,4,5,6,7,8,9,10\n{T + 1},3,2000\n",
    "a.2.hits.csv": f"{HEADERS['meter']}\n{T},3,1,2,3,4,events/second\n",
    "a.2.empty.csv": "",
    "a.2.other.csv": "time,reading\n1,2\n",
    "notes.csv": "t,value\n1,2\n",
}


def write_files(directory, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def non_null_fields(df) -> list[dict]:
    rows = sorted(collect_rows(df), key=lambda row: (row["kind"], row["report_ts"]))
    key_columns = ("app_id", "executor_id", "report_ts", "kind", "name")
    return [
        {
            name: row[name]
            for name in row
            if row[name] is not None and name not in key_columns
        }
        for row in rows
    ]


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_load_metric_files(spark, tmp_path, block_bytes):
    snapshots_df, quarantined_df = load_metric_files(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path), block_bytes
    )
    stats = {
        "mean": 2,
        "min": 1,
        "stddev": 4,
        "median": 5,
        "p75": 6,
        "p95": 7,
        "p98": 8,
        "p99": 9,
        "p999": 10,
    }
    stats_ns = {name: milliseconds * 1e6 for name, milliseconds in stats.items()}
    rate_columns = ["mean_rate", "m1_rate", "m5_rate", "m15_rate"]
    assert non_null_fields(snapshots_df) == [
        {"count": 2},
        {"long_value": 7},
        *({"double_value": value} for value in (2.0**63, -1500.0, -math.inf)),
        {},
        {},
        *(
            {"json_value": text}
            for text in ("true", '"é,\\"b\\""', '"0x10"', '" 1"', '"1d"')
        ),
        {"count": 3, "max": 2000, **stats},
        {"count": 3, **dict(zip(rate_columns, [1, 2, 3, 4]))},
        {
            "count": 3,
            "max": 5e8,
            **stats_ns,
            **dict(zip(rate_columns, [0.1, 0.2, 0.3, 0.4])),
        },
    ]
    reasons = {
        row["reason"]: row["count"]
        for row in quarantined_df.groupBy("reason").count().collect()
    }
    assert reasons == {
        "bad_line": 6,
        "unterminated_line": 1,
        "empty_file": 1,
        "unknown_header": 1,
        "bad_file_name": 1,
    }


def test_flat_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "ENTRIES_PER_BATCH", 3)
    root_batch = pa.RecordBatch.from_pylist(
        [{"path": "", "is_folder": True}], text_files._ENTRY_SCHEMA
    )
    batches = text_files._expand_folders(
        f"file:{write_files(tmp_path, FILES)}", True, iter([root_batch])
    )
    assert [batch.num_rows for batch in batches] == [0, 3, 3, 2]


def test_ingests_growing_files_incrementally(spark, tmp_path):
    def run_follower(files: dict[str, str]) -> MetricFileFollower:
        follower = MetricFileFollower(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
        follower.run(block_bytes=40)
        return follower

    for fraction in (0.04, 0.3, 1):
        follower = run_follower(
            {
                name: content[: int(len(content) * fraction)]
                for name, content in FILES.items()
            }
        )
    full_load = load_metric_files(spark, str(tmp_path / "in"), str(tmp_path / "once"))
    assert_same_rows(follower.snapshots.read(), full_load.stored)
    expected_quarantined_df = full_load.quarantined.filter(
        "reason NOT IN ('unterminated_line', 'empty_file')"
    )
    assert_same_rows(
        follower.quarantine.read().drop("start"), expected_quarantined_df.drop("start")
    )

    output_paths = sorted((tmp_path / "out").rglob("*"))
    run_follower(FILES)
    assert sorted((tmp_path / "out").rglob("*")) == output_paths

    follower_after_overwrite = run_follower({"_a.1.count.csv": f"t,count\n{T},9\n"})
    assert non_null_fields(
        follower_after_overwrite.snapshots.read().filter("kind = 'counter'")
    ) == [{"count": 9}]


def test_malformed_snapshot_lines_are_quarantined(spark, tmp_path):
    base_row = {
        "app_id": "a",
        "executor_id": "1",
        "report_ts": "2024-12-28T00:00:00.001",
        "kind": "counter",
        "name": "c",
    }
    overrides = [
        {"count": 1},
        {"count": 1},
        {"name": "d"},
        {"kind": "x"},
        {"count": "x"},
    ]
    rows = [*(base_row | override for override in overrides), {}]
    input_dir = write_files(
        tmp_path / "in",
        {
            "lines.json": "".join(json.dumps(row) + "\n" for row in rows)
            + '{"app_id": "a'
        },
    )
    for _ in range(2):
        stored_df, quarantined_df = ingest_snapshot_lines(
            spark, input_dir, str(tmp_path)
        )
    assert sorted(
        (row["status"], row["copies"], row["report_ts"])
        for row in collect_rows(stored_df)
    ) == [
        ("incomplete", 1, at(0.001)),
        ("ok", 2, at(0.001)),
    ]
    assert (
        sorted(row.status for row in quarantined_df.collect())
        == ["unknown_kind"] + ["unreadable"] * 3
    )


def test_late_arriving_rows_are_merged_into_their_event_date(spark, tmp_path):
    first_batch = [
        update("gauge", "g", 1),
        update("gauge", "g", 2),
        update("other", "g", 3),
    ]
    second_batch = [
        *first_batch[1:],
        update("gauge", "g", 4, delay=DAY),
        update("gauge", "g", DAY),
    ]
    for rows in (first_batch, second_batch):
        stored_df, quarantined_df = ingest_observations(
            create_df(spark, "observations", rows), str(tmp_path)
        )
    assert sorted(row["ts"] for row in collect_rows(stored_df)) == [
        at(1),
        at(2),
        at(4),
        at(DAY),
    ]
    assert quarantined_df.count() == 1


def test_rejects_table_with_missing_columns(spark, tmp_path):
    write_table(
        tmp_path / "observations.parquet",
        "seq bigint, name string",
        [{"seq": 1, "name": "x"}],
    )
    with pytest.raises(ValueError, match="lacks the columns app_id, executor_id, ts"):
        read_table(spark, str(tmp_path), "observations")


def test_upsert_keeps_highest_line_id_across_runs(spark, tmp_path):
    def ingest(*line_ids: int) -> dict[int, str]:
        lines = [
            {
                "line_id": n,
                "received_at": at(9),
                "body": document({"n": n}) if n else "ping",
            }
            for n in line_ids
        ]
        statuses_df = ReceivedReports(spark, str(tmp_path)).ingest(
            create_df(spark, "received_lines", lines)
        )
        return {row.line_id: row.status for row in statuses_df.collect()}

    assert ingest(0, 5) == {0: "not_json", 5: "stored"}
    assert ingest(0, 3, 5) == {0: "not_json", 3: "replaced", 5: "stored"}
    assert ingest(4) == {4: "replaced"}
    store = ReceivedReports(spark, str(tmp_path))
    assert [row.line_id for row in store.reports.read().collect()] == [5]
    assert [(row.body, row.status) for row in store.quarantine.read().collect()] == [
        ("ping", "not_json")
    ]
