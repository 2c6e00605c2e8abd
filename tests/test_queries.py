"""Test every query on full tables against its SQL definition or a brute-force reference implementation."""

import hashlib
import json
import math
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    as_number,
    group_rows,
    json_type,
    flatten_tree,
    parse_metrics,
    deduplicate,
    parse_strict_json,
    walk,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import read_rows
from tickwire.catalog import QUERIES
from tickwire.definitions import load_definition, expand_sql, has_definition
from tickwire.operators.payloads import FIELDS, PAYLOAD_COLUMNS
from tickwire.schemas import EMITTER_KEY, QUANTILES, REPORT_KEY_COLUMNS, SERIES_KEY

pytestmark = pytest.mark.parametrize("tables", ["fleet", "odd"])


def parametrize_queries(*names: str):
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(request, spark, data_dirs):
    """Run the selected tests' queries concurrently, since a single query would leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda name, tables: QUERIES[name](spark, data_dirs[tables]).toArrow(),
                case["name"],
                case["tables"],
            )
            for case in selected_cases
            if case["tables"] in data_dirs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, tables, data_dir) -> pa.Table:
    return running[name, tables].result()


@pytest.fixture
def data_dir(data_dirs, tables) -> str:
    return data_dirs[tables]


def sql_rows(statement: str, data_dir: str) -> list[dict]:
    return collect_rows(run_sql(expand_sql(statement), data_dir))


@parametrize_queries(*filter(has_definition, QUERIES))
def test_query_matches_sql_definition(name, result, data_dir):
    expected = run_sql(load_definition(name), data_dir)
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@parametrize_queries("encode_json")
def test_encode_json(result, data_dir):
    json_by_key = {
        key: row["json"]
        for key, (row,) in group_rows(collect_rows(result), REPORT_KEY_COLUMNS).items()
    }
    assert not any("\n" in text or "\r" in text for text in json_by_key.values())
    assert {
        key: parse_strict_json(text) for key, text in json_by_key.items()
    } == brute_force.documents(data_dir)


@parametrize_queries("wall_clock_reports")
def test_final_wall_clock_reports_include_all_updates(result, data_dir):
    # When several counters map to this path, the one whose name sorts last takes precedence.
    final_totals_sql = """
        SELECT app_id, executor_id, arg_max(total, name) AS total
        FROM (SELECT app_id, executor_id, name,
                     sum(long_value) FILTER (kind = 'counter' AND name IN (
                         'executor.rowsScanned', concat_ws('.', app_id, executor_id, 'executor.rowsScanned')
                     ))::DOUBLE AS total
              FROM {{checked_updates}} WHERE status = 'accepted' GROUP BY ALL)
        GROUP BY ALL"""
    reports = group_rows(
        collect_rows(result.drop_columns("json").sort_by("report_ts")), EMITTER_KEY
    )
    for rows in reports.values():
        ticks = [row["report_ts"].timestamp() / 5 for row in rows]
        assert ticks == sorted(set(map(int, ticks)))
    final_totals = [
        dict(zip(EMITTER_KEY, emitter), total=rows[-1]["rows_scanned"])
        for emitter, rows in reports.items()
    ]
    assert_same_rows(final_totals, sql_rows(final_totals_sql, data_dir), EMITTER_KEY)


@parametrize_queries("metric_anomalies")
def test_anomalies_rank_all_windows_per_day_by_finite_score(result, data_dir):
    window_counts_sql = """
        SELECT ts::DATE AS day, count(DISTINCT (app_id, executor_id, epoch_us(ts) // 20000000)) AS windows
        FROM {{identified_updates}}
        WHERE CASE WHEN kind = 'gauge' THEN long_value IS NOT NULL OR isfinite(double_value)
                   WHEN kind = 'timer' THEN long_value >= 0
                   WHEN kind IN ('counter', 'histogram', 'meter') THEN long_value IS NOT NULL END
        GROUP BY day"""
    rows_by_day = group_rows(collect_rows(result.sort_by("place")), ["day"])
    for expected in sql_rows(window_counts_sql, data_dir):
        ranks, scores = zip(
            *(
                (row["place"], row["score"])
                for row in rows_by_day.pop((expected["day"],))
            )
        )
        assert list(ranks) == list(range(1, expected["windows"] + 1))
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
    assert not rows_by_day


def _received_nodes(data_dir: str) -> list[dict]:
    return [
        {
            "line": line,
            "path": ".".join(keys),
            "depth": len(keys),
            "value": value,
            "type": json_type(value),
        }
        for line in read_rows(data_dir, "received_lines")
        for keys, value in walk(parse_metrics(line["body"]) or {})
    ]


@parametrize_queries("flatten_reports")
def test_flatten_reports(result, data_dir):
    expected = [
        {
            "line_id": node["line"]["line_id"],
            "path": node["path"],
            "depth": node["depth"],
            "value_type": node["type"],
            "number_value": as_number(node["value"]),
            "text_value": {
                "string": node["value"],
                "boolean": json.dumps(node["value"]),
            }.get(node["type"]),
        }
        for node in _received_nodes(data_dir)
        if node["type"] != "object"
    ]
    assert_same_rows(result, expected)


@parametrize_queries("field_catalog")
def test_field_catalog(result, data_dir):
    expected = []
    non_null_nodes = (
        node for node in _received_nodes(data_dir) if node["type"] != "null"
    )
    for (path,), nodes in group_rows(non_null_nodes, ["path"]).items():
        types, timestamps = [node["type"] for node in nodes], [
            node["line"]["received_at"] for node in nodes
        ]
        type_counts = {
            f"{kind}s": types.count(kind)
            for kind in ("object", "number", "string", "boolean", "array")
        }
        time_range = {"first_seen": min(timestamps), "last_seen": max(timestamps)}
        expected.append(
            {
                "path": path,
                "has_conflict": len(set(types)) > 1,
                **type_counts,
                **time_range,
            }
        )
    assert_same_rows(result, expected)


@parametrize_queries("index_conflicts")
def test_index_conflicts(result, data_dir):
    expected, mappings = [], {}
    nodes = sorted(
        _received_nodes(data_dir),
        key=lambda node: (node["line"]["received_at"], node["line"]["line_id"]),
    )
    for node in nodes:
        line_id = node["line"]["line_id"]
        day = node["line"]["received_at"].date()
        if node["type"] != "null":
            mapping = mappings.setdefault(
                (day, node["path"]), {"mapped_type": node["type"], "mapped_by": line_id}
            )
            if node["type"] != mapping["mapped_type"]:
                expected.append(
                    dict(
                        mapping,
                        line_id=line_id,
                        day=day,
                        path=node["path"],
                        value_type=node["type"],
                    )
                )
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries("restore_payloads")
def test_restore_payloads(result, data_dir):
    kinds = {(True, False): "histogram", (False, True): "meter", (True, True): "timer"}
    expected = []
    for node in _received_nodes(data_dir):
        leaves = flatten_tree(node["value"]) if node["type"] == "object" else {}
        stats = {name: as_number(leaves.get(field)) for name, field in FIELDS.items()}
        kind = kinds.get((stats["p95"] is not None, stats["m1_rate"] is not None))
        if (
            kind
            and (line := brute_force.parse_received_line(node["line"]))["status"]
            == "valid"
        ):
            key = {name: line[name] for name in ["line_id", *REPORT_KEY_COLUMNS]} | {
                "metric_path": node["path"],
                "kind": kind,
            }
            expected.append(
                key
                | dict.fromkeys(FIELDS)
                | {name: stats[name] for name in PAYLOAD_COLUMNS[kind]}
            )
    assert {row["kind"] for row in expected} == set(PAYLOAD_COLUMNS)
    assert_same_rows(result, expected, ["line_id", "metric_path"])


@parametrize_queries("changed_leaves")
def test_changed_leaves(result, data_dir):
    expected = []
    for reports in group_rows(
        deduplicate(read_rows(data_dir, "outbox"), "report_id"), EMITTER_KEY
    ).values():
        old = {}
        for report in sorted(
            reports, key=lambda row: (row["report_ts"], row["report_id"])
        ):
            new = flatten_tree(parse_metrics(report["json"]))
            for path in old.keys() | new.keys():
                change = (
                    "added"
                    if path not in old
                    else "removed" if path not in new else "changed"
                )
                if change != "changed" or (json_type(old[path]), old[path]) != (
                    json_type(new[path]),
                    new[path],
                ):
                    numbers = {
                        "old_number": as_number(old.get(path)),
                        "new_number": as_number(new.get(path)),
                    }
                    expected.append(
                        {
                            "report_id": report["report_id"],
                            "path": path,
                            "change_type": change,
                            **numbers,
                        }
                    )
            old = new
    assert_same_rows(result, expected)


@parametrize_queries("ingest_received_reports")
def test_ingest_received_reports(result, data_dir):
    expected = [
        brute_force.parse_received_line(line)
        for line in read_rows(data_dir, "received_lines")
    ]
    for lines in group_rows(
        (line for line in expected if line["status"] == "valid"), REPORT_KEY_COLUMNS
    ).values():
        for line in lines:
            line["status"] = (
                "stored"
                if line["line_id"] == max(other["line_id"] for other in lines)
                else "replaced"
            )
    assert_same_rows(result, expected, ["line_id"])


@parametrize_queries("export_search_bulk")
def test_export_search_bulk(result, data_dir):
    lines = [
        line | brute_force.parse_received_line(line)
        for line in read_rows(data_dir, "received_lines")
    ]
    expected = []
    entries = collect_rows(result.drop_columns("file_name"))
    for (app_id, executor_id, ts), valid_lines in group_rows(
        (line for line in lines if line["status"] == "valid"), REPORT_KEY_COLUMNS
    ).items():
        iso_ts = ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        report = json.loads(
            max(valid_lines, key=lambda line: line["line_id"])["body"]
        ) | {"@timestamp": iso_ts}
        doc_id = hashlib.sha256(
            f"{app_id}\n{executor_id}\n{iso_ts}".encode()
        ).hexdigest()
        metadata = {
            "timestamp_text": iso_ts,
            "index_name": f"spark-{ts:%Y.%m.%d}",
            "doc_id": doc_id,
        }
        leaf_count = sum(
            not isinstance(value, dict) for _, value in walk(report["metrics"])
        )
        expected.append(
            {
                "app_id": app_id,
                "executor_id": executor_id,
                **metadata,
                "leaf_count": leaf_count,
                "json": report,
            }
        )
    assert all(
        entry.pop("pair_bytes") == len(entry["json"].encode()) + 114
        for entry in entries
    )
    assert_same_rows(
        [entry | {"json": json.loads(entry["json"])} for entry in entries],
        expected,
        ["doc_id"],
    )


@parametrize_queries("sink_http")
def test_http_requests(result, data_dir):
    expected_sql = """
        SELECT report_id, 'POST' AS method, host, port, target, 'application/json; charset=utf-8' AS content_type,
               json AS body, strlen(json) AS body_bytes, 1000 AS connect_timeout_ms
        FROM {{addressed_outbox}} WHERE transport = 'http'"""
    assert_same_rows(
        result.drop_columns("user_agent"), sql_rows(expected_sql, data_dir)
    )
    assert all(
        re.fullmatch(r"\w+/\S+ Spark/\S+ \w+/\S+", agent)
        for agent in result["user_agent"].to_pylist()
    )


@parametrize_queries("sink_failures")
def test_dead_letters(result, data_dir):
    expected_sql = """
        SELECT report_id, app_id, executor_id, report_ts, url, json,
               CASE WHEN NOT configured THEN 'no_settings' WHEN transport = 'none' THEN 'bad_url'
                    WHEN down THEN 'io_error' END AS reason
        FROM {{addressed_outbox}} WHERE reason IS NOT NULL"""
    assert_same_rows(result.drop_columns("error"), sql_rows(expected_sql, data_dir))
    assert all(result["error"].to_pylist())


@parametrize_queries("heap_level_shifts")
def test_heap_level_shifts(result, data_dir):
    expected = []
    for key, readings in group_rows(
        sql_rows("FROM {{heap_readings}} ORDER BY ts, seq", data_dir), EMITTER_KEY
    ).items():
        for phase, values in enumerate(
            brute_force.segment_phases([row["heap_usage"] for row in readings]), start=1
        ):
            segment, readings = readings[: len(values)], readings[len(values) :]
            span = {
                "started_at": segment[0]["ts"],
                "ended_at": segment[-1]["ts"],
                "readings": len(segment),
            }
            expected.append(
                dict(
                    zip(EMITTER_KEY, key),
                    phase=phase,
                    mean_usage=sum(values) / len(values),
                    **span,
                )
            )
    assert_same_rows(result, expected)


def _distribution_updates(data_dir: str) -> dict[tuple, list[dict]]:
    predicate = "(kind = 'histogram' AND long_value IS NOT NULL) OR (kind = 'timer' AND long_value >= 0)"
    return group_rows(
        sql_rows("FROM {{identified_updates}} WHERE " + predicate, data_dir), SERIES_KEY
    )


def _rank_bounds(
    values: list[int], permille: int, rank_error: float
) -> tuple[float, float]:
    values, quantile = sorted(values), permille / 1000
    ranks = math.floor((quantile - rank_error) * len(values)) - 1, math.ceil(
        (quantile + rank_error) * len(values)
    )
    return tuple(float(values[min(max(rank, 0), len(values) - 1)]) for rank in ranks)


@parametrize_queries("approx_percentiles")
def test_approximate_percentiles(result, data_dir):
    updates = _distribution_updates(data_dir)
    estimates = group_rows(collect_rows(result), SERIES_KEY)
    assert estimates.keys() == updates.keys()
    for series, rows in estimates.items():
        assert len(rows) == len(
            {
                update["ts"].replace(second=0, microsecond=0)
                for update in updates[series]
            }
        )
        for row in rows:
            values = [
                update["long_value"]
                for update in updates[series]
                if update["ts"] < row["report_ts"]
            ]
            assert row["count"] == len(values)
            for quantile, permille in QUANTILES.items():
                low, high = _rank_bounds(values, permille, 0.001)
                assert low <= row[quantile] <= high


@parametrize_queries("sample_distributions")
def test_sampling_keeps_all_rows_of_small_series(result, data_dir):
    expected = [
        {column: update[column] for column in ["seq", *SERIES_KEY, "ts", "long_value"]}
        | {"population": len(updates)}
        for updates in _distribution_updates(data_dir).values()
        for update in updates
    ]
    assert_same_rows(result, expected)


@parametrize_queries("fleet_percentile_rollup")
def test_fleet_percentile_rollup(result, data_dir):
    calls = sql_rows(
        "SELECT *, unnest([ts::DATE::VARCHAR, 'all']) AS span FROM {{timed_calls}}",
        data_dir,
    )
    calls_by_key = group_rows(calls, ["metric", "span"])
    estimates = group_rows(collect_rows(result), ["metric", "span"])
    assert estimates.keys() == calls_by_key.keys()
    for key, (row,) in estimates.items():
        assert row["calls"] == len(calls_by_key[key])
        for quantile in ("median", "p95", "p99"):
            low, high = _rank_bounds(
                [call["long_value"] for call in calls_by_key[key]],
                QUANTILES[quantile],
                0,
            )
            assert 0.995 * low <= row[quantile] <= 1.005 * high


@parametrize_queries("approx_series_counts")
def test_approximate_series_counts(result, data_dir):
    exact_counts_sql = """
        SELECT span, count(DISTINCT (app_id, executor_id, kind, name)) AS series,
               count(DISTINCT (app_id, executor_id)) AS emitters
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%dT%H'), ts::DATE::VARCHAR, 'all']) AS span
              FROM {{identified_updates}})
        GROUP BY span ORDER BY span"""
    for row, expected in zip(
        collect_rows(result.sort_by("span")),
        sql_rows(exact_counts_sql, data_dir),
        strict=True,
    ):
        assert row.pop("span") == expected.pop("span")
        assert row == pytest.approx(expected, rel=0.03, abs=1)
