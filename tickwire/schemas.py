"""Data model terminology and the declared schema of every input table.

An *emitter* is one process. A *series* is one metric of one emitter. An *update* (a row of `observations`)
changes a series, a *snapshot* is the state of a series at a point in time, and a *report* contains all of one
emitter's metrics at a point in time.
"""

EMITTER_KEY = ["app_id", "executor_id"]
SERIES_KEY = [*EMITTER_KEY, "kind", "name"]
REPORT_KEY_COLUMNS = [*EMITTER_KEY, "report_ts"]
REPORT_KEY_SCHEMA = "app_id string, executor_id string, report_ts timestamp"

# Listed in the order they are written to a report, which determines precedence when paths collide.
KINDS = ["gauge", "counter", "histogram", "meter", "timer"]
DISTRIBUTION_KINDS = ["histogram", "timer"]
RATE_KINDS = ["meter", "timer"]

# Reported quantiles, in thousandths.
QUANTILES = {"median": 500, "p75": 750, "p95": 950, "p98": 980, "p99": 990, "p999": 999}

VALUE_COLUMNS = ["long_value", "double_value", "json_value"]
STATISTICS = ["min", "max", "mean", "stddev", *QUANTILES]
RATES = ["mean_rate", "m1_rate", "m5_rate", "m15_rate"]

SNAPSHOT_TYPES = {
    "app_id": "string",
    "executor_id": "string",
    "report_ts": "timestamp",
    "kind": "string",
    "name": "string",
    "long_value": "bigint",
    "double_value": "double",
    "json_value": "string",
    "count": "bigint",
    **dict.fromkeys([*STATISTICS, *RATES], "double"),
}
SNAPSHOT_COLUMNS = list(SNAPSHOT_TYPES)

TABLE_SCHEMAS = {
    "observations": (
        "seq bigint, app_id string, executor_id string, ts timestamp, received_at timestamp, kind string, "
        "name string, long_value bigint, double_value double, json_value string"
    ),
    "snapshots": ", ".join(
        f"{name} {data_type}" for name, data_type in SNAPSHOT_TYPES.items()
    ),
    "metric_files": "file_name string, content string",
    "emitters": (
        "registration_id bigint, app_id string, executor_id string, app_name string, host string, "
        "registered_at timestamp"
    ),
    "sink_settings": "app_id string, url string, poll_period string, poll_unit string",
    "outbox": "report_id bigint, app_id string, executor_id string, report_ts timestamp, json string",
    "send_attempts": (
        "attempt_id bigint, report_id bigint, url string, attempted_at timestamp, elapsed_ms int, "
        "status int, error string"
    ),
    "outages": "outage_id bigint, url string, starts_at timestamp, ends_at timestamp",
    "received_lines": "line_id bigint, received_at timestamp, transport string, body string",
    "executor_exits": "exit_id bigint, app_id string, executor_id string, ended_at timestamp, failed boolean",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}

# The (kind, name) of each metric used by the analyses.
HEAP_USAGE = ("gauge", "jvm.heap.usage")
HEAP_BYTES = ("gauge", "jvm.heap.usedBytes")
GC_MILLIS = ("gauge", "jvm.GC-Pauses.totalMillis")
ROWS_SCANNED = ("counter", "executor.rowsScanned")
BYTES_FETCHED = ("meter", "ShuffleIO.bytesFetched")
TASK_TIME = ("timer", "executor.taskRunTime")
