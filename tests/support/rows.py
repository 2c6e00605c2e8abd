"""Builders for small test inputs. All IDs, hosts, URLs and documents in the tests are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_rows
from tickwire.schemas import TABLE_SCHEMAS

# Aligned to five-second, day and decay era boundaries, measured from the Unix epoch.
T0 = datetime(2024, 12, 28, tzinfo=UTC)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SEQ = itertools.count(1)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def _value_column(value) -> dict:
    return (
        {}
        if value is None
        else {
            {int: "long_value", float: "double_value", str: "json_value"}[
                type(value)
            ]: value
        }
    )


def update(
    kind: str,
    metric: str,
    seconds: float,
    value=None,
    *,
    app="a",
    executor="1",
    delay=0.0,
    **columns,
) -> dict:
    """Build an `observations` row. The type of `value` determines which value column is set."""
    return {
        "seq": next(_SEQ),
        "app_id": app,
        "executor_id": executor,
        "ts": at(seconds),
        "received_at": at(seconds + delay),
        "kind": kind,
        "name": f"{app}.{executor}.{metric}",
        "long_value": None,
        "double_value": None,
        "json_value": None,
        **_value_column(value),
        **columns,
    }


def snapshot(
    kind: str, metric: str, value=None, *, seconds=0.0, app="a", executor="1", **columns
) -> dict:
    """Build a `snapshots` row. `value` is the reading for a gauge and the count for any other kind."""
    value_fields = _value_column(value) if kind == "gauge" else {"count": value}
    key = {
        "app_id": app,
        "executor_id": executor,
        "report_ts": at(seconds),
        "name": f"{app}.{executor}.{metric}",
    }
    return {**key, "kind": kind, **value_fields, **columns}


def document(
    metrics, *, date="2024-12-28T00:00:05.000+0000", app="a", executor="1", **overrides
) -> str:
    envelope = {
        "hostName": "h",
        "application": {"name": "job", "id": app},
        "executor": {"id": executor},
    }
    return json.dumps(
        {**envelope, "date": date, "metrics": metrics, **overrides}, ensure_ascii=False
    )


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is a table name or a DDL string of primitive columns, e.g. `a string, b int`."""
    columns = (
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    )
    return pa.Table.from_pylist(
        rows, pa.schema((name, _TYPES[data_type]) for name, data_type in columns)
    )


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))
