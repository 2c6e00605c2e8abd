"""Send reports from the executors and record the outcome of each delivery.

A failed send affects only one document and is not retried. Spark reruns lost tasks, so a receiver may get a
document twice and should deduplicate by report key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64
from pyspark.sql.types import IntegerType, StringType

from tickwire.functions.urls import route
from tickwire.scale.sliced import shuffle_partitions
from tickwire.schemas import REPORT_KEY_COLUMNS
from tickwire.sinks.connectors import (
    Connector,
    HttpConnector,
    Network,
    StdoutConnector,
    TcpConnector,
)
from tickwire.storage.folders import materialize
from tickwire.storage.tables import BatchTable

_REPORT_SCHEMA = "report_id bigint, app_id string, executor_id string, report_ts timestamp, url string"
DELIVERIES_SCHEMA = f"{_REPORT_SCHEMA}, transport string, outcome string, reason string, status int, error string, json string"
DEAD_LETTERS_SCHEMA = f"{_REPORT_SCHEMA}, reason string, error string, json string"

DOCUMENTS_PER_TASK = 2_000
OPEN_ERROR_PREFIX = "cannot open the connector: "
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


def validate_url(spark: SparkSession, url: str) -> None:
    """Raise `ValueError` unless `url` is a valid HTTP or TCP destination."""
    if (
        spark.sql("VALUES (0)").select(route(lit(url))["transport"]).first()[0]
        == "none"
    ):
        raise ValueError(
            f"cannot send to {url!r}: expected http(s)://host[:port][/path] or tcp://host:port"
        )


def route_reports(reports: DataFrame, destination: DataFrame | str) -> DataFrame:
    """Add `url` and routing columns to each report, from per-application settings or a single URL.

    An invalid URL in the settings table disables only its application; an invalid single URL raises `ValueError`.
    """
    url = lit(destination) if isinstance(destination, str) else col("url")
    route_columns = [
        lit(True).alias("configured"),
        url.alias("url"),
        route(url).alias("route"),
    ]
    if isinstance(destination, str):
        validate_url(reports.sparkSession, destination)
        routed_reports = reports.select("*", *route_columns)
    else:
        routed_reports = reports.join(
            destination.select("app_id", *route_columns), "app_id", "left"
        )
    return (
        routed_reports.select("*", "route.*")
        .drop("route")
        .fillna({"configured": False, "transport": "none"})
    )


class _FailedConnector:
    """Placeholder for a connector that failed to open. Every send fails with that error."""

    def __init__(self, error: OSError) -> None:
        self._message = f"{OPEN_ERROR_PREFIX}{str(error) or type(error).__name__}"

    def send(self, document: str) -> None:
        raise OSError(self._message)

    def close(self) -> None:
        """No-op: there are no resources to release."""


def _try_open(connector_factory: Callable[[], Connector]) -> Connector:
    try:
        return connector_factory()
    except OSError as error:
        return _FailedConnector(error)


class _RoutingConnectorProvider:
    """Provides a connector for each routed report, keeping only the one for the current URL and sender open."""

    def __init__(self, network: Network, line: list[str]) -> None:
        self._network = network
        self._line = line
        self._current: list | None = None
        self._connector: Connector | None = None

    def connector_for(self, report: dict) -> Connector | None:
        if report["transport"] == "none":
            return None
        if (connection_key := [report[name] for name in self._line]) != self._current:
            self._hang_up()
            self._current, self._connector = connection_key, _try_open(
                partial(self._open, report)
            )
        self._network.announce(report)
        return self._connector

    def _open(self, report: dict) -> Connector:
        self._network.admit(report)
        if report["transport"] == "tcp":
            return TcpConnector(self._network, report["host"], report["port"])
        target = quote(report["target"], safe=_PRINTABLE_ASCII)
        return HttpConnector(
            self._network, report["host"], report["port"], target, report["secure"]
        )

    def _hang_up(self) -> None:
        if self._connector is not None:
            self._connector.close()

    def close(self) -> None:
        self._hang_up()
        self._network.close()


class _SingleConnectorProvider:
    """Provides one lazily opened connector for all of a task's reports."""

    def __init__(self, connector_factory: Callable[[], Connector]) -> None:
        self._open = connector_factory
        self._connector: Connector | None = None

    def connector_for(self, report: dict) -> Connector:
        if self._connector is None:
            self._connector = _try_open(self._open)
        return self._connector

    def close(self) -> None:
        if self._connector is not None:
            self._connector.close()


def _try_send(
    connector: Connector | None, document: str
) -> tuple[int | None, str | None]:
    """Send a document and return the receiver's status code and the error message. Either may be None."""
    if connector is None:
        return None, None
    try:
        status = connector.send(document)
    except OSError as error:
        return getattr(error, "status", None), str(error) or type(error).__name__
    return status if type(status) is int else None, None


def _send_partition(
    open_lines: Callable[[], _RoutingConnectorProvider | _SingleConnectorProvider],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(open_lines()) as provider:
        for batch in batches:
            results = [
                _try_send(provider.connector_for(report), report["json"])
                for report in batch.to_pylist()
            ]
            batch = batch.append_column(
                "status", pa.array([status for status, _ in results], pa.int32())
            )
            yield batch.append_column(
                "error", pa.array([error for _, error in results], pa.string())
            )


def _send(
    reports: DataFrame,
    open_lines: Callable[[], _RoutingConnectorProvider | _SingleConnectorProvider],
) -> DataFrame:
    """Send each report and add its `status` and `error`. The result is lazy, and every evaluation sends again."""
    schema = (
        reports.schema.toNullable()
        .add("status", IntegerType())
        .add("error", StringType())
    )
    return reports.mapInArrow(partial(_send_partition, open_lines), schema)


def _as_deliveries(send_results: DataFrame) -> DataFrame:
    disabled = col("transport") == "none"
    failed = col("error").isNotNull()
    reason = (
        when(~col("configured"), "no_settings")
        .when(disabled, "bad_url")
        .when(col("error").startswith(OPEN_ERROR_PREFIX), "open_failed")
        .when(failed, "io_error")
    )
    error = when(~col("configured"), "the application has no sink settings").when(
        disabled, "the url is not usable"
    )
    outcome_columns = {
        "outcome": when(disabled, "disabled").when(failed, "failed").otherwise("sent"),
        "reason": reason,
        "error": error.otherwise(col("error")),
        "json": when(disabled | failed, col("json")),
    }
    if "report_id" not in send_results.columns:
        outcome_columns["report_id"] = lit(None).cast("bigint")
    return send_results.withColumns(outcome_columns)


def _with_empty_route(reports: DataFrame) -> DataFrame:
    route_columns = {
        "configured": lit(True),
        "url": lit(None).cast("string"),
        "transport": lit("connector"),
    }
    return reports.withColumns(route_columns)


class ReportSender:
    """Sends reports and records the outcomes in two tables under `output_dir`.

    `deliveries` has one row per report, and `dead_letters` holds the undelivered documents. Reports are sent
    while a batch of `deliveries` is written, so neither reading the tables nor repeating a call with the same
    batch id sends them again.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, network: Network | None = None
    ) -> None:
        self.folder = output_dir
        self.deliveries = BatchTable(
            spark, f"{output_dir}/deliveries", DELIVERIES_SCHEMA
        )
        self.dead_letters = BatchTable(
            spark, f"{output_dir}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self._network = network or Network()

    def deliver(
        self,
        routed_reports: DataFrame,
        batch: int | None = None,
        sender: Sequence[str] = (),
    ) -> DataFrame:
        """Send the output of `route_reports` and return the deliveries.

        An unreachable host costs seconds per document, so reports are partitioned evenly by row count, regardless
        of source or destination. Each partition is sorted so that its task needs only one connection at a time: one
        per destination and, if given, per value of the `sender` columns.
        """

        def send() -> DataFrame:
            reports = materialize(self._network.prepare(routed_reports))
            connection_columns = ["url", *sender]
            num_reports = reports.count()
            num_partitions = max(
                1,
                min(num_reports, shuffle_partitions()),
                math.ceil(num_reports / DOCUMENTS_PER_TASK),
            )
            sorted_reports = reports.repartition(
                num_partitions, xxhash64(*REPORT_KEY_COLUMNS, "json")
            ).sortWithinPartitions(*connection_columns, "report_ts")
            return _send(
                sorted_reports,
                partial(_RoutingConnectorProvider, self._network, connection_columns),
            )

        return self._record(send, batch)

    def deliver_through(
        self,
        reports: DataFrame,
        connector_factory: Callable[[], Connector] | None,
        batch: int | None = None,
    ) -> DataFrame:
        """Send reports through one connector per task, created by `connector_factory`. Do nothing if it is None.

        If the factory raises `OSError`, that task's documents are written to the dead-letter table.
        """
        if connector_factory is None:
            return self.deliveries.read([])
        return self._record(
            lambda: _send(
                _with_empty_route(reports),
                partial(_SingleConnectorProvider, connector_factory),
            ),
            batch,
        )

    def print(
        self,
        reports: DataFrame,
        stream_factory: Callable[[], object] | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Print each document as a line to the driver's stdout, or to a per-task stream from `stream_factory`.

        Executors cannot write to the driver's stdout, so the driver fetches the documents one partition at a time.
        """
        if stream_factory is not None:
            return self.deliver_through(
                reports, lambda: StdoutConnector(stream_factory()), batch
            )

        def send() -> DataFrame:
            materialized = materialize(reports)
            connector = StdoutConnector()
            for (document,) in materialized.select("json").toLocalIterator():
                connector.send(document)
            return _with_empty_route(materialized).selectExpr(
                "*", "int(NULL) AS status", "string(NULL) AS error"
            )

        return self._record(send, batch)

    def _record(self, send: Callable[[], DataFrame], batch: int | None) -> DataFrame:
        if batch not in self.deliveries.batches:
            batch = self.deliveries.append(_as_deliveries(send()), batch)
        batch_deliveries = self.deliveries.read([batch])
        self.dead_letters.append(
            batch_deliveries.filter(col("outcome") != "sent"), batch
        )
        return batch_deliveries


def attempt_succeeded() -> Column:
    """Return a predicate for successful attempts in the attempt log: no error, and a null or 2xx status."""
    return col("error").isNull() & coalesce(col("status").between(200, 299), lit(True))
