"""Dry-run queries for each sink. Each returns the output that would be sent, without opening a connection."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tickwire.functions.clock import utc_day
from tickwire.sinks.delivery import ReportSender, route_reports
from tickwire.sinks.recording import TaskFiles, dry_run
from tickwire.sources.tables import read_table
from tickwire.storage.folders import working_folder


def _read_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbox").distinct()


def _read_routed_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_reports(
        _read_outbox(spark, data_dir), read_table(spark, data_dir, "sink_settings")
    )


def _line(text: str) -> list:
    return [
        col(text).alias("line"),
        (octet_length(text) + 1).cast("bigint").alias("line_bytes"),
    ]


def sink_http(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that would post each pending report to its application's HTTP endpoint."""
    sender, network = dry_run(spark)
    sender.deliver(_read_routed_outbox(spark, data_dir).filter("transport = 'http'"))
    return network.requests().select(
        "report_id",
        "method",
        "host",
        "port",
        "target",
        "content_type",
        "user_agent",
        "body",
        octet_length("body").cast("bigint").alias("body_bytes"),
        "connect_timeout_ms",
    )


def sink_tcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line that would be sent to the application's TCP endpoint for each pending report."""
    sender, network = dry_run(spark)
    sender.deliver(_read_routed_outbox(spark, data_dir).filter("transport = 'tcp'"))
    return network.lines().select("host", "port", *_line("body"))


def sink_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead letters from sending all pending reports while simulating the recorded outages."""
    sender, _ = dry_run(spark, read_table(spark, data_dir, "outages"))
    sender.deliver(_read_routed_outbox(spark, data_dir))
    return sender.dead_letters.read()


def sink_stdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print all pending reports with the output redirected to files, and return the captured lines."""
    folder = working_folder(spark, "stdout")
    output_files = TaskFiles(spark, f"{folder}/captured")
    ReportSender(spark, folder).print(_read_outbox(spark, data_dir), output_files.open)
    return spark.read.text(output_files.folder, lineSep="\n").select(*_line("value"))


class DigestConnector:
    """Example custom connector that writes each document's SHA-256 digest and size to an audit log."""

    def __init__(self, audit_files: TaskFiles, run_name: str) -> None:
        self._output = audit_files.open()
        self._run_name = run_name

    def send(self, document: str) -> None:
        body = document.encode()
        self._output.write(
            f"{self._run_name},{hashlib.sha256(body).hexdigest()},{len(body)}\n".encode()
        )

    def close(self) -> None:
        self._output.close()


def custom_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of two runs over the pending reports, one with a connector and one without."""
    folder = working_folder(spark, "connector")
    reports_df = _read_outbox(spark, data_dir)
    sender = ReportSender(spark, folder)
    audit_files = TaskFiles(spark, f"{folder}/trail")
    sender.deliver_through(
        reports_df, partial(DigestConnector, audit_files, "supplied")
    )
    sender.deliver_through(reports_df, None)
    return spark.read.csv(
        audit_files.folder, "run_name string, digest string, body_bytes bigint"
    )
