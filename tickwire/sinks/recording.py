"""A fake network for dry runs, with sockets that record data instead of sending it.

The real connectors run on top of it, so the recording contains the exact bytes that would have been sent.
"""

import io
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split_part,
    struct,
    substr,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwire.operators.documents import leaf_count
from tickwire.schemas import REPORT_KEY_COLUMNS
from tickwire.sinks.connectors import Network
from tickwire.sinks.delivery import ReportSender
from tickwire.storage.folders import Folder, resolve_task_filesystem, working_folder

_REPORT_FIELDS = [
    ("report_id", pa.int64()),
    ("app_id", pa.string()),
    ("executor_id", pa.string()),
    ("report_ts", pa.timestamp("us", "UTC")),
    ("transport", pa.string()),
    ("target", pa.string()),
]
_RECORD_SCHEMA = pa.schema(
    [
        *_REPORT_FIELDS,
        ("connection", pa.string()),
        ("host", pa.string()),
        ("port", pa.int32()),
        ("connect_timeout_ms", pa.int32()),
        ("data", pa.binary()),
    ]
)
_RECORDS_PER_WRITE = 2_048
_HTTP_OK_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n"


class TaskFiles:
    """A shared folder with one file per task. A retried task overwrites the output of its previous attempt."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        shared_folder = Folder(spark, folder)
        shared_folder.create()
        self.folder = shared_folder.path
        self._run = uuid.uuid4().hex

    def open(self) -> pa.NativeFile:
        task = TaskContext.get()
        fs, path = resolve_task_filesystem(self.folder)
        return fs.open_output_stream(
            f"{path}/{self._run}-{task.stageId()}-{task.partitionId()}"
        )


class _RecordingSocket:
    def __init__(self, network: "RecordingNetwork", host: str, port: int) -> None:
        self._network = network
        self._details = {
            "connection": uuid.uuid4().hex,
            "host": host,
            "port": port,
            "connect_timeout_ms": round(network.connect_timeout * 1_000),
        }

    def sendall(self, data: bytes) -> None:
        self._network.record(self._details, data)

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(_HTTP_OK_RESPONSE)

    def close(self) -> None:
        """No-op: there are no resources to release."""


class RecordingNetwork(Network):
    """Records the bytes sent for each report in a shared folder, and responds to every request with HTTP 200.

    If an `outages` table is given, the outages are simulated: sending a report whose URL is down at the report time
    raises an I/O error and records nothing. With `after_the_fact`, only outages with no end time are active.
    """

    _moment = "report_ts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outages: DataFrame | None = None,
        after_the_fact: bool = False,
        **settings,
    ) -> None:
        super().__init__(**settings)
        self._spark = spark
        self._outages = outages
        self._after_the_fact = after_the_fact
        self._files = TaskFiles(spark, folder)
        self._records: list[dict] = []
        self._down = False
        self._output: pa.NativeFile | None = None
        self._writer: pq.ParquetWriter | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_spark": None, "_outages": None}

    def _is_on(self, outage: Column) -> Column:
        ts = col(self._moment)
        is_ongoing = outage.ends_at.isNull()
        return (
            is_ongoing
            if self._after_the_fact
            else (outage.starts_at <= ts) & (is_ongoing | (ts < outage.ends_at))
        )

    def prepare(self, routed_df: DataFrame) -> DataFrame:
        if self._outages is None:
            return routed_df
        # Collect outages into one row per URL. They record incidents, so they do not grow with the data volume.
        outages_df = self._outages.groupBy("url").agg(
            collect_set(struct("starts_at", "ends_at")).alias("outages")
        )
        is_down = exists("outages", self._is_on)
        return (
            routed_df.join(outages_df, "url", "left")
            .withColumn("destination_down", is_down)
            .drop("outages")
        )

    def connect(self, host: str, port: int, secure: bool = False) -> _RecordingSocket:
        return _RecordingSocket(self, host, port)

    def announce(self, report: dict) -> None:
        if len(self._records) >= _RECORDS_PER_WRITE:
            self._write()
        self._down = bool(report.get("destination_down"))
        self._records.append(
            {name: report.get(name) for name, _ in _REPORT_FIELDS} | {"data": b""}
        )

    def record(self, connection: dict, data: bytes) -> None:
        if self._down:
            raise ConnectionError(f"{connection['host']}:{connection['port']} is down")
        self._records[-1].update(connection, data=self._records[-1]["data"] + data)

    def _write(self) -> None:
        if self._writer is None:
            self._output = self._files.open()
            self._writer = pq.ParquetWriter(self._output, _RECORD_SCHEMA)
        self._writer.write_table(
            pa.Table.from_pylist(
                [row for row in self._records if row["data"]], _RECORD_SCHEMA
            )
        )
        self._records = []

    def close(self) -> None:
        if self._records:
            self._write()
            self._writer.close()
            self._output.close()

    def _recorded(self, transport: str) -> DataFrame:
        records_df = self._spark.read.schema(from_arrow_schema(_RECORD_SCHEMA)).parquet(
            self._files.folder
        )
        return records_df.where(col("transport") == transport).withColumn(
            "data", col("data").cast("string")
        )

    def requests(self) -> DataFrame:
        """Parse recorded HTTP requests into `method`, `encoded_target`, `content_type`, `user_agent` and `body`."""
        request_head = substring_index("data", "\r\n\r\n", 1)

        def extract_header(name: str) -> Column:
            return regexp_extract(request_head, rf"\r\n{name}: ([^\r]*)", 1)

        request_columns = {
            "method": split_part(request_head, lit(" "), lit(1)),
            "encoded_target": split_part(request_head, lit(" "), lit(2)),
            "content_type": extract_header("Content-Type"),
            "user_agent": extract_header("User-Agent"),
            "body": substr("data", length(request_head) + 5),
        }
        return self._recorded("http").withColumns(request_columns).drop("data")

    def lines(self) -> DataFrame:
        """Return each recorded TCP line as `body`, without its trailing newline."""
        lines = regexp_extract_all("data", lit(r"([^\n]*+)\n"), 1)
        return self._recorded("tcp").withColumn("body", explode(lines)).drop("data")

    def documents(self) -> DataFrame:
        """Return the `body` of every recorded document across all transports."""
        lines_df = self.lines()
        return lines_df.unionByName(self.requests().select(*lines_df.columns))

    def outcomes(self, deliveries_df: DataFrame) -> DataFrame:
        """Return each delivery's outcome, joined with the `leaf_count` of its recorded document."""
        recorded_df = (
            self.documents()
            .select(*REPORT_KEY_COLUMNS, leaf_count("body").alias("leaf_count"))
            .distinct()
        )
        return deliveries_df.select(
            *REPORT_KEY_COLUMNS, "url", "transport", "outcome"
        ).join(recorded_df, REPORT_KEY_COLUMNS, "left")


class StartupRecordingNetwork(RecordingNetwork):
    """Simulates startup failures only: an outage active at the process's `started_at` prevents connector creation."""

    _moment = "started_at"

    def admit(self, report: dict) -> None:
        if report["destination_down"]:
            raise ConnectionError(f"{report['url']} is down")


def dry_run(
    spark: SparkSession,
    outages: DataFrame | None = None,
    network_class: type = RecordingNetwork,
    **settings,
) -> tuple[ReportSender, RecordingNetwork]:
    """Create a dry-run sender and its recording network. Both store their tables in a new working folder."""
    folder = working_folder(spark, "dry-run")
    network = network_class(spark, f"{folder}/recorded", outages, **settings)
    return ReportSender(spark, folder, network), network
