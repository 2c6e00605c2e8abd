"""Query wrappers for streaming jobs. Each replays a stored table in chunks, with restarts, and returns the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.functions.clock import MINUTE, floor_time
from tickwire.operators.documents import document_summaries
from tickwire.sinks.recording import dry_run
from tickwire.sources.tables import read_table, read_tables
from tickwire.storage.folders import working_folder
from tickwire.streaming.alerts import HeapAlertStream
from tickwire.streaming.ingest import (
    ObservationIngest,
    ReportForwarder,
    ReportIndex,
    RevisedReports,
)
from tickwire.streaming.live import CurrentValues, EmitterSessions, TimerWindows
from tickwire.streaming.replay import Job, TableReplay
from tickwire.streaming.wall_clock import WallClockReporter

# The column that gives each table's arrival order in a live system. Snapshots arrive in no particular order.
ARRIVAL_ORDER = {
    "observations": "received_at",
    "received_lines": "received_at",
    "outbox": "report_ts",
    "snapshots": None,
}


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, by_process: bool
) -> TableReplay:
    return TableReplay(
        spark,
        f"{data_dir}/{table}.parquet",
        table,
        ARRIVAL_ORDER[table],
        by_process=by_process,
    )


def wall_clock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay updates through a wall-clock reporter, one chunk per reporting period, and return document summaries."""
    replay = _create_replay(spark, data_dir, "observations", by_process=True)
    job = WallClockReporter(
        replay.stream,
        working_folder(spark, "stream"),
        read_table(spark, data_dir, "emitters"),
    )
    replay.run_live(job)
    return document_summaries(job.sink.read())
