"""Incremental reporting from the metric files that a running cluster is still writing."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    to_json,
    try_parse_json,
    unix_seconds,
    zeroifnull,
)

from tickwire.operators.documents import build_reports
from tickwire.options import DEFAULT_OPTIONS, ReportOptions
from tickwire.plans.ingest import MetricFileFollower
from tickwire.scale.groups import window_by
from tickwire.schemas import REPORT_KEY_COLUMNS, REPORT_KEY_SCHEMA
from tickwire.sinks.outputs import Sink, sink_or_files
from tickwire.sources.observations import DEFAULT_LATENESS
from tickwire.storage.folders import materialize
from tickwire.storage.tables import KeyedTable, CommitMarkers


class MetricFileReporter:
    """Incrementally loads metric files and writes newly completed reports to `sink`.

    A report's lines span many files, so the most recent reports are deferred to a later run. If a late-arriving
    line changes a document, the full report is emitted again. The `emitted` table holds each report's latest
    document and its `revision`. Each run records its plan before sending anything, so the next run can resume it
    after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        metrics_dir: str,
        emitters: DataFrame | None,
        output: str,
        options: ReportOptions = DEFAULT_OPTIONS,
        sink: Sink | None = None,
    ) -> None:
        self.sink = sink_or_files(sink, spark, output)
        self._emitters = emitters
        self._options = options
        self._follower = MetricFileFollower(spark, metrics_dir, output)
        schema = f"{REPORT_KEY_SCHEMA}, revision int, json string"
        self.emitted = KeyedTable(
            spark, f"{output}/emitted", schema, REPORT_KEY_COLUMNS, day_of="report_ts"
        )
        self._planned = CommitMarkers(spark, f"{output}/state/planned")
        self._finished = CommitMarkers(spark, f"{output}/state/finished")

    def run(self, watermark: datetime | None = None) -> None:
        """Emit reports up to `watermark` (default: a minute ago), assuming all earlier lines have been written."""
        watermark_seconds = (
            time.time() - DEFAULT_LATENESS
            if watermark is None
            else watermark.timestamp()
        )
        self._follower.run()
        num_batches = self._follower.snapshots.changes.next_batch()
        self._planned.mark(
            len(self._planned.batches), f"{int(watermark_seconds)}~{num_batches}"
        )
        for run_id in self._planned.batches[len(self._finished.batches) :]:
            self.emitted.upsert(self._changed(run_id), run_id)
            self.sink.write(
                self.emitted.changes.read([run_id]).drop("revision"), run_id
            )
            self._finished.mark(run_id, "sent")

    def history(self) -> DataFrame:
        """Return every emitted document with its `revision`, 1-based `run_number` and `is_current` flag."""
        documents = self.emitted.changes.read(numbered=True)
        is_current = col("revision") == F.max("revision").over(
            window_by(*REPORT_KEY_COLUMNS)
        )
        return documents.withColumns(
            {"run_number": (col("batch") + 1).cast("int"), "is_current": is_current}
        )

    def _changed(self, run_id: int) -> DataFrame:
        reports = materialize(
            build_reports(self._due(run_id), self._emitters, self._options)
        )
        previous_reports = self.emitted.matching(
            reports, before=run_id
        ).withColumnRenamed("json", "earlier")
        # Normalise the JSON so that 2 and 2.0 compare equal.
        new_json, old_json = (
            to_json(try_parse_json(name)) for name in ("json", "earlier")
        )
        has_changed = isnull("earlier") | (
            (col("json") != col("earlier")) & coalesce(new_json != old_json, lit(True))
        )
        return (
            reports.join(previous_reports, REPORT_KEY_COLUMNS, "left")
            .filter(has_changed)
            .withColumn("revision", zeroifnull("revision") + 1)
        )

    def _plan(self, run_id: int) -> list[int]:
        """Return a run's watermark in epoch seconds and the number of batches loaded when it was planned."""
        return [int(part) for part in (self._planned.get(run_id) or "0~0").split("~")]

    def _due(self, run_id: int) -> DataFrame:
        """Return the snapshots of reports that received new lines or became complete since the previous run."""
        snapshots, (previous_watermark, start_batch), (watermark, end_batch) = (
            self._follower.snapshots,
            self._plan(run_id - 1),
            self._plan(run_id),
        )
        report_seconds = unix_seconds("report_ts")
        first_day = datetime.fromtimestamp(previous_watermark, UTC).date()
        completed = snapshots.read(before=start_batch, first_day=first_day).filter(
            report_seconds >= previous_watermark
        )
        due_snapshots = (
            snapshots.changes.read(range(start_batch, end_batch))
            .union(completed)
            .filter(report_seconds < watermark)
        )
        return snapshots.matching(
            due_snapshots, on=REPORT_KEY_COLUMNS, before=end_batch
        )
