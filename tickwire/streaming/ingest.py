"""Streaming jobs that ingest observations and revise, index or forward reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tickwire.operators.documents import build_reports
from tickwire.options import DEFAULT_OPTIONS, ReportOptions
from tickwire.scale.groups import repartition_by_size
from tickwire.scale.threads import run_concurrently
from tickwire.schemas import (
    EMITTER_KEY,
    REPORT_KEY_COLUMNS,
    REPORT_KEY_SCHEMA,
    TABLE_SCHEMAS,
)
from tickwire.sinks.delivery import ReportSender, route_reports
from tickwire.sources.observations import (
    DEFAULT_LATENESS,
    validate_observations,
    is_late,
)
from tickwire.sources.received import validate_received_lines
from tickwire.storage.folders import materialize
from tickwire.storage.tables import BatchTable, KeyedTable
from tickwire.streaming.copies import HourlyLog
from tickwire.streaming.folds import DailyAggregates
from tickwire.streaming.job import StreamJob


class ObservationIngest(StreamJob):
    """Writes each update exactly once to the `current`, `late` or `quarantine` table."""

    def __init__(
        self, observations: DataFrame, folder: str, lateness: int = DEFAULT_LATENESS
    ) -> None:
        destination = (
            when(col("status") != "accepted", "quarantine")
            .when(is_late(lateness), "late")
            .otherwise("current")
        )
        super().__init__(
            validate_observations(observations).withColumn("destination", destination),
            folder,
        )
        schema = (
            f"{TABLE_SCHEMAS['observations']}, status string, ids_from_name boolean"
        )
        table_names = ["current", "late", "quarantine"]
        self.tables = {
            name: BatchTable(self.spark, f"{folder}/{name}", schema)
            for name in table_names
        }
        self._seen = HourlyLog(self.spark, f"{folder}/seen", "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self._seen.unseen(batch_df, batch_id, "seq")
        dfs_by_table = {
            table: deduped_df.filter(col("destination") == name)
            for name, table in self.tables.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(table.append, df, batch_id)
                for table, df in dfs_by_table.items()
            ),
        )

    def read(self) -> DataFrame:
        """Return the union of all three tables, with each row's table name in `destination`."""
        labeled_dfs = (
            table.read().withColumn("destination", lit(name))
            for name, table in self.tables.items()
        )
        return reduce(DataFrame.union, labeled_dfs)


class RevisedReports(StreamJob):
    """Keeps the `reports` table up to date as snapshots arrive across micro-batches, with no lateness limit.

    A document does not record which metric wrote each leaf, so it cannot resolve path conflicts with new metrics.
    The snapshots are therefore stored too, and every report affected by a micro-batch is rebuilt.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        folder: str,
        emitters: DataFrame | None,
        options: ReportOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(snapshots, folder)
        self._emitters = emitters
        self._options = options
        self._snapshots = HourlyLog(self.spark, f"{folder}/snapshots", "report_ts")
        schema = f"{REPORT_KEY_SCHEMA}, json string"
        self.reports = KeyedTable(
            self.spark,
            f"{folder}/reports",
            schema,
            REPORT_KEY_COLUMNS,
            day_of="report_ts",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self._snapshots.earlier(batch_df, batch_id)
        matched_df = history_df.join(
            batch_df.select(*REPORT_KEY_COLUMNS).distinct(),
            REPORT_KEY_COLUMNS,
            "left_semi",
        )
        # Deduplication and tree building share a single shuffle on the report key.
        affected_df = repartition_by_size(
            matched_df.unionByName(batch_df),
            REPORT_KEY_COLUMNS,
            history_df.unionByName(batch_df).count(),
        )
        revised_df = build_reports(
            affected_df.distinct(), self._emitters, self._options
        )
        run_concurrently(
            self.spark,
            lambda: self._snapshots.add(batch_df, batch_id),
            lambda: self.reports.upsert(revised_df, batch_id),
        )


class ReportIndex(StreamJob):
    """Reads collector lines and maintains the latest valid document per process in the `index` table."""

    _LINE = ["line_id", "report_ts", "host", "body"]

    def __init__(self, received_lines: DataFrame, folder: str) -> None:
        super().__init__(validate_received_lines(received_lines), folder)
        self.quarantine = BatchTable(
            self.spark,
            f"{folder}/quarantine",
            f"{TABLE_SCHEMAS['received_lines']}, reason string",
        )
        schema = (
            "app_id string, executor_id string, line_id bigint, report_ts timestamp, first_report_ts timestamp, "
            "host string, body string, lines bigint"
        )
        self.index = DailyAggregates(
            self.spark, f"{folder}/index", schema, EMITTER_KEY, self._newest
        )

    def _newest(self, entries_df: DataFrame, key_cols: list[str]) -> DataFrame:
        merged_df = entries_df.groupBy(*key_cols).agg(
            max_by(struct(*self._LINE), struct("report_ts", "line_id")).alias("line"),
            F.min("first_report_ts").alias("first_report_ts"),
            F.sum("lines").alias("lines"),
        )
        return merged_df.select("*", "line.*")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.quarantine.append(batch_df.filter(col("reason").isNotNull()), batch_id)
        valid_df = batch_df.filter(col("reason").isNull())
        self.index.merge(
            valid_df.withColumns(
                {"first_report_ts": col("report_ts"), "lines": lit(1)}
            ),
            batch_id,
        )


class ReportForwarder(StreamJob):
    """Deduplicates and sends completed reports. Only reports in an interrupted micro-batch can be sent twice."""

    def __init__(
        self,
        outbox: DataFrame,
        folder: str,
        destination: DataFrame | str,
        sender: ReportSender,
    ) -> None:
        super().__init__(outbox, folder)
        self._destination = destination
        self._seen = HourlyLog(self.spark, f"{folder}/seen", "report_ts")
        self.courier = sender

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self._seen.unseen(batch_df, batch_id, "report_id")
        self.courier.deliver(route_reports(deduped_df, self._destination), batch_id)
