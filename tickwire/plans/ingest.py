"""Ingestion jobs that write valid records to a table and quarantine the rest with a rejection reason."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tickwire.scale.threads import ensure_min_partitions, run_concurrently
from tickwire.schemas import REPORT_KEY_COLUMNS, REPORT_KEY_SCHEMA, TABLE_SCHEMAS
from tickwire.sources.metric_files import validate_lines, rejected_lines, to_snapshots
from tickwire.sources.observations import validate_observations
from tickwire.sources.received import validate_received_lines
from tickwire.sources.snapshots import validate_snapshot_lines, read_snapshot_lines
from tickwire.sources.text_files import BLOCK_BYTES, list_files, read_blocks
from tickwire.storage.daily import add_to_days, read_days
from tickwire.storage.folders import materialize
from tickwire.storage.tables import KeyedTable


class IngestResult(NamedTuple):
    """The stored and quarantined tables of an ingestion job, as read back from storage."""

    stored: DataFrame
    quarantined: DataFrame


def _append_by_day(
    validated: DataFrame,
    is_valid: Column,
    output: str,
    table: str,
    ts_col: str,
    keys: list[str],
) -> IngestResult:
    """Append rows to `table` or the quarantine. Append-only, so a few late rows cannot overwrite a daily partition."""
    spark = validated.sparkSession
    paths = [f"{output}/{table}", f"{output}/quarantine"]
    writes = zip([validated.filter(is_valid), validated.filter(~is_valid)], paths)
    run_concurrently(
        spark, *(partial(add_to_days, df, path, ts_col, keys) for df, path in writes)
    )
    return IngestResult(*(read_days(spark, path, validated.schema) for path in paths))


def ingest_observations(observations: DataFrame, output: str) -> IngestResult:
    """Append each new update to `observations` or `quarantine`, with its `status` and occurrence count (`copies`)."""
    deduplicated = observations.groupBy(*observations.columns).agg(
        count("*").alias("copies")
    )
    is_accepted = col("status") == "accepted"
    return _append_by_day(
        validate_observations(deduplicated),
        is_accepted,
        output,
        "observations",
        "ts",
        ["seq"],
    )


def ingest_snapshot_lines(
    spark: SparkSession, input_dir: str, output: str
) -> IngestResult:
    """Append new snapshots from JSON Lines files to `snapshots`, and unknown kinds and bad lines to `quarantine`."""
    lines = read_snapshot_lines(spark, input_dir)
    validated = materialize(validate_snapshot_lines(lines))
    is_valid = col("status").isin("ok", "incomplete")
    return _append_by_day(
        validated, is_valid, output, "snapshots", "report_ts", lines.columns
    )


def _file_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "path string, start bigint, line string, reason string"
    return KeyedTable(spark, f"{output}/quarantine", schema, ["path", "start"])


def load_metric_files(
    spark: SparkSession, input_dir: str, output: str, block_bytes: int = BLOCK_BYTES
) -> IngestResult:
    """Load snapshots from a directory of fully written metric files. Invalid files and lines go to `quarantine`."""
    files = list_files(spark, input_dir).withColumn("offset", lit(0).cast("bigint"))
    lines = materialize(validate_lines(read_blocks(input_dir, files, block_bytes)))
    quarantine = _file_quarantine_table(spark, output)
    quarantine.upsert(rejected_lines(lines))
    return IngestResult(to_snapshots(lines), quarantine.read())


class MetricFileFollower:
    """Incrementally loads a snapshot table from metric files that grow between runs.

    Each run resumes after the last complete line of the previous run. Progress is checkpointed last and the
    other writes are upserts, so a failed run is safe to retry.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output: str) -> None:
        self._spark = spark
        self._folder = input_dir
        keys = ["name", "report_ts"]
        self.snapshots = KeyedTable(
            spark,
            f"{output}/snapshots",
            TABLE_SCHEMAS["snapshots"],
            keys,
            day_of="report_ts",
        )
        self.quarantine = _file_quarantine_table(spark, output)
        self.progress = KeyedTable(
            spark,
            f"{output}/progress",
            "path string, seen bigint, loaded bigint",
            ["path"],
        )

    def _changed_files(self) -> DataFrame:
        files = list_files(self._spark, self._folder).join(
            self.progress.read(), "path", "left"
        )
        # A file that has shrunk was replaced, so reread it from offset 0.
        offset = when(col("size") > col("seen"), col("loaded")).otherwise(0)
        return files.filter(~col("size").eqNullSafe(col("seen"))).select(
            "path", "size", offset.alias("offset")
        )

    def run(self, block_bytes: int = BLOCK_BYTES) -> None:
        files = materialize(self._changed_files())
        if files.isEmpty():
            return
        blocks = materialize(read_blocks(self._folder, files, block_bytes))
        # Data after a file's last newline is still being written, so skip it rather than quarantine it.
        complete_blocks = blocks.filter(col("end") > col("start"))
        lines = validate_lines(complete_blocks).filter(
            ~col("reason").eqNullSafe("unterminated_line")
        )
        run_concurrently(
            self._spark,
            lambda: self.snapshots.upsert(to_snapshots(lines)),
            lambda: self.quarantine.upsert(rejected_lines(lines)),
        )
        end_offsets = files.join(
            complete_blocks.groupBy("path").agg(F.max("end").alias("end")),
            "path",
            "left",
        )
        self.progress.upsert(
            end_offsets.withColumns(
                {"seen": col("size"), "loaded": coalesce("end", "offset")}
            )
        )


class ReceivedReports:
    """The collector's store: one document per report, and a quarantine for lines that are not valid reports."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        report_schema = f"{REPORT_KEY_SCHEMA}, line_id bigint, app_name string, host string, body string"
        quarantine_schema = (
            "line_id bigint, received_at timestamp, body string, status string"
        )
        self.reports = KeyedTable(
            spark,
            f"{output}/reports",
            report_schema,
            REPORT_KEY_COLUMNS,
            day_of="report_ts",
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output}/quarantine",
            quarantine_schema,
            ["line_id"],
            day_of="received_at",
        )

    @staticmethod
    def _latest_lines(documents: DataFrame) -> DataFrame:
        latest_line = max_by(
            struct("line_id", "app_name", "host", "body"), "line_id"
        ).alias("line")
        return (
            documents.groupBy(*REPORT_KEY_COLUMNS)
            .agg(latest_line)
            .select(*REPORT_KEY_COLUMNS, "line.*")
        )

    def ingest(self, lines: DataFrame) -> DataFrame:
        """Store the lines, keeping the highest `line_id` for each report across all runs.

        Returns each line's envelope and `status`: `stored`, `replaced`, or the quarantine reason.
        """
        validated = materialize(validate_received_lines(ensure_min_partitions(lines)))
        valid = validated.filter(col("reason").isNull())
        invalid = validated.filter(col("reason").isNotNull()).withColumnRenamed(
            "reason", "status"
        )
        self.reports.merge(
            valid.select(*REPORT_KEY_COLUMNS, "line_id", "app_name", "host", "body"),
            self._latest_lines,
        )
        self.quarantine.upsert(invalid)
        stored_lines = self.reports.matching(valid).select(
            "line_id", lit("stored").alias("status")
        )
        with_status = valid.join(stored_lines, "line_id", "left").fillna(
            {"status": "replaced"}
        )
        columns = ["line_id", "status", *REPORT_KEY_COLUMNS, "app_name", "host"]
        return with_status.select(*columns).unionByName(invalid.select(*columns))
