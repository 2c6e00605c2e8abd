"""Jobs that send stored reports: initial delivery, resumed delivery and dead-letter retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    zeroifnull,
)

from tickwire.scale.joins import skew_aware_join
from tickwire.schemas import EMITTER_KEY, REPORT_KEY_COLUMNS, TABLE_SCHEMAS
from tickwire.sinks.delivery import ReportSender, route_reports, attempt_succeeded
from tickwire.storage.tables import BatchTable


def start_sinks(
    outbox: DataFrame, destination: DataFrame | str, report_sender: ReportSender
) -> DataFrame:
    """Send each emitter's reports through dedicated connectors and return a delivery summary per emitter.

    `started_at` is the time of the emitter's first report. `state` is `running`, or the reason its sink did not
    start: `no_settings`, `bad_url` or `open_failed`. A failed sink does not affect other emitters, and its `unsent`
    reports are written to the dead-letter table with the error.
    """
    reports = outbox.distinct()
    start_times = outbox.groupBy(*EMITTER_KEY).agg(
        F.min("report_ts").alias("started_at")
    )
    deliveries = report_sender.deliver(
        route_reports(skew_aware_join(reports, start_times, EMITTER_KEY), destination),
        sender=EMITTER_KEY,
    )
    return deliveries.groupBy(*EMITTER_KEY).agg(
        F.min("report_ts").alias("started_at"),
        coalesce(F.max(nullif("reason", lit("io_error"))), lit("running")).alias(
            "state"
        ),
        count_if(col("outcome") == "sent").alias("sent"),
        count_if(col("outcome") != "sent").alias("unsent"),
    )


def attempt_log(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of send attempts that `resume_delivery` reads and appends to."""
    return BatchTable(spark, path, TABLE_SCHEMAS["send_attempts"])


def _summarize_attempts(attempts: DataFrame) -> DataFrame:
    last_attempt = struct(
        col("attempted_at").alias("last_attempt_at"),
        col("status").alias("last_status"),
        col("error").alias("last_error"),
    )
    history = (
        attempts.distinct()
        .groupBy("report_id")
        .agg(
            bool_or(attempt_succeeded()).alias("delivered"),
            count("*").alias("earlier_attempts"),
            max_by(last_attempt, struct("attempted_at", "attempt_id")).alias("last"),
        )
    )
    return history.select("report_id", "delivered", "earlier_attempts", "last.*")


def resume_delivery(
    outbox: DataFrame,
    destination: DataFrame | str,
    attempts_table: BatchTable,
    report_sender: ReportSender,
) -> DataFrame:
    """Send the reports that have no successful attempt in the attempt log, and log the new attempts.

    Returns their deliveries, each with the number of `earlier_attempts` and the result of the previous attempt.
    """
    attempts = attempts_table.read()
    history = _summarize_attempts(attempts)
    pending = outbox.distinct().join(
        history.filter("delivered"), "report_id", "left_anti"
    )
    deliveries = report_sender.deliver(
        route_reports(pending, destination).filter(col("transport") != "none")
    )
    next_attempt_id = attempts.agg(zeroifnull(F.max("attempt_id")) + 1).scalar()
    attempt_columns = {
        "attempt_id": next_attempt_id + monotonically_increasing_id(),
        "attempted_at": current_timestamp(),
        "elapsed_ms": lit(None).cast("int"),
        # The attempt log uses `error` for I/O errors only. Rejections are recorded in `status`.
        "error": when(col("status").isNull(), col("error")),
    }
    attempts_table.append(deliveries.withColumns(attempt_columns))
    return deliveries.join(history.drop("delivered"), "report_id", "left").fillna(
        {"earlier_attempts": 0}
    )


def redeliver(
    dead_letters: DataFrame, destination: DataFrame | str, report_sender: ReportSender
) -> DataFrame:
    """Retry dead letters with the current settings, skipping those that `report_sender` has already delivered.

    Returns the deliveries. Retries need a separate `ReportSender`, because a stream assigns the batch ids of its own.
    """
    reports = dead_letters.select("report_id", *REPORT_KEY_COLUMNS, "json").distinct()
    sent = report_sender.deliveries.read().filter(col("outcome") == "sent")
    pending = reports.join(
        sent,
        [
            reports[name].eqNullSafe(sent[name])
            for name in ["report_id", *REPORT_KEY_COLUMNS]
        ],
        "left_anti",
    )
    return report_sender.deliver(route_reports(pending, destination))
