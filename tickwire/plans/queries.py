"""Batch jobs as queries over a directory of tables. Each runs in a working directory and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from tickwire.operators.documents import document_summaries, document_values
from tickwire.plans import sending
from tickwire.plans.ingest import ReceivedReports, ingest_observations
from tickwire.plans.maintenance import CounterTotals
from tickwire.schemas import EMITTER_KEY
from tickwire.sinks.connectors import user_agent
from tickwire.sinks.delivery import route_reports
from tickwire.sinks.recording import StartupRecordingNetwork, dry_run
from tickwire.sinks.search_bulk import read_bulk_files, write_bulk_files
from tickwire.sources.tables import read_table, read_tables
from tickwire.storage.folders import working_folder


def sink_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run sink startup with configured versions, returning each emitter's sink state and User-Agent versions."""
    outbox, settings, outages = read_tables(
        spark, data_dir, "outbox", "sink_settings", "outages"
    )
    sender, network = dry_run(
        spark,
        outages,
        StartupRecordingNetwork,
        user_agent=user_agent(spark="3.5.1", runtime="17.0.9"),
    )
    states = sending.start_sinks(outbox, settings, sender)
    agent_header = F.max("user_agent")
    versions = (
        regexp_extract(agent_header, r"/(\S+) \S+/(\S+) \S+/(\S+)", group_index).alias(
            f"{component}_version"
        )
        for group_index, component in enumerate(["sink", "spark", "runtime"], start=1)
    )
    return states.join(
        network.requests().groupBy(*EMITTER_KEY).agg(*versions), EMITTER_KEY, "left"
    )


def resume_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports sent by two dry runs resuming from a copy of the attempt log. The second is a no-op."""
    outbox, attempts, settings = read_tables(
        spark, data_dir, "outbox", "send_attempts", "sink_settings"
    )
    log = sending.attempt_log(spark, f"{working_folder(spark, 'resume')}/attempts")
    log.append(attempts)
    sender, _ = dry_run(spark)
    first_run, second_run = (
        sending.resume_delivery(outbox, settings, log, sender) for _ in range(2)
    )
    return first_run.union(second_run).select(
        "report_id",
        "url",
        "transport",
        "earlier_attempts",
        "last_attempt_at",
        "last_status",
        "last_error",
    )


def redeliver_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a dry run's dead letters after all temporary outages have ended, and return the outcomes."""
    outbox, settings, outages = read_tables(
        spark, data_dir, "outbox", "sink_settings", "outages"
    )
    initial_sender, _ = dry_run(spark, outages)
    initial_sender.deliver(route_reports(outbox.distinct(), settings))
    retry_sender, _ = dry_run(spark, outages, after_the_fact=True)
    retried = sending.redeliver(
        initial_sender.dead_letters.read(), settings, retry_sender
    )
    return retried.select("report_id", "url", "transport", "outcome", "reason")


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest observations and return the deduplicated updates, both stored and quarantined."""
    observations = read_table(spark, data_dir, "observations")
    stored, quarantined = ingest_observations(
        observations, working_folder(spark, "intake")
    )
    return stored.union(quarantined).select(
        "seq", *EMITTER_KEY, "ts", "kind", "name", "status", "ids_from_name", "copies"
    )


def ingest_received_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the collector's received lines and return the status of each."""
    store = ReceivedReports(spark, working_folder(spark, "received"))
    return store.ingest(read_table(spark, data_dir, "received_lines"))


def export_search_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collector's stored reports as bulk-load files for daily search indexes, and return the entries."""
    work_dir = working_folder(spark, "search-bulk")
    store = ReceivedReports(spark, work_dir)
    store.ingest(read_table(spark, data_dir, "received_lines"))
    write_bulk_files(store.reports.read(), f"{work_dir}/bulk")
    return read_bulk_files(spark, f"{work_dir}/bulk")


def merge_late_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load counter totals from on-time updates, then merge the late ones. The second merge is a no-op."""
    observations = read_table(spark, data_dir, "observations")
    totals = CounterTotals(spark, working_folder(spark, "counters"))
    totals.load(observations)
    for _ in range(2):
        totals.merge_late(observations)
    return totals.read()
