"""Processing-time reports that emit the current state periodically, whether or not new input has arrived."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwire.functions.clock import MICROS, add_seconds
from tickwire.options import DEFAULT_OPTIONS, ReportOptions
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.threads import run_concurrently
from tickwire.schemas import EMITTER_KEY
from tickwire.sinks.outputs import Sink, sink_or_files
from tickwire.sources.observations import accepted_updates
from tickwire.storage.folders import materialize
from tickwire.streaming.copies import drop_copies
from tickwire.streaming.drafts import drafts_of, fill_drafts
from tickwire.streaming.job import StreamJob
from tickwire.streaming.parcels import Results, columns_in, pack_states, step_processes
from tickwire.streaming.processes import ProcessMetrics, as_updates, dump, load
from tickwire.streaming.reporter import blank_refused
from tickwire.streaming.series import Update

_UPDATE_CHUNK_SIZE = 10_000
# The `kind` of each micro-batch's heartbeat row. The row belongs to no process, and no accepted update has this kind.
_HEARTBEAT_KEY = "beat"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def _build_outline_from_state(period: int, saved: dict) -> Iterator[tuple]:
    return ProcessMetrics(period * MICROS, **saved["fold"]).outline(saved["heard"])


def _build_process_outlines(
    updates_df: DataFrame, period: int, forget_after: int | None
) -> DataFrame:
    """Emit an outline for each updated process, and the previous and current batch timestamps for the heartbeat."""

    def update_state(updates: Iterator[Update], state: GroupState) -> Iterator[tuple]:
        # This is the micro-batch timestamp, which stays the same if the batch is retried.
        now = state.getCurrentProcessingTimeMs() * 1_000
        saved = load(state)
        chunk, last_seen = list(islice(updates, _UPDATE_CHUNK_SIZE)), saved.get(
            "heard", now
        )
        if chunk and chunk[0].kind == _HEARTBEAT_KEY:
            state.update((dump(heard=max(last_seen, now)),))
            yield last_seen, now
            return
        if forget_after is not None and last_seen + forget_after * MICROS < now:
            if state.hasTimedOut:
                state.remove()
                return
            saved = {}
        if chunk:
            metrics = ProcessMetrics(period * MICROS, **saved.get("fold", {}))
            last_seen = now
            while chunk:
                # Clamp future timestamps from sender clock skew: an update cannot occur after it arrives.
                metrics.add(
                    update if update.ts <= now else update._replace(ts=now)
                    for update in chunk
                )
                chunk = list(islice(updates, _UPDATE_CHUNK_SIZE))
            state.update((dump(fold=metrics.saved(), heard=last_seen),))
            yield from metrics.outline(last_seen)
        if forget_after is not None:
            state.setTimeoutDuration(
                max(1, (last_seen + forget_after * MICROS - now) // 1_000)
            )

    return step_processes(
        updates_df,
        update_state,
        "saved string",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


class WallClockReporter(StreamJob):
    """Writes one document per process to `sink` at every tick (each multiple of the period in wall-clock time).

    Updates are never buffered or treated as late: each takes effect at the first tick after the micro-batch that
    reads it. If a micro-batch takes longer than a period, the next one catches up on all missed ticks. Idle processes
    are reported until the job stops, unless `forget_after` sets an inactivity timeout in seconds.

    A process's tree is rebuilt only when it has new updates, and is cached as a template for rendering each tick's
    document. Catching up on a tick is therefore much cheaper than building its documents from scratch.
    """

    # The heartbeat source always has new data, so draining is limited to a single micro-batch.
    drain_trigger = "once"
    # Deduplication retains every seq, which is too much state for the default store on the executor heap.
    stream_settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        emitters: DataFrame | None,
        sink: Sink | None = None,
        options: ReportOptions = DEFAULT_OPTIONS,
        forget_after: int | None = None,
    ) -> None:
        accepted_df = blank_refused(
            accepted_updates(observations, "received_at"), options.metric_filter
        )
        # The heartbeat source keeps triggering micro-batches when no updates arrive.
        heartbeat_reader = observations.sparkSession.readStream.format(
            "rate-micro-batch"
        ).options(rowsPerBatch=1, numPartitions=1)
        heartbeat_df = heartbeat_reader.load().select(lit(_HEARTBEAT_KEY).alias("kind"))
        updates_df = drop_copies(as_updates(accepted_df)).unionByName(
            heartbeat_df, allowMissingColumns=True
        )
        super().__init__(
            _build_process_outlines(updates_df, options.period, forget_after), folder
        )
        self.interval = options.period
        self.sink = sink_or_files(sink, self.spark, folder)
        self._emitters = emitters
        self._options = options
        self._forget_after = forget_after
        # Cached document templates for the next micro-batch, keyed by its batch ID.
        self._drafts: dict[int, DataFrame | None] = {}

    def _drafts_in(self, packed_df: DataFrame) -> DataFrame | None:
        total_size = packed_df.agg(F.sum("size")).first()[0]
        return (
            drafts_of(Results(packed_df, total_size), self._options)
            if total_size
            else None
        )

    def _restore_drafts(self, batch_id: int) -> DataFrame | None:
        """Rebuild the previous micro-batch's document templates from the state store."""
        if not batch_id:
            return None
        state_df = (
            self.spark.read.format("statestore")
            .option("batchId", batch_id - 1)
            .load(self.checkpoint)
        )
        process_state_df = state_df.select("key.*", "value.groupState.saved").filter(
            "app_id IS NOT NULL"
        )
        templates_df = self._drafts_in(
            materialize(
                pack_states(
                    process_state_df,
                    partial(_build_outline_from_state, self._options.period),
                )
            )
        )
        return templates_df and materialize(templates_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        templates_df = (
            self._drafts[batch_id]
            if batch_id in self._drafts
            else self._restore_drafts(batch_id)
        )
        # Evaluating the batch updates the state store, so materialize it exactly once.
        batch_df = materialize(batch_df)
        (previous_time,), (current_time,) = columns_in(
            batch_df.filter("app_id IS NULL").collect()[0].content
        )
        updated_processes_df = batch_df.filter("app_id IS NOT NULL")
        period = self._options.period * MICROS
        start = timestamp_micros(lit(previous_time))
        end = timestamp_micros(lit(current_time))
        report_until = (
            end
            if self._forget_after is None
            else least(end, add_seconds("heard", self._forget_after))
        )

        def write_reports() -> None:
            # Elapsed ticks use the previous templates, because they must not include this batch's updates.
            if templates_df and previous_time // period < current_time // period:
                self.sink.write(
                    fill_drafts(
                        templates_df, start, report_until, self._emitters, self._options
                    ),
                    batch_id,
                )

        def update_templates() -> DataFrame | None:
            new_templates_df = self._drafts_in(updated_processes_df)
            if new_templates_df and templates_df:
                idle_df = skew_aware_join(
                    templates_df.filter(report_until == end),
                    updated_processes_df.select(*EMITTER_KEY),
                    EMITTER_KEY,
                    "left_anti",
                )
                new_templates_df = idle_df.unionByName(new_templates_df).hint(
                    "rebalance"
                )
            return materialize(new_templates_df) if new_templates_df else templates_df

        self._drafts = {
            batch_id
            + 1: run_concurrently(self.spark, update_templates, write_reports)[0]
        }
