"""Streaming heap usage alerts."""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from tickwire.analytics.heap import is_heap_reading
from tickwire.functions.clock import MICROS
from tickwire.sources.observations import DEFAULT_LATENESS, filter_identified
from tickwire.storage.tables import BatchTable
from tickwire.streaming.parcels import Results, unpack
from tickwire.streaming.series import Update
from tickwire.streaming.settling import Settling, SettlingJob

_EVENTS_SCHEMA = "seq bigint, app_id string, executor_id string, ts timestamp, heap_usage double, event string"
_CHANGE_SCHEMA = "time bigint, seq string, heap_usage double, event string"

# An idle process has about 150 bytes of alert state, so a million processes give state entries of about 150 kB each.
DEFAULT_SHARDS = 1_024


@dataclass
class _AlertState:
    """Per-process alert state. `shown` holds the seqs of buffered readings whose events a flush already emitted."""

    raise_at: float
    clear_below: float
    raised: bool = False
    shown: list[int] = field(default_factory=list)

    def advance(self, updates: list[Update], until: int) -> Iterator[tuple]:
        emitted_seqs = set(self.shown)
        for update in updates:
            usage = json.loads(update.reading)["double_value"]
            if usage < self.clear_below if self.raised else usage >= self.raise_at:
                self.raised = not self.raised
                if update.seq not in emitted_seqs:
                    yield update.ts, str(update.seq), usage, (
                        "raised" if self.raised else "cleared"
                    )
        self.shown = list(emitted_seqs.difference(update.seq for update in updates))

    def preview(self, updates: list[Update], until: int) -> Iterator[tuple]:
        events = list(replace(self).advance(updates, until))
        self.shown += [int(seq) for _, seq, _, _ in events]
        yield from events

    def saved(self) -> dict:
        return {"raised": self.raised, "shown": self.shown}


class HeapAlertStream(SettlingJob):
    """Appends to `events` when a process's heap usage reaches `raise_at`, and when it next falls below `clear_below`.

    Readings between the thresholds cannot change an alert, so they are filtered out before the shuffle. Alert state
    is spread over `shards` state store entries, or one per process if None. `shards` must not change across restarts.
    """

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        raise_at: float = 0.9,
        clear_below: float = 0.8,
        lateness: int = DEFAULT_LATENESS,
        shards: int | None = DEFAULT_SHARDS,
    ) -> None:
        if clear_below > raise_at:
            raise ValueError(
                "an alert cannot clear at a higher level than it is raised at"
            )
        usage = col("double_value")
        candidates_df = filter_identified(observations).filter(
            is_heap_reading() & ((usage >= raise_at) | (usage < clear_below))
        )
        settling = Settling(
            partial(_AlertState, raise_at, clear_below),
            _CHANGE_SCHEMA,
            lateness * MICROS,
            shards=shards,
        )
        super().__init__(
            observations,
            candidates_df.withColumn("reason", lit(None).cast("string")),
            folder,
            settling,
        )
        self.events = BatchTable(self.spark, f"{folder}/events", _EVENTS_SCHEMA)

    def publish(self, results: Results, batch_id: int) -> None:
        event_cols = {"seq": col("seq").cast("bigint"), "ts": timestamp_micros("time")}
        self.events.append(
            unpack(results.parcels, _CHANGE_SCHEMA).withColumns(event_cols), batch_id
        )
