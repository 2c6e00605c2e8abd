"""Live tables over a stream of raw updates. After each micro-batch, they reflect all input processed so far."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from tickwire.functions.clock import add_seconds, floor_time
from tickwire.functions.names import strip_name_prefix
from tickwire.functions.numbers import widen_integer
from tickwire.functions.units import convert_duration
from tickwire.scale.groups import sorted_groups
from tickwire.schemas import EMITTER_KEY, SERIES_KEY, VALUE_COLUMNS
from tickwire.sources.observations import (
    DEFAULT_LATENESS,
    filter_identified,
    is_late,
    is_update_of,
)
from tickwire.storage.tables import KeyedTable
from tickwire.streaming.copies import HourlyLog
from tickwire.streaming.folds import DailyAggregates
from tickwire.streaming.job import StreamJob


class CurrentValues(StreamJob):
    """Maintains each gauge's latest reading and each counter's total, including late and out-of-order updates."""

    _LATEST = ["last_ts", "seq", *VALUE_COLUMNS]

    def __init__(self, observations: DataFrame, folder: str) -> None:
        updates_df = filter_identified(observations).filter(
            is_update_of("gauge", "counter")
        )
        super().__init__(updates_df, folder)
        self._seen = HourlyLog(self.spark, f"{folder}/seen", "received_at")
        schema = (
            "app_id string, executor_id string, kind string, name string, updates bigint, last_ts timestamp, "
            "seq bigint, long_value bigint, double_value double, json_value string"
        )
        self._values = DailyAggregates(
            self.spark, f"{folder}/values", schema, SERIES_KEY, self._fold
        )

    def _fold(self, values_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Aggregate values by key, treating a stored row as another gauge reading or counter delta."""
        series_df = sorted_groups(values_df, *key_cols).agg(
            F.sum("updates").alias("updates"),
            max_by(struct(*self._LATEST), struct("last_ts", "seq")).alias("latest"),
            F.sum(widen_integer("long_value")).try_cast("bigint").alias("total"),
        )
        value_cols = {
            name: when(col("kind") == "gauge", col(name)) for name in VALUE_COLUMNS
        }
        value_cols["long_value"] = value_cols["long_value"].otherwise(col("total"))
        return series_df.select("*", "latest.*").withColumns(value_cols)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self._seen.unseen(batch_df, batch_id, "seq")
        self._values.merge(
            deduped_df.withColumns({"last_ts": col("ts"), "updates": lit(1)}), batch_id
        )

    def read(self) -> DataFrame:
        return self._values.read().drop("seq")


class TimerWindows(StreamJob):
    """Aggregates each application's timer calls in windows of `length` seconds that slide every `slide` seconds.

    Partial aggregates are merged into the table rather than held in state with a watermark on `ts`, so a sender
    whose clock is far ahead cannot close other senders' windows.
    """

    _KEY = ["app_id", "metric", "window_start"]

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        length: int = 60,
        slide: int = 15,
        lateness: int = DEFAULT_LATENESS,
    ) -> None:
        calls_df = filter_identified(observations).filter(
            is_update_of("timer") & ~is_late(lateness)
        )
        calls_df = calls_df.select(
            "seq",
            "received_at",
            "app_id",
            strip_name_prefix().alias("metric"),
            "ts",
            "long_value",
        )
        super().__init__(calls_df, folder)
        self._seen = HourlyLog(self.spark, f"{folder}/seen", "received_at")
        self._window = F.window("ts", f"{length} seconds", f"{slide} seconds")
        schema = "app_id string, metric string, window_start timestamp, calls bigint, total decimal(38,0), longest bigint"
        self._windows = KeyedTable(
            self.spark, f"{folder}/windows", schema, self._KEY, day_of="window_start"
        )

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self._KEY).agg(
            F.sum("calls").alias("calls"),
            F.sum("total").alias("total"),
            F.max("longest").alias("longest"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        calls_df = (
            self._seen.unseen(batch_df, batch_id, "seq")
            .withColumn("window_start", self._window["start"])
            .withColumns(
                {
                    "calls": lit(1),
                    "total": widen_integer("long_value"),
                    "longest": col("long_value"),
                }
            )
        )
        self._windows.merge(self._add_up(calls_df), self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self._windows.read().select(
            *self._KEY,
            "calls",
            convert_duration(col("total").cast("double") / col("calls")).alias(
                "mean_seconds"
            ),
            convert_duration("longest").alias("max_seconds"),
        )


class EmitterSessions(StreamJob):
    """Sessionizes each process's updates, starting a new session after more than `gap` seconds of inactivity.

    An out-of-order row can merge two stored sessions, so a process's sessions are replaced together.
    """

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        gap: int = 30,
        lateness: int = DEFAULT_LATENESS,
    ) -> None:
        updates_df = (
            filter_identified(observations)
            .filter(~is_late(lateness))
            .select("seq", "received_at", *EMITTER_KEY, "ts")
        )
        super().__init__(updates_df, folder)
        self._gap = gap
        self._seen = HourlyLog(self.spark, f"{folder}/seen", "received_at")
        schema = "app_id string, executor_id string, started_at timestamp, ended_at timestamp, updates bigint"
        self._sessions = DailyAggregates(
            self.spark, f"{folder}/sessions", schema, EMITTER_KEY, self._join_spans
        )

    def _join_spans(self, intervals_df: DataFrame, key_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*key_cols).orderBy("started_at")
        session_expiry = add_seconds(
            F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            self._gap,
        )
        intervals_df = intervals_df.withColumn(
            "opens", col("started_at") > session_expiry
        )
        return (
            intervals_df.withColumn("session", count_if("opens").over(window))
            .groupBy(*key_cols, "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("updates").alias("updates"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self._seen.unseen(batch_df, batch_id, "seq")
        # Rows in a gap-sized time bucket share a session, so pre-aggregation reduces a busy process to a few intervals.
        intervals_df = deduped_df.groupBy(
            *EMITTER_KEY, floor_time("ts", self._gap).alias("slice")
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("updates"),
            F.max("received_at").alias("received_at"),
        )
        self._sessions.merge(intervals_df, batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()
