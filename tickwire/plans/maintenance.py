"""Incrementally maintained tables that handle late, out-of-order and duplicate input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, max_by, struct, when, zeroifnull

from tickwire.functions.numbers import widen_integer
from tickwire.operators.ticks import DEFAULT_PERIOD, with_tick
from tickwire.scale.groups import sorted_groups, window_by
from tickwire.schemas import (
    EMITTER_KEY,
    KINDS,
    SERIES_KEY,
    SNAPSHOT_COLUMNS,
    TABLE_SCHEMAS,
)
from tickwire.sources.observations import (
    DEFAULT_LATENESS,
    select_distinct_updates,
    is_late,
    is_update_of,
)
from tickwire.storage.tables import BatchTable, KeyedTable


class CurrentMetrics:
    """The latest snapshot of each series, with the timestamp of its earliest snapshot as `first_ts`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, f"{TABLE_SCHEMAS['snapshots']}, first_ts timestamp", SERIES_KEY
        )

    @staticmethod
    def _newest(snapshots: DataFrame) -> DataFrame:
        state = struct(*(name for name in SNAPSHOT_COLUMNS if name not in SERIES_KEY))
        latest = sorted_groups(snapshots, *SERIES_KEY).agg(
            max_by(state, "report_ts").alias("state"),
            F.min("first_ts").alias("first_ts"),
        )
        return latest.select(*SERIES_KEY, "state.*", "first_ts")

    def merge(self, snapshots: DataFrame) -> None:
        """Merge a batch of snapshots. Merging is idempotent and independent of batch order."""
        valid_snapshots = snapshots.filter(col("kind").isin(KINDS)).select(
            *SNAPSHOT_COLUMNS
        )
        self._table.merge(
            valid_snapshots.withColumn("first_ts", col("report_ts")), self._newest
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CounterTotals:
    """Running counter totals at each tick with an update, loaded from on-time data and corrected for late data.

    Updates are written to a ledger first. This makes merges idempotent and lets the next merge
    complete an interrupted one.
    """

    _COUNTER = [*EMITTER_KEY, "name"]
    _TICK = "app_id string, executor_id string, name string, report_ts timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: int = DEFAULT_PERIOD,
        allowed_lateness: int = DEFAULT_LATENESS,
    ) -> None:
        self._period = period
        self._is_late = is_late(allowed_lateness)
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{self._TICK}, total bigint, first_total bigint",
            [*self._COUNTER, "report_ts"],
        )
        self._ledger = BatchTable(
            spark,
            f"{path}/counted_updates",
            f"{self._TICK}, seq bigint, long_value bigint",
        )

    def _updates(self, observations: DataFrame) -> DataFrame:
        return with_tick(
            select_distinct_updates(
                observations, is_update_of("counter"), "name", "long_value"
            ),
            self._period,
        )

    def load(self, observations: DataFrame) -> None:
        """Run the initial load from on-time updates. Subsequent calls are no-ops."""
        self._ledger.append(self._updates(observations.filter(~self._is_late)), batch=0)
        self._totals.upsert(
            self._corrected(self._ledger.read([0])).withColumn(
                "first_total", col("total")
            ),
            batch=0,
        )

    def merge_late(self, observations: DataFrame) -> None:
        """Add each unprocessed update, late or new, to its counter's totals at its tick and all later ticks."""
        if not self._totals.has(0):
            raise RuntimeError("late updates can only be merged after the first load")
        new_updates = self._updates(observations).join(
            self._ledger.read().select("seq"), "seq", "left_anti"
        )
        if not new_updates.isEmpty():
            self._ledger.append(new_updates)
        for batch_id in self._ledger.batches:
            if not self._totals.has(batch_id):
                self._totals.upsert(
                    self._corrected(self._ledger.read([batch_id])), batch_id
                )

    def _corrected(self, updates: DataFrame) -> DataFrame:
        combined = self._totals.matching(updates, on=self._COUNTER).unionByName(
            updates, allowMissingColumns=True
        )
        tick_totals = combined.groupBy(*self._COUNTER, "report_ts").agg(
            F.max("total").alias("stored"),
            F.max("first_total").alias("first_total"),
            F.sum(widen_integer("long_value")).alias("added"),
        )
        window = (
            window_by(*self._COUNTER)
            .orderBy("report_ts")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = tick_totals.withColumns(
            {
                "stored": last("stored", ignorenulls=True).over(window),
                "added": F.sum("added").over(window),
            }
        )
        total = (zeroifnull("stored") + col("added")).try_cast("bigint")
        return running_totals.filter(col("added").isNotNull()).withColumn(
            "total", total
        )

    def read(self) -> DataFrame:
        """Return the totals, with an `action` showing how late updates changed each row since the initial load."""
        action = (
            when(col("first_total").isNull(), "inserted")
            .when(col("total") != col("first_total"), "updated")
            .otherwise("unchanged")
        )
        return self._totals.read().withColumn("action", action)
