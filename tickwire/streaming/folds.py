"""Persistent per-key aggregates that a micro-batch can update without scanning long-idle keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwire.functions.clock import DAY, floor_time
from tickwire.storage.tables import KeyedTable


class DailyAggregates:
    """Stores partial aggregates per key and UTC day of arrival, and combines them across days on read.

    Most processes run for only minutes. A merge reads and compacts only the day partitions in its input, so processes
    from other days add no cost. `fold` aggregates rows of `schema` by the given columns and must be associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        fold: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        self._key = key
        self._fold = fold
        self._days = KeyedTable(
            spark,
            path,
            f"{schema}, received_at timestamp",
            [*key, "received_at"],
            "received_at",
        )
        self._columns = self._days.changes.columns[:-1]

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge `df` into the daily aggregates. It must have the table's columns and `received_at`."""
        daily_df = df.select(
            *self._columns, floor_time("received_at", DAY).alias("received_at")
        )
        self._days.merge(
            daily_df,
            lambda partials_df: self._fold(partials_df, self._days.key),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._fold(self._days.read(), self._key).select(*self._columns)
