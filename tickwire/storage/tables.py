"""Batch-appended Parquet tables with atomic, idempotent writes.

Each write attempt goes to a new directory, which becomes visible only once a commit marker references it, so readers
never see a partial batch. Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickwire.functions.clock import utc_day
from tickwire.scale.joins import skew_aware_join
from tickwire.storage.folders import Folder, empty_frame


class CommitMarkers:
    """Commit markers for completed batches. Metadata is encoded in an empty file's name, so commits are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._notes = {
            int(batch): metadata
            for batch, metadata in (name.split("_") for name in self._folder.names())
        }

    @property
    def batches(self) -> list[int]:
        return sorted(self._notes)

    def get(self, batch: int) -> str | None:
        return self._notes.get(batch)

    def mark(self, batch: int, metadata: object) -> None:
        self._folder.touch(f"{batch}_{metadata}")
        self._notes[batch] = str(metadata)


class BatchPartition(NamedTuple):
    """A day partition of a batch. In an unpartitioned table, `day` is empty and this refers to the whole batch."""

    batch: int
    day: str = ""


class BatchTable:
    """An append-only table of numbered batches, optionally partitioned by the UTC day of the `day_of` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_of: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.day_of = day_of
        self._folder = Folder(spark, path)
        self._attempts = CommitMarkers(spark, f"{path}/_commits")
        self._parts: dict[int, list[BatchPartition]] = {}

    @property
    def batches(self) -> list[int]:
        return self._attempts.batches

    def next_batch(self) -> int:
        return max(self.batches, default=-1) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write `df` as `batch` (default: the next batch). If it is already committed, `df` is not evaluated."""
        batch = self.next_batch() if batch is None else batch
        if self._attempts.get(batch) is None:
            attempt_id = uuid.uuid4().hex[:12]
            partition_cols = {"day": utc_day(self.day_of)} if self.day_of else {}
            df = df.select(*self.columns).withColumns(
                {"batch": lit(batch).cast("bigint"), **partition_cols}
            )
            df.write.parquet(
                self._folder.new_subfolder(f"{batch}_{attempt_id}"),
                mode="append",
                partitionBy=[*partition_cols],
            )
            self._attempts.mark(batch, attempt_id)
        return batch

    def _name(self, batch: int) -> str:
        return f"{batch}_{self._attempts.get(batch)}"

    def parts(self, batch: int) -> list[BatchPartition]:
        if self.day_of is None:
            return [BatchPartition(batch)]
        if batch not in self._parts:
            names = self._folder.names(self._name(batch))
            self._parts[batch] = [
                BatchPartition(batch, name) for name in names if name.startswith("day=")
            ]
        return self._parts[batch]

    def read_parts(
        self, partitions: Iterable[BatchPartition], numbered: bool = False
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{self._name(partition.batch)}/{partition.day}"
            for partition in partitions
        ]
        schema = f"{self.schema}, batch bigint" if numbered else self.schema
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read(
        self, batches: Iterable[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches (default: all). Set `numbered` to include the `batch` column."""
        return self.read_parts(
            map(BatchPartition, self.batches if batches is None else batches), numbered
        )


class KeyedTable:
    """A merge-on-read table where an upsert replaces all rows with matching keys. Batch IDs must increase.

    An upsert writes only a delta, which is merged with older rows at read time. The table is compacted every
    `compact_after` upserts to bound read amplification. If the key determines a timestamp column, pass it as
    `day_of` so that merges and compactions touch only the day partitions that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        day_of: str | None = None,
        compact_after: int = 16,
    ) -> None:
        self.key = key
        self.changes = BatchTable(spark, f"{path}/changes", schema, day_of)
        self._compacted = BatchTable(spark, f"{path}/compacted", schema, day_of)
        self._compact_after = compact_after

    def has(self, batch: int) -> bool:
        return batch < self.changes.next_batch()

    def _layers(
        self, before: int | None, day_filter: Callable[[str], bool] | None = None
    ) -> tuple[list[BatchPartition], list[BatchPartition]]:
        """Return the latest compacted partition and subsequent deltas for each day that passes `day_filter`."""
        before = self.changes.next_batch() if before is None else before
        compactions = [batch for batch in self._compacted.batches if batch < before]
        upserts = [
            batch
            for batch in self.changes.batches
            if max(compactions, default=-1) < batch < before
        ]
        base = {
            part.day: part
            for batch in compactions
            for part in self._compacted.parts(batch)
        }.values()
        deltas = [part for batch in upserts for part in self.changes.parts(batch)]
        return tuple(
            [part for part in layer if day_filter is None or day_filter(part.day)]
            for layer in (base, deltas)
        )

    def _overlay(
        self,
        base: list[BatchPartition],
        deltas: list[BatchPartition],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        changes_df = filter_rows(self.changes.read_parts(deltas, numbered=True))
        if len({part.batch for part in deltas}) > 1:
            latest_batches_df = changes_df.groupBy(*self.key).agg(
                F.max("batch").alias("batch")
            )
            changes_df = changes_df.join(
                latest_batches_df, [*self.key, "batch"], "left_semi"
            )
        merged_df = changes_df.drop("batch")
        if base:
            changed_keys_df = merged_df.select(*self.key).distinct()
            merged_df = skew_aware_join(
                filter_rows(self._compacted.read_parts(base)),
                changed_keys_df,
                self.key,
                "left_anti",
            ).unionByName(merged_df)
        return merged_df.select(*self.changes.columns)

    def read(
        self, before: int | None = None, first_day: date | None = None
    ) -> DataFrame:
        """Read the current table, or its version `before` a batch. `first_day` prunes earlier day partitions."""
        return self._overlay(
            *self._layers(before, first_day and (lambda day: day >= f"day={first_day}"))
        )

    def matching(
        self, df: DataFrame, on: list[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return stored rows that match `df` on the key, or on the `on` columns, which the key must determine."""
        on, time_col, day_filter = on or self.key, self.changes.day_of, None
        if time_col in on and self.changes.batches:
            days = {
                f"day={day}"
                for (day,) in df.select(utc_day(time_col).cast("string"))
                .distinct()
                .collect()
            }
            day_filter = days.__contains__
        keys_df = df.select(*on).distinct()
        return self._overlay(
            *self._layers(before, day_filter),
            lambda stored_df: skew_aware_join(stored_df, keys_df, on, "left_semi"),
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> int:
        """Upsert `df` by key and compact the table if due. Keys must be non-null."""
        if batch is None or not self.has(batch):
            batch = self.changes.append(df, batch)
        _, deltas = self._layers(batch + 1)
        if len({part.batch for part in deltas}) >= self._compact_after:
            changed_days = {part.day for part in deltas}
            self._compacted.append(
                self._overlay(*self._layers(batch + 1, changed_days.__contains__)),
                batch,
            )
        return batch

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> int:
        """Union `df` with the stored rows that share its keys, apply `combine` and upsert the result."""
        return self.upsert(
            combine(self.matching(df, before=batch).unionByName(df)), batch
        )
