"""Replay a stored table through a streaming job, for backfills or testing against historical data."""

import threading
from collections.abc import Callable
from time import sleep
from time import time as now
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    percentile_approx,
    pmod,
    size,
    unix_micros,
    xxhash64,
)

from tickwire.scale.groups import split_hot_keys
from tickwire.scale.sliced import shuffle_partitions
from tickwire.schemas import EMITTER_KEY
from tickwire.sources.observations import identity_from_name
from tickwire.sources.tables import read_parquet, read_stream
from tickwire.storage.folders import Folder, working_folder
from tickwire.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# All of a process's rows in a micro-batch are shuffled to one task, so this bounds per-task memory.
MAX_PART_ROWS = 2_000_000

# Maximum number of parts that one task writes concurrently.
MAX_OPEN_FILES = 24
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _compute_quantile_boundaries(
    rows: DataFrame, time: Column, parts: int
) -> list[int]:
    return (
        rows.agg(
            percentile_approx(time, [part / parts for part in range(parts)])
        ).first()[0]
        or []
    )[1:]


def _compute_part_boundaries(rows: DataFrame, time: Column, parts: int) -> list[int]:
    """Return time boundaries for at least `parts` roughly equal parts, each within MAX_PART_ROWS."""
    return _compute_quantile_boundaries(
        rows, time, max(parts, rows.count() // MAX_PART_ROWS + 1)
    )


def _compute_part_boundaries_by_process(
    rows: DataFrame, time: Column, parts: int
) -> list[int]:
    """Return time boundaries for `parts` roughly equal parts, adding more only for processes over MAX_PART_ROWS."""
    skewed_df = split_hot_keys(
        identity_from_name(rows), EMITTER_KEY, MAX_PART_ROWS
    ).crowded
    return sorted(
        {
            *_compute_quantile_boundaries(rows, time, parts),
            *(
                []
                if skewed_df is None
                else _compute_part_boundaries(skewed_df, time, 1)
            ),
        }
    )


def _assign_part_numbers(
    rows: DataFrame, order_by: str | None, parts: int, by_process: bool
) -> tuple[Column, int]:
    """Return an expression for each row's part number, and the total number of parts."""
    if order_by is None:
        return pmod(xxhash64(*rows.columns), parts), parts
    time = unix_micros(order_by)
    boundaries = (
        _compute_part_boundaries_by_process if by_process else _compute_part_boundaries
    )(rows, time, parts)
    return (
        size(
            F.filter(
                lit(boundaries).cast("array<bigint>"), lambda boundary: time > boundary
            )
        ),
        len(boundaries) + 1,
    )


def _write_parts(rows: DataFrame, parts: int, path: str) -> None:
    """Write Parquet partitioned by `part`, using concurrent file writers to avoid Spark's per-task sort."""
    if parts > MAX_OPEN_FILES:
        rows = rows.repartitionByRange(
            max(parts, shuffle_partitions()), "part", xxhash64(*rows.columns)
        )
    conf = rows.sparkSession.conf
    original_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    conf.set(_MAX_FILE_WRITERS_CONF, MAX_OPEN_FILES + 1)
    try:
        rows.write.partitionBy("part").parquet(path)
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)


class TableReplay:
    """Exposes a stored table as a file source, `stream`. Each call to `release` makes one more part available.

    The table is range-partitioned on the `order_by` timestamp into `parts` roughly equal parts, or more if they would
    exceed MAX_PART_ROWS. Without `order_by` it is hash-partitioned and the count is fixed, because each part touches
    most keys again.

    Set `by_process` for jobs with per-process state, which load and scan all of it for every part. The limit then
    counts only rows from processes that exceed it, so the number of parts does not grow with the number of processes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        order_by: str | None,
        parts: int = 3,
        by_process: bool = False,
    ) -> None:
        self._folder = Folder(spark, working_folder(spark, "replay"))
        staging_dir = Folder(spark, f"{self._folder.path}/held")
        source_dir = Folder(spark, f"{self._folder.path}/released")
        rows = read_parquet(spark, path, table)
        part_number, parts = _assign_part_numbers(rows, order_by, parts, by_process)
        _write_parts(rows.withColumn("part", part_number), parts, staging_dir.path)
        self.remaining = [
            f"part={part}"
            for part in range(parts)
            if staging_dir.exists(f"part={part}")
        ]
        source_dir.create()
        self.stream = read_stream(spark, source_dir.path, table)

    def release(self) -> None:
        part = self.remaining.pop(0)
        self._folder.rename(f"held/{part}", f"released/{part}")

    def run(self, job_factory: Callable[[DataFrame], Job]) -> Job:
        """Process each part with a new job instance that resumes from the checkpoint. Flush and return the last job."""
        while len(self.remaining) > 1:
            self.release()
            job_factory(self.stream).drain()
        if self.remaining:
            self.release()
        job = job_factory(self.stream)
        job.flush()
        return job

    def run_live(self, job: StreamJob) -> None:
        """Run a job that triggers even without input, releasing one part per micro-batch until all are reported."""
        finished = threading.Event()
        input_exhausted = threading.Event()

        def advance_replay() -> None:
            if self.remaining:
                self.release()
            elif input_exhausted.is_set():
                finished.set()
            else:
                # The last part appears at the next tick, and only a micro-batch starting after that tick can report it.
                input_exhausted.set()
                sleep(-now() % job.interval)

        advance_replay()
        query = job.start(after_batch=advance_replay)
        try:
            while not finished.wait(0.1) and query.isActive:
                continue
        finally:
            job.stop()
        if query.exception() is not None:
            raise query.exception()
