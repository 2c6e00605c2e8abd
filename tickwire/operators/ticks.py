"""The reporting schedule.

A tick is a multiple of the period since the epoch, and covers every update strictly before it. Operators
compute a series' state only at its *change points*, the ticks that cover a new update. Each change point has its
own `report_ts` and the next one's time as `next_ts`; `forward_fill_ticks` fills in the ticks between them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickwire.functions.clock import next_tick
from tickwire.functions.numbers import ColumnOrName
from tickwire.scale.groups import KEY_HASH, estimate_num_partitions
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.sliced import shuffle_partitions
from tickwire.schemas import EMITTER_KEY, SERIES_KEY

DEFAULT_PERIOD = 5

SERIES_PARTITION_COLUMNS = [KEY_HASH, *SERIES_KEY]

# Long spans are expanded in two steps, so that array and task sizes do not grow with span length.
TICKS_PER_ARRAY = 4_096


def validate_period(period: int) -> int:
    if not isinstance(period, int) or period < 1:
        raise ValueError(
            f"the period must be a whole number of seconds, at least 1, not {period!r}"
        )
    return period


def with_tick(updates: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Add `report_ts`, the first tick that covers each update."""
    return updates.withColumn("report_ts", next_tick("ts", validate_period(period)))


def emitter_lifetimes(df: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Return each emitter's `first_tick` and `last_tick`: the ticks that cover its earliest and latest rows."""
    return df.groupBy(*EMITTER_KEY).agg(
        next_tick(F.min("ts"), period).alias("first_tick"),
        next_tick(F.max("ts"), period).alias("last_tick"),
    )


def expand_ticks(
    df: DataFrame,
    start_ts: ColumnOrName,
    end_ts: ColumnOrName,
    period: Column | int,
    output_col: str = "report_ts",
) -> DataFrame:
    """Repeat each row every `period` seconds from `start_ts` to `end_ts` inclusive, with the time in `output_col`."""
    start = unix_seconds(start_ts)
    stop = unix_seconds(end_ts)
    step = lit(period).cast("bigint")
    stride = step * TICKS_PER_ARRAY
    chunks = df.select(
        "*",
        stop.alias("_stop"),
        explode(when(start <= stop, sequence(start, stop, stride))).alias("_run"),
    )
    seconds = sequence("_run", least(col("_run") + stride - step, "_stop"), step)
    # Each chunk is one small row that explodes into many, so Spark must not coalesce these partitions by size.
    repartitioned = chunks.repartition(
        shuffle_partitions(), "_run", *(key for key in SERIES_KEY if key in df.columns)
    )
    ticks = repartitioned.withColumn("_second", explode(seconds))
    return ticks.withColumn(output_col, timestamp_seconds("_second")).drop(
        "_stop", "_run", "_second"
    )


def with_next_tick(states: DataFrame) -> DataFrame:
    """Add `next_ts` to turn per-tick series states, grouped by SERIES_PARTITION_COLUMNS, into change points."""
    series_window = Window.partitionBy(*SERIES_PARTITION_COLUMNS).orderBy("report_ts")
    return states.withColumn("next_ts", lead("report_ts").over(series_window)).drop(
        KEY_HASH
    )


def forward_fill_ticks(
    points: DataFrame,
    spans: DataFrame,
    period: int = DEFAULT_PERIOD,
    size: int | None = None,
) -> DataFrame:
    """Forward-fill change points over the tick ranges in `spans`, which is keyed by emitter or by series.

    For per-series spans, `size` is an upper bound on the number of points, used to limit the rows per join task.
    """
    tick_before_next = timestamp_seconds(unix_seconds("next_ts") - period)
    start_ts = greatest("report_ts", "first_tick")
    end_ts = least(tick_before_next, "last_tick")
    num_partitions = None if size is None else estimate_num_partitions(points, size)
    joined = skew_aware_join(
        points,
        spans,
        [name for name in SERIES_KEY if name in spans.columns],
        tasks=num_partitions,
    )
    return expand_ticks(joined, start_ts, end_ts, period).drop(
        "next_ts", "first_tick", "last_tick"
    )
