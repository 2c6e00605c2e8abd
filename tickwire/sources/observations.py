"""Schema mapping, ID recovery, validation and filtering for raw metric updates.

Duplicate updates are identical in every column, so `distinct` over `seq` and whichever columns a job needs
deduplicates them. Most of that work happens before the shuffle, regardless of the number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, when
from pyspark.sql.types import StructType

from tickwire.functions.clock import add_seconds
from tickwire.functions.names import count_dots
from tickwire.schemas import (
    EMITTER_KEY,
    KINDS,
    SERIES_KEY,
    TABLE_SCHEMAS,
    VALUE_COLUMNS,
)

# A row is late if the collector received it more than this many seconds after its event time.
DEFAULT_LATENESS = 60

# A boolean Column or SQL expression over `kind` and the full raw `name`. None accepts everything.
MetricFilter = Column | str | None

UPDATE_COLUMNS = ["seq", *SERIES_KEY, "ts", *VALUE_COLUMNS]


def as_expression(expr: Column | str) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def as_observations(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Map a table or stream to the observations schema; `mapping` gives a Column or SQL expression per column.

    `seq`, `ts`, `kind` and `name` are required. Missing IDs are derived from the metric name downstream.
    `received_at` defaults to `ts`, and the value columns default to null.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS["observations"])
    unknown = sorted(mapping.keys() - set(schema.names))
    missing = sorted({"seq", "ts", "kind", "name"} - mapping.keys())
    if unknown or missing:
        raise ValueError(
            f"cannot map to observations: unknown columns {unknown}, missing columns {missing}"
        )
    column_exprs = {name: as_expression(expr) for name, expr in mapping.items()}
    column_exprs.setdefault("received_at", column_exprs["ts"])
    return df.select(
        *(
            column_exprs.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def accepts(metric_filter: MetricFilter) -> Column:
    return lit(True) if metric_filter is None else as_expression(metric_filter)


def filter_metrics(df: DataFrame, metric_filter: MetricFilter = None) -> DataFrame:
    """Keep the series that match the filter. Spark pushes the predicate down to the scan."""
    return df.filter(accepts(metric_filter))


def identity_from_name(df: DataFrame) -> DataFrame:
    """If either ID is null, derive both from the first two segments of the metric name and set `ids_from_name`.

    A name with fewer than two dots contains no IDs, so both become null.
    """
    is_missing_id = col("app_id").isNull() | col("executor_id").isNull()
    is_recoverable = is_missing_id & (count_dots("name") >= 2)
    id_columns = {
        name: when(~is_missing_id, col(name)).when(
            is_recoverable, split_part("name", lit("."), lit(position))
        )
        for position, name in enumerate(EMITTER_KEY, start=1)
    }
    return df.withColumns({**id_columns, "ids_from_name": is_recoverable})


def validate_observations(df: DataFrame) -> DataFrame:
    """Fill in missing IDs and add a `status` column: `accepted`, or the first applicable rejection reason."""
    kind, value = col("kind"), col("long_value")
    status = (
        when(kind.isNull() | ~kind.isin(KINDS), "unknown_kind")
        .when(col("app_id").isNull() | col("name").isNull(), "no_identity")
        .when(col("ts").isNull(), "no_time")
        .when((kind != "gauge") & value.isNull(), "no_value")
        .when((kind == "timer") & (value < 0), "negative_duration")
        .otherwise("accepted")
    )
    return identity_from_name(df).withColumn("status", status)


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep the rows where both IDs and `ts` are non-null."""
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*EMITTER_KEY, "ts"])
    )


def is_update_of(*kinds: str) -> Column:
    """Check whether the row is a valid update of one of `kinds`. Only gauges may have a null `long_value`."""
    kind, value = col("kind"), col("long_value")
    return kind.isin(*kinds) & (
        (kind == "gauge") | (value.isNotNull() & ((kind != "timer") | (value >= 0)))
    )


def accepted_updates(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows `validate_observations` accepts, including duplicates, using filters that support pushdown."""
    valid_df = df.filter(is_update_of(*KINDS) & col("name").isNotNull())
    return filter_identified(identity_from_name(valid_df)).select(
        *UPDATE_COLUMNS, *extra_columns
    )


def select_distinct_updates(
    df: DataFrame, condition: Column | None, *columns: Column | str
) -> DataFrame:
    """Deduplicate the identified rows that match `condition`, selecting `seq`, the IDs, `ts` and `columns`."""
    df = (
        filter_identified(df)
        if condition is None
        else filter_identified(df).filter(condition)
    )
    return df.select("seq", *EMITTER_KEY, "ts", *columns).distinct()


def is_late(lateness: int = DEFAULT_LATENESS) -> Column:
    return col("received_at") > add_seconds("ts", lateness)
