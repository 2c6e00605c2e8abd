"""Read and validate snapshots stored as JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, isnull, when

from tickwire.functions.numbers import all_finite
from tickwire.schemas import (
    DISTRIBUTION_KINDS,
    KINDS,
    RATE_KINDS,
    RATES,
    SERIES_KEY,
    STATISTICS,
    TABLE_SCHEMAS,
)

SNAPSHOT_KEY = [*SERIES_KEY, "report_ts"]


def read_snapshot_lines(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read one snapshot per line. Timestamps are ISO 8601 strings, in UTC unless they specify a time zone.

    Lines that do not match the schema are preserved in the corrupt record column `unreadable_line`.
    """
    reader = (spark.readStream if stream else spark.read).schema(
        f"{TABLE_SCHEMAS['snapshots']}, unreadable_line string"
    )
    return reader.options(
        columnNameOfCorruptRecord="unreadable_line", timeZone="UTC"
    ).json(path)


def snapshot_status() -> Column:
    """Return `ok`, `unknown_kind`, or `incomplete` if a field required for the kind is missing or not finite."""
    kind = col("kind")
    is_incomplete = (
        ((kind != "gauge") & col("count").isNull())
        | (kind.isin(DISTRIBUTION_KINDS) & ~all_finite(STATISTICS))
        | (kind.isin(RATE_KINDS) & ~all_finite(RATES))
    )
    return (
        when(~kind.isin(KINDS), "unknown_kind")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
    )


def validate_snapshot_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate `read_snapshot_lines` output, adding a `status` (possibly `unreadable`) and a `copies` count."""
    has_null_key = greatest(*(isnull(name) for name in SNAPSHOT_KEY))
    status = when(
        col("unreadable_line").isNotNull() | has_null_key, "unreadable"
    ).otherwise(snapshot_status())
    counts_df = lines_df.groupBy(*lines_df.columns).agg(count("*").alias("copies"))
    return counts_df.select(*lines_df.columns, status.alias("status"), "copies")
