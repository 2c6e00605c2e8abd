"""Parse the CSV metric files written by a Spark cluster: one file per metric, one line per report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    instr,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    timestamp_seconds,
    when,
)

from tickwire.functions.json_text import json_string
from tickwire.functions.units import NANOSECONDS_PER
from tickwire.scale.groups import sorted_groups
from tickwire.schemas import RATES, SNAPSHOT_COLUMNS, STATISTICS, VALUE_COLUMNS
from tickwire.sources.snapshots import SNAPSHOT_KEY

# `<app_id>.<executor_id>.<metric>.csv`. Capture groups: full metric name, app ID, executor ID.
FILE_NAME_PATTERN = r"(?s)\A(([^.]+)\.([^.]+)\..+)\.csv\z"

# The CSV header for each metric kind. `t` is in epoch seconds, and timers are in milliseconds.
HEADERS = {
    "gauge": "t,value",
    "counter": "t,count",
    "histogram": "t,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999",
    "meter": "t,count,mean_rate,m1_rate,m5_rate,m15_rate,rate_unit",
    "timer": (
        "t,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999,"
        "mean_rate,m1_rate,m5_rate,m15_rate,rate_unit,duration_unit"
    ),
}

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = (
    r"(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)"
)

# Validation pattern for each field; unlisted fields use NUMBER_PATTERN. Gauge values may contain commas.
FIELD_PATTERNS = {
    "t": INTEGER_PATTERN,
    "count": INTEGER_PATTERN,
    "value": ".*",
    "rate_unit": "[^,]*",
    "duration_unit": "[^,]*",
}

# The supported timestamp range (years 1 to 9999), in epoch seconds.
TIME_RANGE = (-62_135_596_800, 253_402_300_799)


def _matches_header() -> Column:
    is_match = lit(False)
    for kind, header in HEADERS.items():
        pattern = ",".join(
            FIELD_PATTERNS.get(field, NUMBER_PATTERN) for field in header.split(",")
        )
        is_match = when(
            col("kind") == kind, col("line").rlike(rf"(?s)\A{pattern}\z")
        ).otherwise(is_match)
    return is_match


def validate_lines(blocks_df: DataFrame) -> DataFrame:
    """Split blocks into lines, adding the file's metric name, IDs and `kind`, and a rejection `reason` if invalid.

    A file that is rejected as a whole produces a single row with a null `line`.
    """
    file_name = substring_index("path", "/", -1)
    header = regexp_replace("header", r"\r?\n\z", "")
    id_columns = {
        name: regexp_extract(file_name, FILE_NAME_PATTERN, group)
        for group, name in enumerate(["name", "app_id", "executor_id"], start=1)
    }
    kind = coalesce(
        *(
            when(header == expected_header, kind)
            for kind, expected_header in HEADERS.items()
        )
    )
    file_reason = (
        when(col("name") == "", "bad_file_name")
        .when(col("header") == "", "empty_file")
        .when(col("kind").isNull(), "unknown_header")
    )
    is_valid_file = col("reason").isNull()
    files_df = blocks_df.withColumns({**id_columns, "kind": kind}).withColumn(
        "reason", file_reason
    )
    raw_lines = regexp_extract_all(
        when(is_valid_file, col("text")), lit(r"[^\n]*+\n|[^\n]++"), 0
    )
    lines_df = (
        files_df.filter(is_valid_file | (col("start") == 0))
        .select(
            "path",
            *id_columns,
            "kind",
            "reason",
            "start",
            posexplode_outer(raw_lines).alias("place", "piece"),
        )
        .filter(~is_valid_file | (col("start") + col("place") > 0))
        .withColumn("line", regexp_replace("piece", r"\r?\n\z", ""))
        .withColumn("t", substring_index("line", ",", 1).try_cast("bigint"))
    )
    line_reason = (
        when(~col("piece").endswith("\n"), "unterminated_line")
        .when(
            _matches_header() & col("t").between(*TIME_RANGE) & _has_valid_count(), None
        )
        .otherwise("bad_line")
    )
    return lines_df.withColumn("reason", coalesce("reason", line_reason)).drop("piece")


def _parse_count() -> Column:
    return when(
        col("kind") != "gauge", split_part("line", lit(","), lit(2)).try_cast("bigint")
    )


def _has_valid_count() -> Column:
    return (col("kind") == "gauge") | _parse_count().isNotNull()


def _parse_gauge_values() -> dict[str, Column]:
    text = col("text")
    long_value = when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))
    is_number = text.rlike(rf"\A{NUMBER_PATTERN}\z")
    is_string = ~is_number & ~text.isin("null", "")
    return {
        "long_value": long_value,
        "double_value": when(is_number & long_value.isNull(), text.try_cast("double")),
        "json_value": when(text.isin("true", "false"), text).when(
            is_string, json_string(text)
        ),
    }


def _parse_numeric_field(column: str) -> Column:
    """Parse a statistic or rate, using its position in the header for the row's metric kind."""
    field = "p50" if column == "median" else column
    positions = {
        kind: header.split(",").index(field)
        for kind, header in HEADERS.items()
        if field in header.split(",")
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN {position}" for kind, position in positions.items()
    )
    scale = (
        f"IF(kind = 'timer', {NANOSECONDS_PER['milliseconds']}, 1)"
        if column in STATISTICS
        else "1"
    )
    return expr(f"try_cast(get(fields, CASE kind {cases} END) AS double) * {scale}")


def to_snapshots(lines_df: DataFrame) -> DataFrame:
    """Convert validated lines to snapshots, keeping the last line in the file when timestamps are duplicated."""
    gauge_text = when(col("kind") == "gauge", substr("line", instr("line", ",") + 1))
    parsed_df = (
        lines_df.filter(col("reason").isNull())
        .withColumns(
            {
                "text": gauge_text,
                "fields": split("line", ","),
                "report_ts": timestamp_seconds("t"),
            }
        )
        .withColumns(
            {
                **_parse_gauge_values(),
                "count": _parse_count(),
                **{name: _parse_numeric_field(name) for name in [*STATISTICS, *RATES]},
            }
        )
    )
    latest_state = max_by(
        struct(*VALUE_COLUMNS, "count", *STATISTICS, *RATES),
        struct("path", "start", "place"),
    )
    latest_df = sorted_groups(parsed_df, *SNAPSHOT_KEY).agg(latest_state.alias("state"))
    return latest_df.select("*", "state.*").select(*SNAPSHOT_COLUMNS)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines, each with the `start` offset of its block."""
    return lines_df.filter(col("reason").isNotNull()).select(
        "path", "start", "line", "reason"
    )
