"""Validate report documents received by a log collector, which may contain arbitrary content."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct, when

from tickwire.functions.clock import repair_week_year
from tickwire.functions.json_text import (
    is_object,
    get_member,
    parse_strict_json,
    get_string_member,
)

ENVELOPE_PATHS = {
    "app_id": "$.application.id",
    "executor_id": "$.executor.id",
    "app_name": "$.application.name",
    "host": "$.hostName",
    "date": "$.date",
}


def validate_received_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line's `body`, adding the envelope fields if it is a valid report or a rejection `reason` if not.

    A date far ahead of `received_at` is assumed to use a week-based year and is shifted back.
    """
    document = col("document")
    envelope = struct(
        is_object(document).alias("is_object"),
        is_object(get_member(document, "$.metrics")).alias("has_metrics"),
        *(
            get_string_member(document, path).alias(name)
            for name, path in ENVELOPE_PATHS.items()
        ),
    )
    # Generators (explode, inline) stop the optimiser from repeating the JSON parsing in every filter on its results.
    parsed_df = lines_df.withColumn(
        "document", explode(array(parse_strict_json("body")))
    )
    flattened_df = parsed_df.select(*lines_df.columns, inline(array(envelope)))
    reason = (
        when(~col("is_object"), "not_json")
        .when(col("app_id").isNull() | col("executor_id").isNull(), "no_identity")
        .when(col("report_ts").isNull(), "bad_date")
        .when(~col("has_metrics"), "no_metrics")
    )
    validated_df = flattened_df.withColumn(
        "report_ts", repair_week_year("date", "received_at")
    ).withColumn("reason", reason)
    fields = ["app_id", "executor_id", "report_ts", "app_name", "host"]
    is_valid = col("reason").isNull()
    return validated_df.select(
        *lines_df.columns,
        "reason",
        *(when(is_valid, col(name)).alias(name) for name in fields),
    )
