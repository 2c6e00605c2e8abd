"""Time expressions for report ticks, UTC calendar units and report date strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lpad,
    next_day,
    overlay,
    pmod,
    regexp_replace,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from tickwire.functions.numbers import ColumnOrName, to_column, floor_div

MICROS = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Format of a report's `date` field, e.g. 2024-12-30T01:02:03.456+0000.
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}\z"


def floor_time(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Round `ts` down to a multiple of `seconds` since the epoch."""
    epoch = unix_seconds(ts)
    return timestamp_seconds(epoch - pmod(epoch, seconds))


def next_tick(ts: ColumnOrName, period: Column | int) -> Column:
    """Return the first multiple of `period` seconds strictly after `ts`: the time of the first report to include it."""
    epoch = unix_seconds(ts)
    return timestamp_seconds(epoch - pmod(epoch, period) + period)


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * MICROS)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS


def utc_day(ts: ColumnOrName) -> Column:
    return date_from_unix_date(floor_div(unix_seconds(ts), DAY).cast("int"))


def format_time(ts: ColumnOrName, pattern: str, zone: str = "UTC") -> Column:
    """Format `ts` in the given time zone. Uses `to_csv` because `date_format` does not accept a time zone."""
    return to_csv(struct(ts), {"timestampFormat": pattern, "timeZone": zone})


def format_report_date(
    ts: ColumnOrName, zone: str = "UTC", week_year: bool = False
) -> Column:
    """Format `ts` as a report date string.

    With `week_year`, use the week-based year (the year of the Saturday that ends the week), as many JVM senders
    do. For example, 30 December 2024 is formatted as 2025-12-30.
    """
    formatted = format_time(ts, DATE_FORMAT, zone)
    if not week_year:
        return formatted
    day = substring(formatted, 1, 10).try_cast("date")
    saturday = next_day(date_sub(day, 1), "Sat")
    return overlay(formatted, substring(saturday.cast("string"), 1, 4), 1)


def parse_report_date(text: ColumnOrName) -> Column:
    """Parse a report date string; return null unless it matches the format exactly and is a valid timestamp."""
    text = to_column(text)
    return when(text.rlike(DATE_REGEX), text.try_cast("timestamp"))


def repair_week_year(
    text: ColumnOrName, received_at: ColumnOrName, max_days_ahead: int = 180
) -> Column:
    """Parse a report date string, correcting for week-based years.

    A date more than `max_days_ahead` days after `received_at` is assumed to be week-based and moved back one year.
    """
    parsed_ts = parse_report_date(text)
    previous_year = lpad(
        (substring(text, 1, 4).try_cast("int") - 1).cast("string"), 4, "0"
    )
    suffix = regexp_replace(substring(text, 5, 24), r"\A-02-29", "-02-28")
    is_too_far_ahead = parsed_ts > add_seconds(received_at, max_days_ahead * DAY)
    return when(
        is_too_far_ahead, parse_report_date(concat(previous_year, suffix))
    ).otherwise(parsed_ts)
