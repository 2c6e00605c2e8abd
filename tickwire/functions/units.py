"""Convert snapshot units (nanoseconds, events per second) to report units."""

from dataclasses import dataclass

from pyspark.sql import Column

from tickwire.functions.numbers import ColumnOrName, to_column

NANOSECONDS_PER = {
    "nanoseconds": 1,
    "microseconds": 1_000,
    "milliseconds": 1_000_000,
    "seconds": 1_000_000_000,
    "minutes": 60_000_000_000,
    "hours": 3_600_000_000_000,
    "days": 86_400_000_000_000,
}


def _nanoseconds_per(unit: str) -> int:
    if unit.lower() not in NANOSECONDS_PER:
        raise ValueError(
            f"unknown time unit {unit!r}; use one of {', '.join(NANOSECONDS_PER)}"
        )
    return NANOSECONDS_PER[unit.lower()]


@dataclass(frozen=True)
class Units:
    """Duration and rate units for a report.

    Downstream consumers expect histogram values to be scaled like durations regardless of what they
    measure, so that is the default. Set `scale_histograms=False` to report the raw values.
    """

    duration: str = "seconds"
    rate: str = "seconds"
    scale_histograms: bool = True

    def __post_init__(self) -> None:
        _nanoseconds_per(self.duration)
        _nanoseconds_per(self.rate)


def convert_duration(nanoseconds: ColumnOrName, unit: str = "seconds") -> Column:
    """Convert nanoseconds to the given unit, returning an unrounded double."""
    return to_column(nanoseconds) / float(_nanoseconds_per(unit))


def convert_rate(per_second: ColumnOrName, unit: str = "seconds") -> Column:
    """Convert events per second to events per `unit`."""
    return to_column(per_second) * (_nanoseconds_per(unit) / NANOSECONDS_PER["seconds"])
