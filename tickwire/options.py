"""Report configuration options."""

from dataclasses import dataclass

from tickwire.functions.units import Units
from tickwire.operators.ticks import DEFAULT_PERIOD, validate_period
from tickwire.sources.observations import MetricFilter


@dataclass(frozen=True)
class ReportOptions:
    """Options shared by all reporting jobs.

    period:        seconds between consecutive reports built from raw updates.
    metric_filter: which metrics to include. If all are filtered out, an empty report is still produced.
    units:         the units of durations and rates.
    zone:          the time zone of the document's date.
    week_year:     format that date with the week-based year, for receivers that expect it.
    blind_prefix:  strip the emitter prefix from every name by length, without checking that it matches.
    short_floats:  format a narrowed gauge as 0.1 rather than as its exact value, 0.10000000149011612.
    strict:        fail when a metric is nested under a scalar value, instead of letting the later metric overwrite it.
    """

    period: int = DEFAULT_PERIOD
    metric_filter: MetricFilter = None
    units: Units = Units()
    zone: str = "UTC"
    week_year: bool = False
    blind_prefix: bool = False
    short_floats: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        validate_period(self.period)


DEFAULT_OPTIONS = ReportOptions()
