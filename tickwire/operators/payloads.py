"""Report payload structures for histograms, meters and timers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickwire.functions.units import Units, convert_duration, convert_rate
from tickwire.schemas import DISTRIBUTION_KINDS, RATE_KINDS, RATES, STATISTICS

# Maps each snapshot column to its payload field path. `999th` is the 99.9th percentile.
FIELDS = {
    "count": "count",
    "min": "min",
    "max": "max",
    "mean": "mean",
    "stddev": "stddev",
    "median": "median",
    "p75": "percentile.75th",
    "p95": "percentile.95th",
    "p98": "percentile.98th",
    "p99": "percentile.99th",
    "p999": "percentile.999th",
    "mean_rate": "rate.mean",
    "m1_rate": "rate.1m",
    "m5_rate": "rate.5m",
    "m15_rate": "rate.15m",
}

PAYLOAD_COLUMNS = {
    "histogram": ["count", *STATISTICS],
    "meter": ["count", *RATES],
    "timer": ["count", *STATISTICS, *RATES],
}


def convert_units(snapshots: DataFrame, units: Units) -> DataFrame:
    """Convert statistics and rates to the given units, and null out those that do not apply to a row's kind."""
    kind = col("kind")
    has_statistics = kind.isin(DISTRIBUTION_KINDS)
    has_rates = kind.isin(RATE_KINDS)
    converted = {
        name: when(has_rates, convert_rate(name, units.rate)) for name in RATES
    }
    for name in STATISTICS:
        converted[name] = when(has_statistics, convert_duration(name, units.duration))
        if not units.scale_histograms:
            converted[name] = when(kind == "histogram", col(name)).otherwise(
                converted[name]
            )
    return snapshots.withColumns(converted)


def _group_by_section(column_exprs: Mapping[str, str]) -> dict[str, dict[str, str]]:
    """Group expressions by their nested object ("" for the top level), then by field name."""
    sections: dict[str, dict[str, str]] = {}
    for name, expr in column_exprs.items():
        section, _, key = FIELDS[name].rpartition(".")
        sections.setdefault(section, {})[key] = expr
    return sections


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{key}', {expr}" for key, expr in fields.items())
        + ")"
    )


def _any_not_null_sql(fields: Mapping[str, str]) -> str:
    return f"isnotnull(coalesce({', '.join(fields.values())}))"


def build_payload(column_exprs: Mapping[str, str]) -> Column:
    """Build a nested payload struct from per-column SQL expressions. An all-null inner struct becomes null."""
    sections = _group_by_section(column_exprs)
    fields = sections.pop("")
    fields |= {
        key: f"IF({_any_not_null_sql(nested)}, {_named_struct_sql(nested)}, NULL)"
        for key, nested in sections.items()
    }
    return F.expr(_named_struct_sql(fields))


def typed_payload(kind: str) -> Column:
    """Build the payload struct for a snapshot of the given kind."""
    return build_payload({name: name for name in PAYLOAD_COLUMNS[kind]})


def payload_size(column_exprs: Mapping[str, str]) -> tuple[Column, Column]:
    """Return the number of non-null leaves in the payload and the number of objects that contain them."""
    leaf_count_sql = " + ".join(
        f"int(isnotnull({expr}))" for expr in column_exprs.values()
    )
    nested_count_sql = "".join(
        f" + int({_any_not_null_sql(fields)})"
        for key, fields in _group_by_section(column_exprs).items()
        if key
    )
    return F.expr(leaf_count_sql), F.expr(f"1{nested_count_sql}")
