"""Arithmetic helpers that stay exact, or at least do not fail, at the limits of the numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    try_subtract,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN gives false (Spark orders it above infinity) and null gives null."""
    return F.abs(value) < float("inf")


def all_finite(columns: list[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return expr(
        " AND ".join(f"(abs({name}) < double('inf')) IS TRUE" for name in columns)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide integers without an intermediate conversion to double."""
    return call_function("div", to_column(value) - pmod(value, divisor), lit(divisor))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right` for 64-bit integers as a double, casting after the subtraction unless it overflows."""
    left, right = to_column(left), to_column(right)
    return coalesce(
        try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def widen_integer(value: ColumnOrName) -> Column:
    """Cast an integer to decimal so that partial sums cannot overflow, regardless of aggregation order."""
    return to_column(value).cast("decimal(38,0)")


def to_ordinal(value: ColumnOrName) -> Column:
    """Encode zero or a positive normal double as an order-preserving integer: exponent bits, then mantissa bits."""
    value = to_column(value)
    approx = floor(log2(value))
    exponent = (
        approx
        - (F.pow(2.0, approx) > value).cast("int")
        + (F.pow(2.0, approx + 1) <= value).cast("int")
    )
    return zeroifnull(
        shiftleft(exponent + 1_022, 52)
        + (value / F.pow(2.0, exponent) * 2**52).cast("bigint")
    )


def from_ordinal(ordinal: Column) -> Column:
    """Decode a `to_ordinal` result back to the exact original double."""
    mantissa = 1 + ordinal.bitwiseAND(2**52 - 1) / 2**52
    return when(ordinal == 0, 0.0).otherwise(
        mantissa * F.pow(2.0, shiftright(ordinal, 52) - 1_023)
    )


def narrow_gauge(value: ColumnOrName) -> Column:
    """Cast a gauge value to the 32-bit float used in reports. Out-of-range values become infinite."""
    return to_column(value).cast("float")
