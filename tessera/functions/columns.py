"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six event types the forecasts are built for, spelled exactly as the exports do.
EVENT_TYPES = (
    "accidentsAndIncidents",
    "roadwork",
    "precipitation",
    "deviceStatus",
    "obstruction",
    "trafficConditions",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def finite(c: str | Column) -> Column:
    """True when a double is present and not +/- infinity."""
    c = col(c)
    return present(c) & (F.abs(c) < F.lit(float("inf")))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def year_prefix(c: str | Column) -> Column:
    """First four characters as an int when all four are digits, else null."""
    head = F.substring(col(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def two_digit_field(c: str | Column, start: int) -> Column:
    """Two characters from one-based ``start`` as an int when both are digits, else null."""
    part = F.substring(col(c), start, 2)
    return F.when(part.rlike("^[0-9]{2}$"), part.cast("int"))


def hour_after_t(c: str | Column) -> Column:
    """Hour of an ISO-like ``yyyy-MM-ddTHH:mm:ss`` text: the digits between T and the first colon."""
    text = F.split_part(F.split_part(col(c), F.lit("T"), F.lit(2)), F.lit(":"), F.lit(1))
    return F.when(text.rlike("^[0-9]+$"), text.cast("int"))


def ceil6(c: str | Column) -> Column:
    """Round up after rounding to six decimals, so float noise never adds one."""
    return F.ceil(F.round(col(c), 6)).cast("long")


def in_box(lat: str | Column, lon: str | Column, prefix: str = "") -> Column:
    """Inclusive containment in a north-west / south-east box; NaN or null points are in no box."""
    lat, lon = col(lat), col(lon)
    p = prefix
    return (
        present(lat) & present(lon)
        & (F.col(f"{p}nw_lon") <= lon) & (lon <= F.col(f"{p}se_lon"))
        & (F.col(f"{p}se_lat") <= lat) & (lat <= F.col(f"{p}nw_lat"))
    )


def right_closed_bin(x: str | Column, lo: float, width: float, n_bins: int) -> Column:
    """Zero-based index k of the bin (lo + k*width, lo + (k+1)*width] holding x, else null.

    Bins are right-closed (unlike ``width_bucket``): a value on an edge goes to the lower
    bin. The quotient gives a first guess that exact comparisons with the edges correct.
    """
    x = col(x)
    guess = F.ceil((x - F.lit(lo)) / F.lit(width)).cast("long") - 1
    lower_edge = F.lit(lo) + guess * F.lit(width)
    k = (F.when(x <= lower_edge, guess - 1)
         .when(x > lower_edge + F.lit(width), guess + 1)
         .otherwise(guess))
    return F.when(present(x) & (x > F.lit(lo)) & (x <= F.lit(lo + width * n_bins)), k)


def exact_decimal(c: str | Column) -> Column:
    """A double read as the shortest decimal that prints it, for exact grid arithmetic."""
    return col(c).cast("decimal(38,18)")


def decimal_number(c: str | Column) -> Column:
    """Text as a double where it is a decimal number, with or without an exponent; spaces
    around it are ignored. Anything else, NaN and infinity included, is null."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
