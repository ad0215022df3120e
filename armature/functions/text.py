"""Display text and label clean-up as native column expressions.

Number formatting goes through Spark's ``format_number``, which rounds the
exact binary value of a double half to even: 0.125 prints as 0.12 and 2.675
(stored as 2.67499...) as 2.67.  Every missing value prints as an em dash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown for a missing value in report tables.
MISSING_TEXT = "—"
# Currency symbol placed before money in report tables.
DEFAULT_CURRENCY = "£"
# Order statuses a shop can report, after trimming and lower-casing.
KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
# Statuses of fulfilled orders, the optional business filter on conversions.
FULFILLED_STATUSES = ("delivered", "shipped", "invoiced", "approved")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_text(x: Column | str) -> Column:
    """``x * 100`` with two decimals and a percent sign, no digit grouping."""
    v = _col(x).cast("double")
    text = F.concat(F.call_function("format_number", v * 100.0, F.lit("0.00")), F.lit("%"))
    return F.when(v.isNull(), F.lit(MISSING_TEXT)).otherwise(text)


def money_text(x: Column | str, currency: str = DEFAULT_CURRENCY) -> Column:
    """Currency symbol, comma thousands separators and two decimals; ``£-0.30`` for negatives."""
    v = _col(x).cast("double")
    text = F.concat(F.lit(currency), F.format_number(v, 2))
    return F.when(v.isNull(), F.lit(MISSING_TEXT)).otherwise(text)


def grouped_int_text(n: Column | str) -> Column:
    """Whole number with comma thousands separators."""
    v = _col(n)
    return F.when(v.isNull(), F.lit(MISSING_TEXT)).otherwise(F.format_number(v.cast("bigint"), 0))


def normalised_status(status: Column | str) -> Column:
    """Status compared ignoring surrounding spaces and case."""
    return F.lower(F.trim(_col(status)))


def normalised_label(label: Column | str) -> Column:
    """Arm label trimmed and upper-cased; NULL when missing or empty."""
    v = F.upper(F.trim(_col(label)))
    return F.when(v != F.lit(""), v)
