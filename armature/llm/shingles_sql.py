"""Word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t\n\x0B\f\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_column(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` lower-cased words in order; a text with fewer words is one run.

    A null or blank text has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: w != "")

    def runs(h: Column) -> Column:
        n = F.size(h)
        each = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))
        return F.when(n >= size, each).when(n > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)
