"""Reproducible arm assignment by hashing a seed and a visitor id.

A visitor's arm depends only on ``md5("<seed>:<visitor_id>")``: the first
eight hex digits are read as an unsigned 32-bit integer and scaled to
``u`` in [0, 1).  The visitor gets the first arm whose cumulative weight
exceeds ``u``.  Input order, partitioning and appended rows never change an
arm, and a person seen in several segments always lands in the same arm
(hash-and-partition assignment as described by Kohavi et al., 2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_unit(visitor_id: Column | str, seed: int | Column) -> Column:
    """``u`` in [0, 1) from the first 8 hex digits of md5('<seed>:<id>').

    ``concat`` (not ``concat_ws``) keeps a NULL id NULL instead of hashing
    the bare seed.
    """
    vid = F.col(visitor_id) if isinstance(visitor_id, str) else visitor_id
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_text, F.lit(":"), vid))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket.cast("double") / F.lit(TWO_POW_32)


def arm_for_unit(u: Column, arms: Sequence[str], weights: Sequence[float]) -> Column:
    """First arm whose cumulative weight exceeds ``u``; the last arm otherwise."""
    if len(arms) != len(weights) or not arms:
        raise ValueError("arms and weights must be non-empty and of equal length")
    if any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative")
    total = sum(weights)
    if abs(total - 1.0) > 1e-9:
        raise ValueError(f"weights must sum to 1, got {total}")
    cumulative = list(accumulate(weights))
    expr = None
    for arm, edge in zip(arms[:-1], cumulative[:-1]):
        cond = u < F.lit(edge)
        expr = F.when(cond, F.lit(arm)) if expr is None else expr.when(cond, F.lit(arm))
    last = F.lit(arms[-1])
    out = last if expr is None else expr.otherwise(last)
    return F.when(u.isNotNull(), out)


def hashed_arm(
    visitor_id: Column | str,
    seed: int | Column = 7,
    arms: Sequence[str] = ("A", "B"),
    weights: Sequence[float] = (0.5, 0.5),
) -> Column:
    """Arm label of a visitor under seeded hash assignment."""
    return arm_for_unit(hash_unit(visitor_id, seed), arms, weights)
