"""Joins that stay balanced when one key holds a large share of the rows.

A shared guest-checkout record can own a tenth (or a third) of all orders.
A plain shuffle join on such a key sends all of its rows to one task.  The
salted join below spreads the rows of each hot key over as many salt values
as its estimated size needs (about ``rows_per_task`` rows each) and
replicates only the matching small-side rows once per salt, in a single
shuffle join that evaluates the big side once.

Hot keys come from a sample of the key column (ideally of the raw input, a
one-column scan).  Which keys are flagged only changes the plan, never the
result: every salt value of a hot key has its replica on the small side.

Size bound of the broadcast: a hot key holds more than ``rows_per_task`` rows,
so there are fewer hot keys than rows over ``rows_per_task``: some 100,000 for
100 billion rows.  The small-side replicas number the hot keys' salt counts,
no more than the tasks that the hot rows need anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fraction of key values sampled to find hot keys.
DEFAULT_SAMPLE_FRACTION = 0.01
# Rows of one key that one join task should receive at most; a key with more is hot.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Parts over which rows without a key are spread; they match nothing wherever they go.
KEYLESS_PARTS = 1 << 20


def hot_keys(
    keys: DataFrame,
    key: str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    seed: int = 17,
) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, estimated from a sample of ``keys[key]``.

    ``_buckets`` is the key's salt count: its estimated rows (sampled hits
    over the sample fraction) over ``rows_per_task``, rounded up.
    """
    sample = keys.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    tasks = F.count(F.lit(1)) / F.lit(fraction * rows_per_task)
    counts = sample.where(F.col(key).isNotNull()).groupBy(key).agg(F.ceil(tasks).cast("int").alias("_buckets"))
    return counts.where(F.col("_buckets") > 1)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    spread: Column | None = None,
    buckets: int | None = None,
    copies: bool = False,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over salt values.

    ``small`` must hold at most one row per key, or, with ``copies``, copies of
    one row, which then collapse in the join's own shuffle.  ``how`` is one of
    left, inner, left_semi or left_anti.  ``spread`` is a deterministic column that
    varies across a hot key's rows (a row id); by default a hash of all of
    ``big``'s columns.  ``hot`` lists the hot keys with their ``_buckets``
    (see ``hot_keys``); by default they are sampled from ``big`` itself.
    ``buckets`` overrides the salt count of every hot key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    hot = hot_keys(big, key) if hot is None else hot
    n = F.lit(buckets) if buckets is not None else F.col("_buckets")
    hot = F.broadcast(hot.select(key, n.cast("int").alias("_n")))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]) if spread is None else spread
    big_salted = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_n").isNotNull(), F.pmod(spread, F.col("_n")))
        .when(F.col(key).isNull(), F.pmod(spread, F.lit(KEYLESS_PARTS)))
        .otherwise(F.lit(0)).cast("int"),
    ).drop("_n")
    small_salted = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_n").isNotNull(), F.sequence(F.lit(0), F.col("_n") - 1)).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_n")
    if copies:
        row = F.struct(*[c for c in small.columns if c != key])
        small_salted = small_salted.groupBy(key, "_salt").agg(F.max(row).alias("_row")).select(key, "_salt", "_row.*")
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
