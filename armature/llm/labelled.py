"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, most: int, extra: Sequence[str] = ()) -> DataFrame:
    """Texts (``text``) with their 0/1 ``label`` and ``extra`` columns (extra_0, ...): at most ``most`` labelled keys, chosen by hash.

    Null labels and keys are left out, a key with several labels takes the
    greatest, and equal texts count once, so that copies don't weigh more.
    Only the sampled labels are sent to the documents, never the reverse.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max(F.col(label).cast("int")).alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_key"), "_key").limit(most))
    others = {f"extra_{i}": F.col(c).cast("string") for i, c in enumerate(extra)}
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *(c.alias(n) for n, c in others.items()))
    found = texts.join(chosen, "_key")
    kept = (F.max_by(c, "_key").alias(c) for c in ("text", *others))
    return found.groupBy(F.xxhash64("text", *others).alias("_same")).agg(*kept, F.max("label").alias("label")).drop("_same")


def scored_columns(docs: DataFrame, text: str, results: list[str], keep_text: bool) -> tuple[DataFrame, list[str]]:
    """``docs`` without columns named like a result, and which of its columns a scored row has."""
    given = docs.select(*(F.col(c) for c in docs.columns if c == text or c not in results))
    return given, [c for c in given.columns if keep_text or c != text]
