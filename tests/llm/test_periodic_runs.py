"""Periodic runs against a version that tries every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from armature.llm.periodic_runs import MODULUS, Extensions, runs_of, with_periodic_runs


def all_runs(words: list, least: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) by their definition."""
    spans = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, exponent * period):
                spans.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in spans.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(r: random.Random) -> list[str]:
    """Words of a few kinds, with phrases said over and over in places."""
    kinds, out = r.choice([1, 2, 3, 40]), []
    for _ in range(r.randrange(6)):
        out += [f"w{r.randrange(kinds)}" for _ in range(r.randrange(60))]
        phrase = [f"w{r.randrange(kinds)}" for _ in range(r.randrange(1, 50))]
        out += (phrase * r.randrange(1, 9))[: r.randrange(1, 300)]
    return out


def test_runs_equal_brute_force(spark):
    r = random.Random(8)
    texts = [made_up(r) for _ in range(400)]
    odd = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "é é é é é é É"]
    rows = [(None if i % 9 == 0 else i, " \n".join(t), "x") for i, t in enumerate(texts)] + [(i, t, "y") for i, t in enumerate(odd)]
    rows += rows[-3:]
    got = with_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    key = lambda row: (row[0] is None, row[0] or 0, *map(str, row[1:]))
    wanted = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        wanted.append((doc_id, runs, collapsed(words, runs), len(words)))
    assert sorted(((x.doc_id, [tuple(s) for s in x.runs], x.collapsed, x.n_words) for x in got), key=key) == sorted(wanted, key=key)
    assert sum(len(w[1]) for w in wanted) > 300


def test_common_extensions_equal_comparison():
    r = np.random.default_rng(1)
    words = np.concatenate([np.tile(r.integers(0, 3, 50), 12), r.integers(0, 2, 300), [9]])
    common = Extensions(words)
    i, j = r.integers(0, len(words), (2, 4000))
    i, j = i[i != j], j[i != j]
    wanted = [next(k for k in range(len(words)) if max(a, b) + k >= len(words) or words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert list(common(i, j)) == wanted and max(wanted) > 5 * MODULUS


@pytest.mark.parametrize("words", [["a"] * 100_000, ["a", "b", "c"] * 50_000, [str(i % 25_000) for i in range(100_000)]])
def test_long_runs_are_one(words):
    sequence = np.append(np.unique(words, return_inverse=True)[1], len(words))
    assert [tuple(x) for x in runs_of(sequence, len(words))] == [(0, len(words), len(set(words)))]


def test_no_rows(spark):
    assert with_periodic_runs(spark.createDataFrame([], "text string")).collect() == []
