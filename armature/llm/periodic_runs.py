"""Passages that repeat a phrase over and over, found exactly in every text.

A run is a stretch of words that repeats with some period and that no
neighbouring word extends.  A period p matches at a word if the word p later
is the same, so the length of the common extension of the places i and i + p
tells how far a run reaches.  A run of period p holds a multiple of p near its
start; hence extensions at the multiples of every p find all runs, which are
n/1 + n/2 + ... places, about n log n.

Extensions take constant time.  Only suffixes at places of a difference cover
are sorted: any two places reach sampled ones after the same few words.
Between these, the least common prefix of neighbours in sorted order is
looked up in a sparse table.  All texts of a batch share one such index; a
word of its own ends each text, so that no match crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.words import pieces

#: Residues whose differences give every residue of MODULUS.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Grid places looked at together, which bounds a task's memory.
MOST_PLACES = 1 << 20
SPACES = r"[\x20\x09-\x0D]+"
RUN = "array<struct<start: long, length: long, period: long>>"


class Extensions:
    """How many words are equal from two places of a sequence on; no two suffixes may be equal."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // MODULUS + 3
        end = int(words.max(initial=-1)) + 1
        self.words = np.concatenate([words, end + np.arange(blocks * MODULUS - len(words))])
        self.slot = np.full(MODULUS, -1)
        self.slot[list(COVER)] = np.arange(len(COVER))
        self.meet = np.zeros(MODULUS, int)
        for a in COVER:
            for b in COVER:
                self.meet[(b - a) % MODULUS] = a
        # The last block only ends the windows of the others.
        places = (np.arange(blocks - 1)[:, None] * MODULUS + np.array(COVER)).ravel()
        ranks = [self._first_ranks(places)]
        while ranks[-1].max() < len(places) - 1:
            step = len(COVER) << (len(ranks) - 1)
            after = np.zeros(len(places), np.int64)
            after[:-step] = ranks[-1][step:] + 1
            ranks.append(_dense(ranks[-1] * (len(places) + 1) + after))
        self.position = ranks[-1]
        order = np.argsort(ranks[-1])
        self.table = [self._neighbour_prefixes(places, order, ranks)]
        while 2 << (len(self.table) - 1) <= len(order):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _first_ranks(self, places: np.ndarray) -> np.ndarray:
        """Order of the sampled places by their next MODULUS words, several packed into each number."""
        bits = int(self.words.max()).bit_length()
        keys = []
        for k in range(0, MODULUS, 63 // bits):
            key = np.zeros(len(places), np.int64)
            for m in range(k, min(k + 63 // bits, MODULUS)):
                key = (key << bits) | self.words[places + m]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(places), bool)
        for key in keys:
            differs[1:] |= key[order[1:]] != key[order[:-1]]
        out = np.empty(len(places), np.int64)
        out[order] = np.cumsum(differs)
        return out

    def _neighbour_prefixes(self, places: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one before it in ``order``."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(ranks) - 1, -1, -1):
            step = (ranks[k][a] == ranks[k][b]) * (len(COVER) << k)
            a, b = a + step, b + step
        start = places[order[1:]]
        return np.concatenate([[0], places[b] - start + self._compare(places[a], places[b], np.full(len(a), MODULUS))]).astype(np.int32)

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, up to ``most`` of them, one by one."""
        out = np.zeros(len(i), np.int64)
        alive = np.arange(len(i))
        for k in range(MODULUS):
            alive = alive[most[alive] > k]
            alive = alive[self.words[i[alive] + k] == self.words[j[alive] + k]]
            if not len(alive):
                break
            out[alive] += 1
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common extension of each ``i`` with its ``j``, a different place."""
        until = (self.meet[(j - i) % MODULUS] - i) % MODULUS
        out = self._compare(i, j, until)
        far = np.flatnonzero(out == until)
        a, b = (self.position[x // MODULUS * len(COVER) + self.slot[x % MODULUS]] for x in (i[far] + until[far], j[far] + until[far]))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            out[far[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        return out


def _dense(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0]))
    return out


def _found_at(common: Extensions, i: np.ndarray, p: np.ndarray, exponent: int) -> np.ndarray:
    """Stretches (start, end, period) of period ``p`` whose first multiple of it is ``i``."""
    reach = common(i, i + p)
    keep = reach > (exponent - 2) * p
    i, p, reach = i[keep], p[keep], reach[keep]
    later = np.flatnonzero(i >= p)
    keep = np.ones(len(i), bool)
    keep[later] = common(i[later] - p[later], i[later]) < p[later]
    i, p, reach = i[keep], p[keep], reach[keep]
    # The start is the least place from which the period holds up to i.
    low, high = np.maximum(i - p + 1, 0), i.copy()
    while np.any(low < high):
        middle = (low + high) // 2
        holds = common(middle, middle + p) >= i - middle
        low, high = np.where(holds, low, middle + 1), np.where(holds, middle, high)
    return np.column_stack([high, i + p + reach, p])


def runs_of(words: np.ndarray, longest: int, least: int = 6, exponent: int = 4) -> np.ndarray:
    """Runs (start, length, period) of a sequence of word numbers, by start, then period.

    A run has ``least`` words and ``exponent`` periods or more.  No period
    above ``longest`` / ``exponent`` is looked for.
    """
    common, found = None, [np.zeros((0, 3), np.int64)]
    # Of the run that reaches furthest from each word on: its end and period.
    until, period_at = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    waiting, n = [], 0
    last = longest // exponent
    for p in range(1, last + 1):
        i = np.flatnonzero(words[:-p:p] == words[p::p]) * p
        if len(i):
            i = i[i + p + 2 < len(words)]
            i = i[(words[i + 1] == words[i + p + 1]) & (words[i + 2] == words[i + p + 2])]
        if len(i):
            # Inside a run, multiples of its period give the same run again.
            i = i[(until[i] - i < (exponent - 1) * p) | (p % period_at[i] != 0)]
        if len(i):
            waiting.append((i, np.full(len(i), p)))
            n += len(i)
        if waiting and (n >= MOST_PLACES or p == last or p & (p - 1) == 0):
            common = common or Extensions(words)
            i, q = (np.concatenate(x) for x in zip(*waiting))
            for k in range(0, n, MOST_PLACES):
                found.append(_found_at(common, i[k: k + MOST_PLACES], q[k: k + MOST_PLACES], exponent))
                for start, end, period in found[-1]:
                    inside = slice(start, end)
                    longer = until[inside] < end
                    period_at[inside][longer] = period
                    until[inside][longer] = end
            waiting, n = [], 0
    start, end, period = np.concatenate(found).T
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A stretch also has the multiples of its period; the least one counts.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = first & (end - start >= np.maximum(least, exponent * period))
    out = np.column_stack([start, end - start, period])[keep]
    return out[np.lexsort([out[:, 2], out[:, 0]])]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the batch in order, and the n + 1 offsets of each text's words."""
    parts = pc.split_pattern_regex(texts.cast(pa.large_string()).fill_null(""), SPACES)
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return flat.filter(real), before[at]


def batch_runs(texts: pa.Array, least: int, exponent: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Runs of each text, the text without its repetitions, and its number of words."""
    words, at = split_words(texts)
    kinds = words.dictionary_encode()
    n, own = len(at) - 1, np.arange(len(words)) + np.repeat(np.arange(len(at) - 1), np.diff(at))
    sequence = np.empty(len(words) + n, np.int64)
    sequence[own] = kinds.indices.to_numpy(zero_copy_only=False)
    sequence[at[1:] + np.arange(n)] = len(kinds.dictionary) + np.arange(n)
    runs = runs_of(sequence, int(np.diff(at).max(initial=0)), least, exponent)
    starts = at[:-1] + np.arange(n)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    repeated = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated)[own] == 0
    kept_at = np.concatenate([[0], np.cumsum(kept)])[at]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_at, pa.int32()), words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    fields = [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])), collapsed, np.diff(at)


def with_periodic_runs(docs: DataFrame, text: str = "text", least: int = 6, exponent: int = 4) -> DataFrame:
    """Add ``runs``, ``collapsed`` and ``n_words`` in place of ``text``.

    A run gives its first word (from 0), its length in words and its least
    period; it has ``least`` words and ``exponent`` periods or more.  Runs are
    in order of start, then period, and may overlap.  ``collapsed`` is the text
    with each run cut to its first period, words joined by single spaces.

    Words are runs of anything but ASCII white space and are compared as
    written.  Null and blank texts have no runs and an empty ``collapsed``.
    Every row stands for itself, so repeated rows and null keys stay; columns
    named like a result are replaced.  No shuffle.
    """
    results = ["runs", "collapsed", "n_words"]
    rest = [c for c in docs.columns if c not in {*results, text}]
    given = docs.select(*rest, F.col(text).alias("_text"))
    schema = given.selectExpr(*(f"`{c}`" for c in rest), f"CAST(NULL AS {RUN}) AS runs", "'' AS collapsed", "0L AS n_words").schema

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            runs, collapsed, n = batch_runs(batch.column("_text"), least, exponent)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), runs, collapsed.cast(pa.string()), pa.array(n)], [*rest, *results])

    return given.mapInArrow(found, schema)
