"""Toxic passages by maximum-scoring segments of token log-odds.

Every token of a text gets the log-odds of toxic against clean documents,
smoothed by an informative Dirichlet prior; tokens without evidence cost a
little.  One linear scan then finds all maximal segments.  How often clean text
of that length holds a segment of such a score follows from extreme value
statistics, fitted to clean documents that didn't teach the tokens.  A segment
that is rare there is a toxic passage, and the rarest one decides how toxic a
document is.

Tokens are words and the first letters of longer words, so that other
endings of a known toxic stem count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.labelled import labelled_sample, scored_columns
from armature.llm.words import LETTER_WORD, hash_spans, mix, pieces, text_bytes, word_spans

STEM_BYTES = 4
#: Tokens with less evidence than this, after allowing for chance, count as any other.
LEAST_ODDS = 1.8
#: Evidence from which a passage is significant: clean texts of its length hold such a one less than once in 20.
SIGNIFICANT = 3.0
#: Log-odds of 0.2: the most that a document without any evidence can get, however few labels there are.
WITHOUT_EVIDENCE = -1.4
COUNTS = ("toxic", "clean", "toxic_apart", "clean_apart")
PASSAGE = "array<struct<first_word: long, end_word: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Known toxic tokens with their log-odds, and what calibrates segment scores.

    Clean text of n words has about rate * n * exp(-decay * s) segments that
    score s or more.
    """

    tokens: np.ndarray
    log_odds: np.ndarray
    gap: float = 0.2
    decay: float = 1.0
    rate: float = 1e-6
    slopes: tuple[float, float] = (1.0, 0.0)
    intercept: float = -np.inf

    def evidence(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of the number of such segments expected in clean text; 0 where there is no segment."""
        return np.where(score > 0, np.maximum(self.decay * score - np.log(self.rate * np.maximum(words, 1)), 0.0), 0.0)

    def probability(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How likely documents are toxic, given their best segments' scores (0: none) and their words."""
        return 1 / (1 + np.exp(-(self.intercept + _grades(self, score, words) @ self.slopes)))


def _grades(model: ToxicityModel, score: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's probability follows: how rare its best segment is in clean text, and how toxic in itself."""
    return np.column_stack([np.log1p(model.evidence(score, words)), np.log1p(score)])


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of their stems, and the offsets of each text's words."""
    data, at = text_bytes(texts)
    starts, ends, words_at = word_spans(data, at, LETTER_WORD)
    words = hash_spans(data, starts, ends)
    stems = mix(hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1))
    return words, stems, words_at


def maximal_segments(at: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) of a sequence in which the positions
    ``at`` have positive ``scores`` and each other one costs ``gap``; linear in ``at``."""
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, end, nearest with less before
    total, last = 0.0, 0
    for position, score in zip(at.tolist(), scores.tolist()):
        before = total - gap * (position - last)
        total, last = before + score, position + 1
        low, first = before, position
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                break
            low, _, first, _, nearest = found[k]
            del found[k:]
            k = nearest
        found.append((low, total, first, last, k))
    return [(first, end, high - low) for low, high, first, end, _ in found]


def segments(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and maximal segments of each text."""
    words, stems, words_at = text_tokens(texts)
    score = np.zeros(len(words))
    if len(model.tokens):
        for tokens in (words, stems):
            at = np.minimum(np.searchsorted(model.tokens, tokens), len(model.tokens) - 1)
            score = np.maximum(score, np.where(model.tokens[at] == tokens, model.log_odds[at], 0.0))
    positive = np.flatnonzero(score)
    for a, b, low, high in zip(words_at, words_at[1:], np.searchsorted(positive, words_at), np.searchsorted(positive, words_at[1:])):
        at = positive[low:high]
        yield b - a, maximal_segments(at - a, score[at], model.gap) if low < high else []


def passages(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Probability that each text is toxic, and its significant toxic passages."""
    best, words, listed = [], [], []
    for n, found in segments(model, texts):
        scores = np.array([s for *_, s in found])
        evidence = model.evidence(scores, np.array(n))
        listed.append([{"first_word": first, "end_word": end, "score": float(x)} for (first, end, _), x in zip(found, evidence) if x > SIGNIFICANT])
        best.append(scores.max(initial=0.0))
        words.append(n)
    return model.probability(np.array(best), np.array(words)), listed


def _token_counts(sample: DataFrame, toxic_n: int, clean_n: int) -> pd.DataFrame:
    """Toxic and clean documents that hold each token, in all and in the part that calibrates.

    Only tokens that a greater share of the toxic than of the clean documents
    holds; the others' log-odds can't be positive.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, stems, at = text_tokens(batch.column("text"))
            own = [np.unique(np.concatenate([words[a:b], stems[a:b]])) for a, b in zip(at, at[1:])]
            if not any(map(len, own)):
                continue
            tokens, where = np.unique(np.concatenate(own), return_inverse=True)
            toxic, apart = (np.repeat(batch.column(c).to_numpy(), [len(x) for x in own]) for c in ("label", "apart"))
            sums = [np.bincount(where, w, len(tokens)).astype(np.int64) for w in (toxic, 1 - toxic, toxic * apart, (1 - toxic) * apart)]
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), *map(pa.array, sums)], ["token", *COUNTS])

    summed = sample.mapInArrow(counts, "token long, " + ", ".join(f"{c} long" for c in COUNTS)).groupBy("token").agg(
        *(F.sum(c).alias(c) for c in COUNTS))
    return summed.where((F.col("toxic") > 1) & (F.col("toxic") * clean_n > F.col("clean") * toxic_n)).toPandas()


def _known_tokens(token: pd.Series, toxic: pd.Series, clean: pd.Series, toxic_n: int, clean_n: int, prior_share: float, errors: float) -> ToxicityModel:
    """Tokens whose log-odds stay above LEAST_ODDS after taking off ``errors`` standard errors, with what is left."""
    prior, mass = prior_share * (toxic + clean), prior_share * (toxic_n + clean_n)
    t, c = toxic + prior, clean + prior
    t, c = t.clip(lower=1e-9), c.clip(lower=1e-9)
    odds = np.log(t / (toxic_n + mass - t).clip(lower=0.5)) - np.log(c / (clean_n + mass - c).clip(lower=0.5))
    odds = odds - errors * np.sqrt(1 / t + 1 / c)
    keep = ((toxic > 1) & (odds > LEAST_ODDS)).to_numpy()
    hashes = token.to_numpy().view(np.uint64)[keep]
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], odds.to_numpy()[keep][order])


def _segment_law(score: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Most likely decay and rate, given the best segment's score (0: none) and the words of clean documents.

    Two made-up documents of 1,000 words, one with a segment of score 1, keep
    both finite where clean documents are few or have no segments.
    """
    score, words = np.append(score, [0.0, 1.0]), np.append(np.maximum(words, 1), [1000.0, 1000.0])
    n, total = np.count_nonzero(score), score.sum()
    low, high = 1e-3, 1e3
    for _ in range(60):
        decay = np.sqrt(low * high)
        weight = words * np.exp(-decay * score)
        rising = n / decay - total + n * (weight @ score) / weight.sum() > 0
        low, high = (decay, high) if rising else (low, decay)
    return float(decay), float(n / weight.sum())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
    sample_rows: int = 20_000, prior_share: float = 0.01, errors: float = 1.5,
) -> ToxicityModel:
    """Learn token log-odds and their calibration from at most ``sample_rows`` labelled documents.

    The prior gives each token its share of the whole sample with
    ``prior_share`` of the sample's weight.  Log-odds are taken ``errors``
    standard errors low, so rare tokens count little.  A quarter of the sample
    calibrates tokens learnt from the rest; then all of it gives the tokens.
    Without toxic labels every document scores 0; with few labels, or none of
    one kind in that quarter, a document without toxic words still scores low.
    """
    sample = labelled_sample(docs, labels, label, key, text, sample_rows)
    sample = sample.withColumn("apart", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).cast("int")).persist()
    sizes = {(r.label, r.apart): r["count"] for r in sample.groupBy("label", "apart").count().collect()}
    n = {x: (sizes.get((x, 0), 0), sizes.get((x, 1), 0)) for x in (0, 1)}
    if not sum(n[1]):
        sample.unpersist()
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    seen = _token_counts(sample, sum(n[1]), sum(n[0]))
    part = _known_tokens(seen["token"], seen["toxic"] - seen["toxic_apart"], seen["clean"] - seen["clean_apart"], n[1][0], n[0][0], prior_share, errors)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, found = zip(*segments(part, batch.column("text")))
            scores = [max((s for *_, s in f), default=0.0) for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), pa.array(words, pa.int64()), batch.column("label")], ["score", "words", "label"])

    rows = sample.where("apart = 1").mapInArrow(best, "score double, words long, label int").toPandas()
    sample.unpersist()
    score, words, toxic = (rows[c].to_numpy() for c in ("score", "words", "label"))
    decay, rate = _segment_law(score[toxic == 0], words[toxic == 0])
    model = _known_tokens(seen["token"], seen["toxic"], seen["clean"], sum(n[1]), sum(n[0]), prior_share, errors)
    model = replace(model, decay=decay, rate=rate)
    # A made-up clean document without evidence and a toxic one with much of it keep the fit sound where labels are few.
    grades = np.vstack([_grades(model, score, words), [[0.0, 0.0], np.log1p([4 * SIGNIFICANT, 4 * SIGNIFICANT])]])
    slopes, intercept = _logistic(grades, np.append(toxic, [0, 1]))
    return replace(model, slopes=slopes, intercept=min(intercept, WITHOUT_EVIDENCE))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[tuple[float, ...], float]:
    """Slopes, none of them negative, and intercept of a logistic regression by Newton's method."""
    X, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(X @ w, -30, 30)))
        step = np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X + ridge * np.eye(len(w)), X.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    if (w[:-1] < 0).any():
        # A column that would count against toxicity is left out.
        return _logistic(x * (w[:-1] > 0), y, ridge) if (w[:-1] > 0).any() else ((0.0,) * x.shape[1], float(w[-1]))
    return tuple(map(float, w[:-1])), float(w[-1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3, keep_text: bool = False) -> DataFrame:
    """Add score (0 to 1), predicted (1 from ``threshold`` on) and toxic_passages to every document.

    The text column is left out unless ``keep_text``.
    A passage gives its first word, the word after its last, and its evidence.
    Only the text decides.  Null, empty and wordless texts have no passages
    and the least score; equal texts score alike; columns named like a result
    are replaced.
    """
    given, kept = scored_columns(docs, text, ["score", "predicted", "toxic_passages"], keep_text)
    schema = given.select(*kept).selectExpr("*", "0D AS score", f"CAST(NULL AS {PASSAGE}) AS toxic_passages").schema
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            score, found = passages(model, batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(score), pa.array(found, kind)], [*kept, "score", "toxic_passages"]
            )

    return given.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
