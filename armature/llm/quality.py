"""A factorisation machine that scores the quality of texts.

Features are hashed words, statistics of a text's structure in steps, and
optional metadata columns.  Besides a weight, each feature has a short vector,
and two features interact by their vectors' product.  All interactions of a
text are summed in linear time: half of the square of the summed vectors less
the summed squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.labelled import labelled_sample, scored_columns
from armature.llm.tables import stored
from armature.llm.words import SPACED_WORD, hash_spans, mix, pieces, text_bytes, word_spans

WORD_SLOTS = 1 << 16
STEPS = 24
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = (_CODES > 32) & (_CODES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
_STOP = np.isin(_CODES, [33, 44, 46, 58, 59, 63])  # ! , . : ; ?
#: Byte classes whose share of the text is a feature.
CLASSES = (_UPPER, _DIGIT, _MARK, _MARK & ~_STOP, _CODES == 33, _CODES == 10, _CODES >= 128)
STATISTICS = len(CLASSES) + 6
META_SLOTS = 1 << 10
SLOTS = WORD_SLOTS + STATISTICS * STEPS + META_SLOTS


def _distinct(texts: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values of each of n texts."""
    return np.bincount((np.unique(np.stack([texts.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24)])) >> np.uint64(40)).astype(np.int64), minlength=n)


def features(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of the features of a batch, and the offsets of each text's features."""
    data, at = text_bytes(texts)
    starts, ends, words_at = word_spans(data, at, SPACED_WORD)
    words = hash_spans(data, starts, ends)
    n, size, count = len(texts), np.diff(at), np.diff(words_at)
    text_of = np.repeat(np.arange(n), count)
    shares = []
    for kind in CLASSES:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        shares.append((sums[at[1:]] - sums[at[:-1]]) / np.maximum(size, 1))
    some = np.maximum(count, 1)
    repeats = np.bincount(text_of[1:][(words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])], minlength=n)
    pairs = mix(words[1:] + words[:-1] * np.uint64(3))[text_of[1:] == text_of[:-1]]
    letters = np.bincount(text_of, ends - starts, minlength=n)
    shares += [
        _distinct(text_of, words, n) / some,
        _distinct(text_of[1:][text_of[1:] == text_of[:-1]], pairs, n) / np.maximum(count - 1, 1),
        repeats / some,
        np.minimum(letters / some / 24, 1.0),
        np.minimum(np.log1p(count) / 12, 1.0),
        np.minimum(size / np.maximum(count, 1) / 200, 1.0),
    ]
    own, times = np.unique(text_of.astype(np.int64) * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64), return_counts=True)
    row, slot, value = own // WORD_SLOTS, own % WORD_SLOTS, np.log1p(times)
    norm = np.sqrt(np.bincount(row, value**2, minlength=n))
    rows, slots, values = [row], [slot], [value / norm[row]]
    for k, share in enumerate(shares):
        rows.append(np.arange(n))
        # Square roots give small shares finer steps.
        slots.append(WORD_SLOTS + k * STEPS + np.minimum((np.sqrt(share) * STEPS).astype(np.int64), STEPS - 1))
        values.append(np.full(n, 0.5))
    for k, column in enumerate(metadata):
        hashes = [zlib.crc32(f"{k}={x}".encode()) % META_SLOTS for x in column.to_pylist()]
        rows.append(np.arange(n))
        slots.append(WORD_SLOTS + STATISTICS * STEPS + np.array(hashes, np.int64))
        values.append(np.full(n, 0.5))
    row, slot, value = map(np.concatenate, (rows, slots, values))
    order = np.argsort(row, kind="stable")
    return slot[order], value[order].astype(np.float32), np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))])


@dataclass
class FactorisationMachine:
    """Bias, a weight and a vector per feature slot, and the metadata columns among the features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, slots: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, its summed vectors, and each feature's scaled vector."""
        scaled = self.vectors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, at[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), at[:-1])
        linear = np.add.reduceat(self.weights[slots] * values, at[:-1])
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums, scaled


def fit_machine(slots: np.ndarray, values: np.ndarray, at: np.ndarray, labels: np.ndarray, factors: int = 6,
                least_steps: int = 600, rate: float = 0.1, ridge: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by AdaGrad over small batches; both labels weigh alike in total."""
    random = np.random.default_rng(seed)
    fm = FactorisationMachine(0.0, np.zeros(SLOTS, np.float32), random.normal(0, 0.02, (SLOTS, factors)).astype(np.float32))
    past_w, past_v = np.full(SLOTS, 1e-3, np.float32), np.full((SLOTS, factors), 1e-3, np.float32)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    batches = max(1, len(labels) // 128)
    for _ in range(max(6, -(-least_steps // batches))):
        for rows in np.array_split(random.permutation(len(labels)), batches):
            count = at[rows + 1] - at[rows]
            own = np.concatenate([[0], np.cumsum(count)])
            i = np.repeat(at[rows] - own[:-1], count) + np.arange(own[-1])
            s, x = slots[i], values[i]
            margin, sums, scaled = fm.margins(s, x, own)
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) * weight[rows]).astype(np.float32) / len(rows)
            each = np.repeat(error, count) * x
            used, where = np.unique(s, return_inverse=True)
            g = np.bincount(where, each, len(used)) + ridge * fm.weights[used]
            past_w[used] += g**2
            fm.weights[used] -= rate * g / np.sqrt(past_w[used])
            pull = each[:, None] * (np.repeat(sums, count, axis=0) - scaled)
            for f in range(factors):
                g = np.bincount(where, pull[:, f], len(used)) + ridge * fm.vectors[used, f]
                past_v[used, f] += g**2
                fm.vectors[used, f] -= 0.3 * rate * g / np.sqrt(past_v[used, f])
            fm.bias -= rate * float(error.sum())
    return fm


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", metadata: Sequence[str] = (),
    sample_rows: int = 12_000, sample_features: int = 20_000_000,
) -> FactorisationMachine | None:
    """Fit on labelled documents: at most ``sample_rows`` of them, and so many that they have ``sample_features`` at most.

    Their features, eight bytes each, come to the driver, not their texts.
    ``metadata`` names columns whose values count as categories; a null is one.
    Without labelled documents there is no model (None).
    """
    extra = [f"extra_{i}" for i in range(len(metadata))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            slots, values, at = features(batch.column("text"), [batch.column(c) for c in extra])
            offsets = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("order"), batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(slots, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32())),
            ], ["order", "label", "slots", "values"])

    sample = labelled_sample(docs, labels, label, key, text, sample_rows, metadata).withColumn("order", F.xxhash64("text"))
    stored_features = stored(sample.mapInArrow(rows, "order long, label int, slots array<int>, values array<float>"), "quality")
    sizes = stored_features.select("order", F.size("slots").alias("n")).orderBy("order").toPandas()  # sample_rows rows at most
    fitting = sizes["order"][sizes["n"].cumsum() <= sample_features]
    if fitting.empty:
        return None
    found = stored_features.where(F.col("order") <= int(fitting.iloc[-1])).toArrow().combine_chunks()
    lists = found["slots"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    values = found["values"].combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    # Rows come in any order; a fixed one makes the fit repeatable.
    order = np.lexsort((np.add.reduceat(lists.flatten().to_numpy().astype(np.int64), at[:-1]), np.diff(at)))
    count = np.diff(at)[order]
    own = np.concatenate([[0], np.cumsum(count)])
    i = np.repeat(at[:-1][order] - own[:-1], count) + np.arange(own[-1])
    machine = fit_machine(lists.flatten().to_numpy()[i], values.flatten().to_numpy()[i], own, found["label"].to_numpy()[order])
    return replace(machine, metadata=tuple(metadata))


def with_quality(docs: DataFrame, model: FactorisationMachine | None, text: str = "text", threshold: float = 0.3, keep_text: bool = False) -> DataFrame:
    """Add score (0 to 1, higher for better texts) and predicted (1 from ``threshold`` on) to every document.

    The text column is left out unless ``keep_text``.  Only the text and the
    model's metadata columns decide.  Null and empty texts score as an empty text does;
    without a model every document scores 1.  Columns named like a result are replaced.
    """
    extra = {f"_extra_{i}": F.col(c).cast("string") for i, c in enumerate(model.metadata if model else ())}
    given, kept = scored_columns(docs.withColumns(extra), text, ["score", "predicted"], keep_text)
    names, kept = list(extra), [c for c in kept if c not in extra]
    schema = given.select(*kept).schema.add("score", "double")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, 2 << 20):
            score = np.ones(batch.num_rows)
            if sent.value is not None:
                score = 1 / (1 + np.exp(-np.clip(sent.value.margins(*features(batch.column(text), [batch.column(c) for c in names]))[0], -30, 30).astype(float)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)], [*kept, "score"])

    return given.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
