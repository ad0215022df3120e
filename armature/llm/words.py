"""Word and shingle hashes of whole Arrow batches of texts, computed with numpy.

A batch's texts lie back to back in one UTF-8 buffer, so words are found and
hashed for all texts at once.  A word's hash is a polynomial in its bytes
modulo 2**64, taken as a difference of running sums.  Sums run over blocks of
about a million bytes, so memory follows the size of the buffer's index of
words and not eight times its text; a longer single word is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_CODES = np.arange(256)
LOWER_ASCII = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED_WORD = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTER_WORD = (
    (_CODES >= 128) | ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one function)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE**i`` and its inverse modulo 2**64 for i below n."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's UTF-8 bytes and the n + 1 offsets of its texts there; a null is an empty text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the n + 1 offsets of each text's words."""
    inside = in_word[data]
    edges = at[(at > 0) & (at < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the lower-cased bytes of every span; spans are in order of their start."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + BLOCK_BYTES, "right")))
        while j > i + 1 and ends[j - 1] - low > BLOCK_BYTES:
            j -= 1
        high = int(ends[i:j].max())
        power, inverse = _powers(max(BLOCK_BYTES, high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((LOWER_ASCII[data[low:high]].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        a = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, in_word: np.ndarray = SPACED_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the batch in order, and the n + 1 offsets of each text's words."""
    data, at = text_bytes(texts)
    starts, ends, words_at = word_spans(data, at, in_word)
    return hash_spans(data, starts, ends), words_at


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the n + 1 offsets of each text's runs.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    counts = np.diff(at)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    factors = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    runs = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(factors[: len(words)]):
        runs[: len(words) - k] += words[k:] * factor
    keep = np.zeros(len(words) + 1, np.int32)
    filled = n > 0
    np.add.at(keep, at[:-1][filled], 1)
    np.add.at(keep, at[:-1][filled] + n[filled], -1)
    out = runs[np.cumsum(keep[:-1]) > 0]
    runs_at = np.concatenate([[0], np.cumsum(n)])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        with np.errstate(over="ignore"):
            out[runs_at[i]] = sum((words[at[i] + k] * factors[k] for k in range(counts[i])), np.uint64(counts[i]))
    return mix(out), runs_at


def shingle_sets(texts: pa.Array, size: int, in_word: np.ndarray = SPACED_WORD) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of the batch, one array per text."""
    words, at = word_hashes(texts, in_word)
    shingles, runs_at = shingle_hashes(words, at, size)
    for a, b in zip(runs_at[:-1], runs_at[1:]):
        yield np.unique(shingles[a:b])


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``most_bytes`` at most, or one longer text."""
    for batch in batches:
        texts = batch.column(column)
        _, at = text_bytes(texts)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
