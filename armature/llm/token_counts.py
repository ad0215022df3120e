"""Token counts of texts under a byte-level BPE vocabulary, without making token ids.

A text is split into pieces by the vocabulary's pattern.  Within a piece the
lowest-ranked adjacent pair merges first; a heap yields it and a linked list
keeps the neighbours, so a piece of n bytes costs O(n log n), however long it
is.  Its count is its bytes minus its merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies of this form.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts of short pieces are kept up to this many, then the memory of them starts anew.
REMEMBERED = 400_000
SHORT = 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes as
    themselves, the others from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairMerges(dict):
    """Maps a piece (its UTF-8 bytes read as Latin-1) to its number of tokens."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}

    def __missing__(self, piece: str) -> int:
        n = self.count(piece)
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n

    def count(self, piece: str) -> int:
        rank_of = self.ranks.get
        symbols: list[str | None] = list(piece)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := rank_of((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # Entries whose pair has changed since are out of date.
            if symbols[i] is None or j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return n - merges


class TokenCounter:
    """Counts tokens under a ``tokenizers`` JSON file with a byte-level BPE model.

    A special string inside a text counts as one token.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (
            spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True) or spec["model"].get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError("only plain byte-level BPE vocabularies can be counted")
        as_bytes = str.maketrans({letter: chr(b) for letter, b in byte_letters().items()})
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = PairMerges([(a.translate(as_bytes), b.translate(as_bytes)) for a, b in pairs])
        self.pieces = regex.compile(PIECES)
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            found = self.pieces.findall(part)
            if not part.isascii():
                found = [p.encode().decode("latin-1") for p in found]
            total += sum(map(self.merges.__getitem__, found))
        return total


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) in place of ``text``.

    The tokenizer's file is read once, where the job starts, and travels with
    the tasks.  No shuffle; every row stands for itself, so repeated rows and
    null keys are kept.  A null text counts as empty: 0 bytes, 0 tokens.
    Other columns stay; one named like a result is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    results = {"n_bytes", "n_tokens", "over_limit"}
    rest = [c for c in docs.columns if c not in results | {text}]
    given = docs.select(*rest, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    sized = given.withColumn("n_bytes", F.octet_length("_text").cast("long"))
    schema = sized.drop("_text").schema.add("n_tokens", "long")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(spec).count
        for batch in batches:
            n = pa.array([count(x.as_py()) for x in batch.column("_text")], pa.int64())
            kept = [name for name in batch.schema.names if name != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), n], [*kept, "n_tokens"])

    return sized.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
