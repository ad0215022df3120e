"""Packing of tokenised examples into training sequences: vector bin packing by dot products.

A sequence has limits on three things at once: tokens, segments (pieces of
examples) and tokens that bear loss.  The open sequence takes, of the waiting
examples that fit whole, the one whose size has the greatest dot product with
the room left, all measured as shares of the limits.  When none fits, the
example with the greatest product is cut to fill the room.  Each task packs
its own partition as a stream, so nothing is shuffled and a task holds a
bounded number of waiting examples.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.token_counts import PIECES, byte_letters
from armature.llm.words import pieces


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    """Token ids of an example of which ids from ``done`` on wait; ids from ``loss_from`` on bear loss."""

    key: object
    ids: np.ndarray
    loss_from: int
    done: int = 0

    def size(self) -> tuple[int, int]:
        return len(self.ids) - self.done, len(self.ids) - max(self.done, self.loss_from)

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """Waiting ids that fit into so much room."""
        free = max(0, self.loss_from - self.done)
        return min(len(self.ids) - self.done, tokens, free + loss_tokens)


#: The encoder's split pattern looks back over white space, which fails on runs of about a million characters.
LONG_SPACE = regex.compile(r"\s{1000,}")


class Encoder:
    """Fast encoder with the ids of a ``tokenizers`` byte-level BPE file, whose ids follow its merges."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow its merges")
        self.texts = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        names = sorted(special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def ids(self, text: str) -> np.ndarray:
        """Token ids; a special string inside the text is one token."""
        parts, done = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last space belongs to what follows, unless the text or a special string ends the run.
            end = space.end()
            if end < len(text) and not (self.special and self.special.match(text, end)):
                end -= 1
            parts += [self.texts.encode_to_numpy(text[done: space.start()], allowed_special="all"), self.piece.encode_ordinary(text[space.start(): end])]
            done = end
        parts.append(self.texts.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


class Packer:
    """Packs a stream of examples; yields each sequence as a list of (example, start, length)."""

    #: Waiting examples from which packing begins, and at which it pauses for more input.
    MOST, LEAST = 4096, 2048

    def __init__(self, limits: Limits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Example] = []

    def add(self, example: Example) -> Iterator[list]:
        if len(example.ids) == example.done:
            return
        while (n := example.fitting(self.limits.tokens, self.limits.loss_tokens)) < example.size()[0]:
            yield [(example, example.done, n)]
            example.done += n
        self.waiting.append(example)
        if len(self.waiting) >= self.MOST:
            yield from self.packed(self.LEAST)

    def packed(self, leave: int = 0) -> Iterator[list]:
        """Fill sequences until only ``leave`` examples wait."""
        size = np.array([(t, 1, loss) for t, loss in map(Example.size, self.waiting)], float).reshape(-1, 3)
        left = len(size)
        share = size / self.full
        while left > leave:
            room, chosen = self.full.copy(), []
            while room[0] > 0 and room[1] > 0 and left:
                likeness = share @ (room / self.full)
                whole = np.where((size <= room).all(axis=1), likeness, -1.0)
                i = int(whole.argmax())
                if whole[i] < 0:
                    i = int(np.where(size[:, 0] < np.inf, likeness, -1.0).argmax())
                example = self.waiting[i]
                n = example.fitting(int(room[0]), int(room[2]))
                if not n:
                    break
                loss = example.size()[1]
                chosen.append((example, example.done, n))
                example.done += n
                tokens, rest = example.size()
                room -= (n, 1, loss - rest)
                if tokens:
                    size[i] = tokens, 1, rest
                    share[i] = size[i] / self.full
                else:
                    size[i], share[i] = np.inf, -1.0
                    left -= 1
            yield chosen
        self.waiting = [e for e, s in zip(self.waiting, size) if s[0] < np.inf]


def binary_lengths(sequence: list) -> Iterator[list]:
    """Cut a sequence into ones whose lengths are powers of two, the longest first."""
    total = sum(n for _, _, n in sequence)
    part, room = [], 1 << (total.bit_length() - 1)
    for example, start, n in sequence:
        while n:
            took = min(n, room)
            part.append((example, start, took))
            start, n, room, total = start + took, n - took, room - took, total - took
            if not room:
                yield part
                part, room = [], (1 << (total.bit_length() - 1)) if total else 0


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), key: str = "doc_id",
    text: str = "text", prompt: str | None = None, end_id: int = 1,
) -> DataFrame:
    """One row per piece of an example in a training sequence.

    An example is the ids of ``prompt`` (if named; they bear no loss), of
    ``text`` and ``end_id``.  Returned: the key column, start (ids of the
    example before the piece), length, ids_crc32 (checksum of the ids as
    little-endian 32-bit numbers), doc_tokens (ids of the whole example),
    loss_tokens (in the piece), sequence_id, offset (in the sequence).

    Every id lies in exactly one piece.  Sequences are full but for those
    whose other limits bind and the last of each partition, which is cut into
    lengths that are powers of two, as batches of such lengths need no padding.
    Null texts count as empty, repeated rows are examples of their own, and
    an empty table gives no rows.  Sequence ids are unique; they follow the
    input's partitions, so read the input from stored files.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    texts = {"_text": F.col(text)} | ({"_prompt": F.col(prompt)} if prompt else {})
    given = docs.select(F.col(key).alias("_key"), *(F.coalesce(c, F.lit("")).alias(n) for n, c in texts.items()))
    names = ["_key", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = given.select("_key").schema
    for name in names[1:]:
        schema = schema.add(name, "long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(spec).ids
        packer = Packer(limits)
        sequence_id = TaskContext.get().partitionId() << 40
        key_type, rows = None, []

        def place(sequence: list) -> None:
            nonlocal sequence_id
            offset = 0
            for example, start, n in sequence:
                loss = max(0, start + n - max(start, example.loss_from))
                crc = zlib.crc32(example.ids[start: start + n].tobytes())
                rows.append((example.key, start, n, crc, len(example.ids), loss, sequence_id, offset))
                offset += n
            sequence_id += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key_type] + [pa.int64()] * 7)], names)

        for batch in pieces(batches, "_text"):
            key_type = batch.schema.field("_key").type
            prompts = batch.column("_prompt").to_pylist() if prompt else [None] * batch.num_rows
            for name, asked, told in zip(batch.column("_key").to_pylist(), prompts, batch.column("_text").to_pylist()):
                head = ids_of(asked) if asked else np.zeros(0, "<u4")
                ids = np.concatenate([head, ids_of(told), np.array([end_id], "<u4")])
                for sequence in packer.add(Example(name, ids, len(head))):
                    place(sequence)
            if rows:
                yield written()
        last = None
        for sequence in packer.packed():
            if last:
                place(last)
            last = sequence
        if last:
            for sequence in binary_lengths(last):
                place(sequence)
        if rows:
            yield written()

    return given.mapInArrow(packed, schema).withColumnRenamed("_key", key)
