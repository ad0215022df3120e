"""Search for benchmark items inside documents: MinHash containment sketches, then exact containment.

An item that a document holds to a share of at least t can miss only
floor((1 - t) * n) of its n shingles there.  So of that many and one more of
its shingles, the document holds at least one, whatever its own length.  Items
are partitioned by size; each partition keeps its items' smallest hashes, as
many as its largest item needs.  Documents with a hash of a sketch are then
compared exactly by all shingles that they share with items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import stored
from armature.llm.words import mix, pieces, shingle_sets

#: Bits of each filter that the tasks hold (4 MB), whatever the number of items.
FILTER_BITS = 25


def item_shingles(items: DataFrame, key: str, text: str, size: int, least: float) -> DataFrame:
    """(item, n, shingle, sketched) of every item's distinct shingles; ``item`` holds the key and a hash of the text."""
    # Benchmarks put together often number their items alike, or not at all.
    items = items.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("of_text")).alias("item"), F.col(text).alias("text"))
    schema = items.select("item").schema.add("n", "long").add("shingle", "long").add("sketched", "boolean")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            n = np.array([len(s) for s in sets])
            # Partitions end at powers of two.
            ends = 2 ** np.ceil(np.log2(np.maximum(n, 1)))
            kept = np.floor((1 - least) * ends + 1e-9).astype(np.int64) + 1
            ordered = [s[np.argsort(mix(s))] for s in sets]
            sketched = np.concatenate([np.arange(len(s)) < k for s, k in zip(ordered, kept)])
            yield pa.RecordBatch.from_arrays([
                batch.column("item").take(pa.array(np.repeat(np.arange(len(sets)), n))), pa.array(np.repeat(n, n)),
                pa.array(np.concatenate(ordered).view(np.int64)), pa.array(sketched),
            ], [f.name for f in schema])

    return items.mapInArrow(rows, schema).distinct()


def hash_filter(shingles: DataFrame) -> np.ndarray:
    """Packed bits, set at the low bits of every shingle; at most 2**(FILTER_BITS - 6) rows reach the driver."""
    slot = F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1)
    words = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shingle & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def in_filter(bits: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    slot = shingles & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def contained_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", size: int = 5, least: float = 0.8,
) -> DataFrame:
    """One row per document and item of which it holds at least the share ``least`` of distinct shingles.

    Shingles are runs of ``size`` words (separated by white space, A-Z
    lower-cased).  An item with fewer words is found in documents of just
    these words.  Returns the document's key, the item's key, n_shingles (of
    the item) and containment.  Rows that repeat a key count as one document;
    items that share a key, or have none, but differ in text are items of their
    own.  Null document keys, empty texts and empty tables find nothing.
    """
    known = stored(item_shingles(items, item_key, item_text, size, least), "item-shingles")
    sent = docs.sparkSession.sparkContext.broadcast((hash_filter(known.where("sketched")), hash_filter(known)))
    schema = docs.select(F.col(key).alias("id")).schema.add("shingle", "long")

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches, every = sent.value
        for batch in pieces(batches, "text"):
            of, found = [], []
            for i, s in enumerate(shingle_sets(batch.column("text"), size)):
                if in_filter(sketches, s).any():
                    s = s[in_filter(every, s)]
                    of.append(np.full(len(s), i))
                    found.append(s)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate(of))), pa.array(np.concatenate(found).view(np.int64))], ["id", "shingle"])

    given = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    shared = given.mapInArrow(hits, schema).distinct().join(known, "shingle")
    held = shared.groupBy("id", "item").agg(F.max("n").alias("n_shingles"), F.count("*").alias("held"), F.max("sketched").alias("retrieved"))
    share = F.col("held") / F.col("n_shingles")
    return held.where("retrieved").where(share >= least).select(F.col("id").alias(key), F.col("item.key").alias(item_key), "n_shingles", share.alias("containment"))
