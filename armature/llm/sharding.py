"""Shards of near equal bytes by a k-d tree over numeric metadata.

A node that holds more than the target is cut at the weighted median of its
widest dimension.  Medians of all nodes of a level are found together by
histograms that narrow in on them, so a node's rows are only ever summed.
Ties in a dimension are ordered by a hash of the text: equal texts stay
together, and anything else can be cut.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.tables import stored

#: A dimension's values are scaled to so many bits; as many bits of the hash follow as make 52.
VALUE_BITS, HASH_BITS = 20, 32
BINS = 1 << 13
SLOT_ROWS = 100_000


def _coordinates(points: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace the dimensions by ``at``, an array of whole numbers in [0, 2**52)."""
    ends = points.agg(*(f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max)))).first()
    tie = F.col("same").bitwiseAND((1 << HASH_BITS) - 1)
    scaled = []
    for d in dimensions:
        low, high = ends[f"low_{d}"] or 0.0, ends[f"high_{d}"] or 0.0
        share = (F.coalesce(d, F.lit(low)) - low) / (high - low) if high > low else F.lit(0.0)
        scaled.append(F.shiftleft((share * ((1 << VALUE_BITS) - 1)).cast("long"), HASH_BITS) + tie)
    return points.withColumn("at", F.array(*scaled)).drop(*dimensions)


def _cuts(points: DataFrame, dimensions: int, target: float) -> DataFrame:
    """(node, dimension, cut) for every node above the target: rows beyond ``cut`` go to the right."""
    width = lambda i: F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i)))
    widest = F.greatest(*(F.struct(width(i).alias("width"), F.lit(i).alias("i"), F.min(F.get("at", F.lit(i))).alias("low"),
                                   F.max(F.get("at", F.lit(i))).alias("high")) for i in range(dimensions)),
                        *([F.lit(None)] if dimensions == 1 else []))
    nodes = points.groupBy("node").agg(F.sum("size").alias("total"), widest.alias("w")).where((F.col("total") > target) & (F.col("w.width") > 0))
    nodes = nodes.select("node", "total", F.col("w.i").alias("dimension"), F.col("w.low").alias("low"), F.col("w.high").alias("high"), F.lit(0).cast("long").alias("before"))
    running = Window.partitionBy("node").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(4):  # 4 times 13 bits are all 52
        nodes = stored(nodes, "tree-nodes")
        step = F.ceil((F.col("high") - F.col("low") + 1) / F.lit(BINS)).cast("long")
        inside = points.join(nodes, "node").withColumn("x", F.get("at", "dimension")).where("x BETWEEN low AND high")
        bins = inside.groupBy("node", "total", "dimension", "low", "high", "before", F.floor((F.col("x") - F.col("low")) / step).alias("bin")).agg(F.sum("size").alias("size"))
        reached = bins.withColumn("sum", F.sum("size").over(running) + F.col("before")).where(F.col("sum") * 2 >= F.col("total"))
        first = reached.groupBy("node").agg(F.min_by(F.struct("total", "dimension", "low", "high", "size", "sum", "bin"), "bin").alias("r")).select("node", "r.*")
        low = F.col("low") + F.col("bin") * step
        nodes = first.select("node", "total", "dimension", low.alias("low"), F.least("high", low + step - 1).alias("high"), (F.col("sum") - F.col("size")).alias("before"), "sum")
    # The median's own texts go where the halves come out more even.
    left = (F.col("sum") * 2 - F.col("total")) <= (F.col("total") - F.col("before") * 2)
    return nodes.select("node", "dimension", F.when(left | (F.col("before") == 0), F.col("high")).otherwise(F.col("low") - 1).alias("cut"))


def balanced_shards(docs: DataFrame, dimensions: Mapping[str, Column], shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all documents to ``shards`` (a power of two) shards of near equal bytes.

    ``dimensions`` names numeric expressions over ``docs``.  With ones that
    depend on the text alone, equal texts share a shard; one such group larger
    than a shard's bytes has a shard of its own.

    Returns the key, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0) and slot (from 0 without gaps in each shard).  Null texts count
    as empty, null dimensions as the least value, repeated rows are dealt like
    any other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    given = docs.select(
        F.col(key).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("same"), *(c.cast("double").alias(f"d_{name}") for name, c in dimensions.items()),
        F.monotonically_increasing_id().alias("row"),
    )
    names = [f"d_{name}" for name in dimensions]
    points = _coordinates(stored(given, "shard-points"), names).withColumn("node", F.lit(0).cast("long"))
    total = points.agg(F.sum("size")).first()[0] or 0
    level = 1
    while level < shards:
        cuts = stored(_cuts(points, len(names), total / shards * 1.05), "tree-cuts")
        right = F.coalesce(F.get("at", "dimension") > F.col("cut"), F.lit(False)).cast("long")
        points = points.join(cuts, "node", "left").withColumn("node", F.col("node") * 2 + right).drop("dimension", "cut")
        level *= 2
    dealt = stored(points.select("id", "size", "text_crc32", "row", F.col("node").cast("int").alias("shard")), "shard-rows")

    # Rows are numbered in parts of a bounded size, each after the parts before it.
    parts = max(1, -(-dealt.count() // SLOT_ROWS))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "part").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return dealt.withColumn("place", place).join(first, ["shard", "part"]).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
