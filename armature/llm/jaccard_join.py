"""Exact Jaccard similarity join of documents on word shingles, returned as link components.

Any two linked documents share a shingle among the rarest of each: with a
likeness of at least t, a document of n shingles needs only its first
n - ceil(t * n) + 1 in one common order.  Few documents that share one are
paired, and a pair whose sizes or parity bits show that it can't link is
dropped.  Of more, those that may link with the first of them stay together,
and only the others are paired; very many stay together unseen.  What remains
ties documents into regions; every link lies within a region.  Regions then join exactly: small
ones in one piece, large ones cut by size and hash into cells that meet in
pairs, so no task holds more than two cells' documents.

The order puts frequent shingles last.  It decides how much work there is,
never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.llm.components import component_ids
from armature.llm.tables import joined_to_groups, marked, stored
from armature.llm.words import mix, pieces, shingle_sets

#: Documents of a cell, on average; a task compares two cells.
CELL = 1000
#: Frequent shingles that the order knows; the others rank by their hash.
KNOWN_FREQUENT = 1 << 19
#: Documents that share a leading shingle are all paired up to this many.
PAIRED = 32
#: Up to this many, those unlike the first are paired with the others if they are at most PAIRED; more stay together.
COMPARED = 1024
COUNTED_AT_ONCE = 1 << 22
#: Bits left out of the hashes that are only used to find candidates.
SHORTENED = 24


def parity_bits(s: np.ndarray) -> bytes:
    """Parity of the number of shingles at each of about len(s) bits (a power of two)."""
    bits = max(64, 1 << int(len(s) - 1).bit_length()) if len(s) else 64
    return np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def set_rows(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Key, number of distinct shingles, a 128-bit fingerprint (two longs) and the parity bits of each document's set."""
    schema = docs.select(F.col(key).alias("id")).schema
    for name in ("n_shingles", "print_a", "print_b"):
        schema = schema.add(name, "long")
    schema = schema.add("parity", "binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            prints = [(len(s), mix(s).sum(dtype=np.uint64).view(np.int64), mix(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*prints)), pa.array(map(parity_bits, sets), pa.binary())],
                [f.name for f in schema],
            )

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(rows, schema)


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Hashes of the most frequent shingles, the rarer first (at most ``KNOWN_FREQUENT``).

    Every document is counted; of each few million shingles that a task sees,
    those seen once are not sent on.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sent() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            some = times > 1
            return pa.RecordBatch.from_arrays([pa.array(found[some].view(np.int64)), pa.array(times[some])], ["shingle", "times"])

        for batch in pieces(batches, "text"):
            for s in shingle_sets(batch.column("text"), size):
                held.append(s)
                n += len(s)
            if n > COUNTED_AT_ONCE:
                yield sent()
                held, n = [], 0
        if n:
            yield sent()

    found = docs.select(F.col(text).alias("text")).mapInArrow(counts, "shingle long, times long")
    top = found.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(KNOWN_FREQUENT)
    return top.select("shingle").toArrow()["shingle"].to_numpy()[::-1].view(np.uint64).copy()


def node_of(key: Column) -> Column:
    """A number for each key that is short in shuffles; keys that share one by chance only count as tied."""
    return F.shiftrightunsigned(F.xxhash64(key), SHORTENED)


def one_of_each(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` (id, text) without those that only repeat the set of an earlier one; ``copies`` has each id and its set's first.

    Only texts of which the marks leave open whether they repeat another are moved.
    """
    firsts = copies.where("id = first").select("id").distinct()
    likely = marked(docs.where("id IS NOT NULL"), F.col("id"), firsts, "_first").where("_first").drop("_first")
    told = marked(likely, F.col("id"), copies.where("id <> first").select("id"), "_repeats")
    return told.where("NOT _repeats").drop("_repeats").unionByName(told.where("_repeats").drop("_repeats").join(firsts, "id", "left_semi"))


def leading_shingles(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(shingle, node, n) for the shingles of each document (id, text) that any linked document must share one of.

    ``n`` is the size of the document's set.  Shingles are shortened hashes: those
    equal by chance only add pairs to check.
    """
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], (order + 1).astype(np.int32)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ranks = known.value
        for batch in pieces(batches, "text"):
            chosen, of, sizes = [], [], []
            for i, s in enumerate(shingle_sets(batch.column("text"), size)):
                total = len(s)
                n = total - (percent * total + 99) // 100 + 1 if total else 0
                if n and len(hashes):
                    at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                    s = s[np.argsort(np.where(hashes[at] == s, ranks[at], 0), kind="stable")]
                chosen.append(s[:n] >> np.uint64(SHORTENED))
                of.append(np.full(n, i))
                sizes.append(np.full(n, total, np.int32))
            nodes = batch.column("node").take(pa.array(np.concatenate(of)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(chosen).view(np.int64)), nodes, pa.array(np.concatenate(sizes))], ["shingle", "node", "n"])

    return docs.select(node_of(F.col("id")).alias("node"), "text").mapInArrow(rows, "shingle long, node long, n int")


def possible_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of which the parity bits allow a link.

    Each shingle in only one of two sets flips one bit, so sets differ by at
    least as many shingles as bits.  Longer parities fold to the length of shorter ones.
    """
    kind = pairs.schema["a"].dataType.simpleString()

    def number(bits: bytes, length: int) -> int:
        value = int.from_bytes(bits, "little")
        n = 8 * len(bits)
        while n > 8 * length:
            n //= 2
            value = (value >> n) ^ (value & ((1 << n) - 1))
        return value

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, y in zip(batch["n"].to_pylist(), batch["parity_a"].to_pylist(), batch["parity_b"].to_pylist()):
                if x is None or y is None:
                    keep.append(True)
                    continue
                length = min(len(x), len(y))
                keep.append((number(x, length) ^ number(y, length)).bit_count() * (100 + percent) <= n * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(possible, f"a {kind}, b {kind}")


def region_links(leading: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of nodes that tie together all documents that may be linked.

    Leading shingles are dealt out once: who shares one is listed where it was
    counted, so the many that only one document has go no further.
    """
    # A node whose rows differ has no parity.
    alike = F.min("print_a") == F.max("print_a")
    sizes = sets.where("id IS NOT NULL").groupBy(node_of(F.col("id")).alias("node")).agg(
        F.min("n_shingles").alias("n"), F.when(alike, F.max("parity")).alias("parity"))
    side = lambda name: sizes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}"))

    def possible(pairs: DataFrame) -> DataFrame:
        sized = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "parity_a", "parity_b", (F.col("n_a") + F.col("n_b")).alias("n"))
        return possible_pairs(sized, percent)

    def near(docs: str) -> Column:
        """Each document that isn't tied yet with the others of a size that allows a link."""
        return F.transform(F.filter(docs, lambda x: ~x["tied"]), lambda x: F.struct(x["node"].alias("a"), F.transform(
            F.filter(docs, lambda y: (y["tied"] | (y["node"] > x["node"])) & (y["n"] * percent <= x["n"] * 100) & (x["n"] * percent <= y["n"] * 100)),
            lambda y: y["node"]).alias("bs")))

    same = Window.partitionBy("shingle")
    counted = leading.withColumns({"a": F.min("node").over(same), "sharing": F.count("*").over(same)}).where("sharing > 1")
    # Documents of a large group are listed one by one, so no row holds many.
    alone = F.when(F.col("sharing") > PAIRED, F.col("node"))
    listed = counted.groupBy("shingle", alone.alias("alone")).agg(
        F.min("a").alias("a"), F.min("sharing").alias("sharing"), F.collect_list(F.struct("n", "node", F.lit(False).alias("tied"))).alias("docs"))
    shared = stored(listed, "shared-shingles")
    large = shared.where("alone IS NOT NULL").select("shingle", "a", "sharing", F.col("alone").alias("node"), F.col("docs")[0]["n"].alias("n"))
    many = large.where(F.col("sharing") > COMPARED).select("a", F.col("node").alias("b"))
    some = large.where(F.col("sharing") <= COMPARED)
    like_first = stored(possible(some.where("a <> node").select("a", F.col("node").alias("b")).distinct()), "like-first")
    told = some.join(like_first.select("a", F.col("b").alias("node"), F.lit(True).alias("tied")), ["a", "node"], "left")
    unlike = told.withColumn("tied", F.coalesce("tied", F.col("a") == F.col("node"))).groupBy("shingle").agg(
        F.min("a").alias("a"), F.count_if(~F.col("tied")).alias("untied"), F.collect_list(F.struct("n", "node", "tied")).alias("docs"))
    # If many are unlike the first, they stay together too: pairs grow with a group's size, not with its square.
    together = unlike.where(F.col("untied") > PAIRED).select("a", F.explode("docs.node").alias("b"))
    groups = shared.where("alone IS NULL").select("docs").unionByName(unlike.where(F.col("untied") <= PAIRED).select("docs"))
    pairs = groups.select(F.inline(near("docs"))).select("a", F.explode("bs").alias("b")).distinct()
    return possible(pairs).unionByName(like_first).unionByName(together).unionByName(many)


def spanning_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all that is linked: within ``left``, or between ``left`` and ``right``.

    Documents are numbered through, ``right`` after ``left``.  An inverted
    index of ``left`` gives the size of each document's intersections.
    """
    n = len(left)
    others = left if right is None else right
    lengths = np.array([len(s) for s in left])
    flat = np.concatenate(left)
    by_hash = np.argsort(flat, kind="stable")
    hashes, owners = flat[by_hash], np.repeat(np.arange(n), lengths)[by_hash]
    parent = list(range(n + (0 if right is None else len(right))))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for j, s in enumerate(others):
        low, high = np.searchsorted(hashes, s), np.searchsorted(hashes, s, "right")
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        shared = np.bincount(owners[at], minlength=n)
        linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (lengths + len(s) - shared)))
        me = j if right is None else n + j
        for i in linked:
            a, b = root(int(i)), root(me)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(i), me))
    return links


def cell_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of regions (region, id, n_shingles) to the pairs of cells where they meet.

    A region of up to two cells' documents is one cell.  A larger one is cut
    into classes of size, of which only neighbours can hold linked documents,
    and each class by hash into cells.
    """
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / percent))).cast("long")
    total = members.groupBy("region").agg(F.count("*").alias("total"))
    large = members.join(total.where(F.col("total") > 2 * CELL), "region").withColumn("band", band)
    counts = large.groupBy("region", "band").agg(F.ceil(F.count("*") / F.lit(CELL)).cast("long").alias("cells"))
    wide = counts.select("region", (F.col("band") - 1).alias("band"), F.col("cells").alias("cells_above")).join(
        counts, ["region", "band"], "full"
    ).na.fill(0, ["cells", "cells_above"])
    above = counts.select("region", (F.col("band") + 1).alias("band"), F.col("cells").alias("cells_below"))
    dealt = large.join(wide, ["region", "band"]).join(above, ["region", "band"], "left").na.fill(0, ["cells_below"])
    own = F.pmod(F.xxhash64("id"), F.col("cells"))
    span = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    within = F.transform(span(F.col("cells")), lambda k: F.struct(
        F.col("band").alias("low"), F.least(own, k).alias("i"), F.col("band").alias("high"), F.greatest(own, k).alias("j"), (own > k).alias("right")))
    up = F.transform(span(F.col("cells_above")), lambda k: F.struct(
        F.col("band").alias("low"), own.alias("i"), (F.col("band") + 1).alias("high"), k.alias("j"), F.lit(False).alias("right")))
    down = F.transform(span(F.col("cells_below")), lambda k: F.struct(
        (F.col("band") - 1).alias("low"), k.alias("i"), F.col("band").alias("high"), own.alias("j"), F.lit(True).alias("right")))
    cut = dealt.select("region", "id", F.explode(F.concat(within, up, down)).alias("pair")).select("region", "id", "pair.*")
    whole = members.join(total.where(F.col("total") <= 2 * CELL), "region").select(
        "region", "id", *(F.lit(0).cast("long").alias(c) for c in ("low", "i", "high", "j")), F.lit(False).alias("right"))
    return whole.unionByName(cut).select(
        F.struct("region", "low", "i", "high", "j").alias("cell"), "id",
        F.when((F.col("low") == F.col("high")) & (F.col("i") == F.col("j")), F.lit(0)).when(F.col("right"), F.lit(2)).otherwise(F.lit(1)).alias("side"))


def joined_cells(cells: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) found in each cell pair; ``cells`` has cell, side, id and text.

    Side 0 joins with itself, side 1 with side 2.
    """
    kind = cells.schema["id"].dataType.simpleString()
    key = F.xxhash64("cell")
    dealt = cells.select(key.alias("cell"), "side", "id", "text").repartition("cell").sortWithinPartitions("cell", "side", "id")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sides, sets = None, [], [], []

        def found() -> list[tuple]:
            left = sum(s < 2 for s in sides)
            if len(sets) < 2 or not left:
                return []
            both = sides[0] == 1
            if both and left == len(sets):
                return []
            pairs = spanning_links(sets[:left], sets[left:] if both else None, percent)
            return [(ids[a], ids[b]) for a, b in pairs]

        def written(rows: list[tuple]) -> pa.RecordBatch:
            a, b = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(a, id_type), pa.array(b, id_type)], ["a", "b"])

        id_type = None
        for batch in pieces(batches, "text"):
            id_type = batch.schema.field("id").type
            rows = zip(batch["cell"].to_pylist(), batch["side"].to_pylist(), batch["id"].to_pylist(), shingle_sets(batch["text"], size))
            for now, side, name, s in rows:
                if now != cell:
                    if out := found():
                        yield written(out)
                    cell, ids, sides, sets = now, [], [], []
                ids.append(name)
                sides.append(side)
                sets.append(s)
        if out := found():
            yield written(out)

    return dealt.mapInArrow(links, f"a {kind}, b {kind}")


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles and its component of linked documents.

    Words are what white space separates, with A-Z lower-cased; shingles are
    runs of ``size`` words, or the whole of a shorter text.  Two documents
    link when their intersection holds at least ``percent`` % of their union.
    Returns the key, n_shingles (0 for a null, empty or blank text, which
    links with nothing) and component_id, the least key reachable by links.

    Rows that repeat a key count as one document for links.  A null key gets
    a null component_id.  An empty table gives no rows.
    """
    whole = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sets = stored(set_rows(docs, key, text, size), "shingle-sets")
    alike = ["n_shingles", "print_a", "print_b"]
    filled = sets.where("n_shingles > 0").select("id", *alike)
    same = filled.groupBy(*alike).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # A key whose rows differ stands for each of their sets.
    copies = stored(joined_to_groups(filled, same, alike, "n", filled.count()).select("id", "n_shingles", "first"), "copies")

    single = one_of_each(whole, copies)
    leading = leading_shingles(single, size, percent, frequent_shingles(single, "text", size))
    regions = component_ids(region_links(leading, sets, percent))
    members = stored(
        copies.select(F.col("first").alias("id"), "n_shingles").distinct().withColumn("node", node_of(F.col("id")))
        .join(regions.unionByName(regions.select(F.col("component_id").alias("node"), "component_id").distinct()), "node")
        .select(F.col("component_id").alias("region"), "id", "n_shingles"),
        "regions",
    )
    texts = marked(whole, F.col("id"), members.select("id"), "needed").where("needed").drop("needed")
    cells = cell_pairs(members, percent).join(texts, "id")
    links = joined_cells(cells, size, percent).unionByName(copies.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = component_ids(links)
    return (
        sets.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
