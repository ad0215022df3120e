"""Connected components of a link table by alternating star contraction.

Large-star links every greater neighbour of a node to the least node around
it; small-star links every smaller neighbour and the node itself to the least
one.  Rounds grow with the logarithm of the number of nodes, and each is a
grouped minimum and a join.  The few nodes with a large share of all links are
joined where their links are, so these are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import joined_to_groups, stored


def _star(links: DataFrame, keep_greater: bool, total: int) -> DataFrame:
    """``links`` (a, b), at most ``total``, seen from a: the least of a and its b's becomes the centre of the star."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
    joined = joined_to_groups(links, least, ["a"], "n", total)
    if keep_greater:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node either has one link to a lesser node or only links to greater ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 OR up = 1 AND down = 1").isEmpty()


def component_ids(links: DataFrame) -> DataFrame:
    """Node and the least node that it reaches, for every node of ``links`` (columns a, b).

    Links have no direction; null ends and links of a node to itself are left
    out, repeated links count once.  An empty table gives no rows.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        n = links.count()
        # Stored, as the next step reads it several times and would repeat its whole plan each time.
        large = stored(_star(both, keep_greater=True, total=2 * n), "large-stars")
        links = stored(_star(large, keep_greater=False, total=2 * n), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
