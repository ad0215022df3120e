"""From raw documents to packed training sequences, in stages stored as Parquet.

``STAGES`` lists each stage's name and function of (spark, docs, tables_dir).
Every stage works on all that its predecessor kept; all but the last return
the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.decontamination import contained_items
from armature.llm.jaccard_join import linked_documents
from armature.llm.packing import packed_sequences
from armature.llm.quality import fit_quality, with_quality
from armature.llm.queries import tokenizer_file
from armature.llm.tables import marked, read_table, stored
from armature.llm.toxicity import fit_toxicity, with_toxicity


def _accepted(docs: DataFrame, scored: Callable[[DataFrame, str], DataFrame], accept: int) -> DataFrame:
    """Documents of which a classifier predicts ``accept``; no column of theirs can clash with its results."""
    coded = [f"column_{i}" for i in range(len(docs.columns))]
    found = scored(docs.toDF(*coded), coded[docs.columns.index("text")])
    return found.where(F.col("predicted") == accept).select(*(F.col(c).alias(name) for c, name in zip(coded, docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _accepted(docs, lambda d, text: with_toxicity(d, model, text, keep_text=True), 0)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return _accepted(docs, lambda d, text: with_quality(d, model, text, keep_text=True), 1)


def _row_key() -> Column:
    """Tells rows apart by id and text, so that rows that share an id, or have none, are judged one by one."""
    return F.struct("doc_id", F.xxhash64("text").alias("of_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the least id, of each group linked by a Jaccard similarity of 0.8.

    Rows that share an id but not their text are documents of their own; of
    rows equal in both, one stays.
    """
    linked = stored(linked_documents(docs.select(_row_key().alias("row"), "text"), key="row"), "linked-rows")
    first = linked.where(F.col("row") == F.col("component_id")).select("row").distinct()
    # Most rows are alone in their group: only the others are moved to find out which stay.
    others = linked.groupBy("row").agg(F.count("*").alias("n"), F.min(F.col("component_id")).alias("group")).where("n > 1 OR row <> group")
    told = marked(docs, _row_key(), others.select("row"), "_in_question")
    asked = told.where("_in_question").drop("_in_question")
    kept = asked.join(first, _row_key() == first["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return told.where("NOT _in_question").drop("_in_question").unionByName(kept)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contained_items(docs.select(_row_key().alias("row"), "text"), read_table(spark, tables_dir, "benchmark"), key="row")
    leaks = found.select("row").distinct()
    return docs.join(leaks, _row_key() == leaks["row"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
