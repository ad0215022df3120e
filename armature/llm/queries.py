"""The text operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.decontamination import contained_items
from armature.llm.jaccard_join import linked_documents
from armature.llm.licenses import license_matches
from armature.llm.packing import packed_sequences
from armature.llm.quality import fit_quality, with_quality
from armature.llm.secret_scan import KINDS, with_secrets
from armature.llm.sharding import balanced_shards
from armature.llm.tables import read_table
from armature.llm.token_counts import with_token_counts
from armature.llm.toxicity import fit_toxicity, with_toxicity
from armature.llm.whitening import fit_whitening, grid_vectors, with_whitened

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether they exceed a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file(), limit=512)


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; one row per piece."""
    return packed_sequences(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file())


def _id_remainder(by: int):
    """Remainder of the checksum of a document's id, by which labels are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a quarter of the ids are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_passages")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of a fifth of the ids are held out from learning."""
    length = F.floor(F.log2(F.col("n_chars") + 1)).alias("length_class")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", length)
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out), metadata=["length_class"])
    return with_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def linked_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return linked_documents(docs, size=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold four fifths or more of a benchmark item's five-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return contained_items(docs, read_table(spark, tables_dir, "benchmark"))


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, cut by length, lines and bytes per character."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    dimensions = {
        "length": F.log1p(F.length(text)),
        "lines": F.log1p(lines),
        "bytes_per_character": F.octet_length(text) / F.greatest(F.length(text), F.lit(1)),
    }
    dealt = balanced_shards(docs, dimensions, shards=8)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a known license notice, with the license and where it stands."""
    return license_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading directions of all, one row per direction."""
    grid = grid_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(grid, components=8)
    explained = F.array(*(F.lit(x).cast("double") for x in model.explained()))
    rows = with_whitened(grid, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and where all of them stand."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
