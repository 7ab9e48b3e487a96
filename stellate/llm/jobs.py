"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes ``(spark, folder)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stellate.llm import (
    decontaminate,
    exact_dedup,
    filter_audit,
    jaccard_join,
    language,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_alignment,
    toxicity,
)
from stellate.llm.text import id_remainder

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(modulus: int, remainder: int) -> Column:
    return F.coalesce(id_remainder("doc_id", modulus) == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = _held_out(4, 2)
    found = language.identify(docs, language.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words do."""
    found = decontaminate.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes and all spans as text."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: str) -> Column:
        one = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: str) -> Column:
        of_kind = F.filter("base", lambda s: s["kind"] == secret_scan.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    counts = map(count, secret_scan.KINDS[:3])
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight equal ones, its place there, and its shard of nine."""
    return sharding.assign_shards(read(spark, folder, "documents"), [1.0] * 8).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = _held_out(5, 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, read(spark, folder, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and the one of each that stays."""
    return exact_dedup.group_duplicates(read(spark, folder, "documents"))


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = _held_out(3, 1)
    score = quality.quality_score(quality.fit(docs, read(spark, folder, "labels"), ~held_out))
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_path())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, per language."""
    masks = filter_audit.failure_masks(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_audit.audit_filters(masks)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document."""
    paths = tokenizer_path(name=BYTE_TOKENIZER), tokenizer_path(name=PIECE_TOKENIZER)
    return token_alignment.align_tokenizers(read(spark, folder, "documents"), *paths)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(read(spark, folder, "documents"))
