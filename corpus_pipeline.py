"""A text corpus from raw documents to packed training sequences.

``run(spark, folder)`` passes the table ``documents`` through every stage of
``STAGES``. Each stage works on all that the one before kept, as written to and
read back from the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stellate.llm import decontaminate, exact_dedup, jobs, packing, quality, simhash
from stellate.llm.text import written

LEAST_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labels.

    Null and empty texts are scored like any other and usually go.
    """
    labels = jobs.read(spark, folder, "labels")
    score = quality.quality_score(quality.fit(docs, labels, F.lit(True)))
    return docs.where(score("text") >= LEAST_QUALITY)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Every document as one column ``row``, stored beside a ``key`` of its own and its text.

    Keys are ordered by document id, missing ids last, then by ``place``, which
    tells apart rows that share an id or have none. Within ``row`` the columns of
    documents can have any names.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("place")
    )
    return written(docs.select(F.struct("*").alias("row"), key.alias("key")), "keyed-rows")


def keep_firsts(rows: DataFrame, groups: DataFrame, first: str) -> DataFrame:
    """The documents of ``rows`` without those whose group in ``groups`` names another row as its ``first``."""
    dropped = groups.where(F.col(f"{first}.place") != F.col("key.place")).select(F.col("key.place").alias("dropped"))
    return rows.join(dropped, F.col("key.place") == F.col("dropped"), "left_anti").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text: the one with the smallest id. Null texts count as empty."""
    rows = with_row_keys(docs)
    return keep_firsts(rows, exact_dedup.group_duplicates(rows.select("key", "row.text"), "key"), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate component: the one with the smallest id. Null texts count as empty."""
    rows = with_row_keys(docs)
    return keep_firsts(rows, simhash.near_duplicates(rows.select("key", "row.text"), id_col="key"), "component_id")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the benchmark passages they held; ``n_chars`` follows the new text.

    A document of which no word remains goes; null and empty texts stay.
    """
    clean = decontaminate.remove_passages(docs, jobs.read(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 4,096 tokens; a null text is empty, one closing token."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
