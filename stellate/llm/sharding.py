"""Spread records over weighted shards by rendezvous hashing.

Each record scores every shard with a hash of its key and the shard's number
and goes to the highest score. A record's shard thus depends on its key and the
shards alone, and a new shard takes records from the others without moving any
between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_ROWS = 100_000  # rows numbered together in one task


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a key; a shard of twice the weight gets twice the keys.

    A null key counts as one key of its own, so its rows share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))
    # The upper 53 bits as a number strictly between 0 and 1.
    unit = lambda shard: (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scores = [
        F.struct((F.log(unit(shard)) / F.lit(float(weight))).alias("score"), F.lit(-shard).alias("negated"))
        for shard, weight in enumerate(weights)
    ]
    return -(F.greatest(*scores)["negated"] if len(scores) > 1 else scores[0]["negated"])


def number_in_shards(df: DataFrame, key_cols: Sequence[str], shard_col: str = "shard") -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Rows are numbered within buckets of a key hash that hold about
    ``BUCKET_ROWS`` each, and the buckets' row counts give each bucket its
    first number. No task holds a whole shard.
    """
    buckets = max(1, -(-df.count() // BUCKET_ROWS))
    marked = df.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)))
    before = Window.partitionBy(shard_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        marked.groupBy(shard_col, "_bucket")
        .count()
        .select(shard_col, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(shard_col, "_bucket").orderBy(*key_cols)
    return (
        marked.withColumn("_row", F.row_number().over(inside))
        .join(firsts, [shard_col, "_bucket"])
        .withColumn("slot", (F.col("_first") + F.col("_row") - 1).cast("long"))
        .drop("_bucket", "_first", "_row")
    )


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id") -> DataFrame:
    """Shard, slot, size and text checksum of every document; texts are not shuffled.

    ``size`` is the text's UTF-8 length plus 1, ``grown_shard`` the shard once
    one more of mean weight is added. A null text has size 1 and the checksum
    of an empty text. Rows that repeat an id share its shard and get slots of
    their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    grown = [*weights, sum(weights) / len(weights)]
    sized = docs.select(
        id_col,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(id_col), weights).cast("int").alias("shard"),
        shard_of(F.col(id_col), grown).cast("int").alias("grown_shard"),
    )
    return number_in_shards(sized, [id_col, "text_crc32", "size"])
