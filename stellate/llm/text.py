"""Helpers shared by the text operators: bytes of Arrow text, sampling, scratch tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stellate.session import new_workdir

_UPPER, _LOWER = range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)
_DIGITS = range(ord("0"), ord("9") + 1)

# Byte tables for bytes.translate. Bytes of non-ASCII characters pass unchanged.
LOWER_ASCII = bytes(b + 32 if b in _UPPER else b for b in range(256))
# Lower case; every ASCII character that is no letter or digit becomes a space.
WORD_BYTES = bytes(
    b + 32 if b in _UPPER else b if b in _LOWER or b in _DIGITS or b >= 128 else 32 for b in range(256)
)
# The same with digits turned into spaces as well.
LETTER_BYTES = bytes(32 if b in _DIGITS else w for b, w in enumerate(WORD_BYTES))


def utf8(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    an expensive map stage runs once however often its result is used.
    """
    path = new_workdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``: a fixed fold of each document."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def hashed_share(key: Column, share: float) -> Column:
    """Whether a row belongs to a repeatable ``share`` (0 to 1) of all keys."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, trainable: Column, max_rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """Texts and labels of about ``max_rows`` documents at most, drawn by a hash of their id.

    Only the drawn ids and labels are broadcast, so their size is bounded by
    ``max_rows`` at any size of ``labels``; ``docs`` is never shuffled.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & trainable)
    usable = usable.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    drawn = usable.where(hashed_share(F.col("_id"), share))
    texts = docs.select(F.col(id_col).alias("_id"), "text")
    return texts.join(F.broadcast(drawn), "_id").withColumnRenamed("_id", "id")
