"""Small corpora that the tests build, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that operators add themselves stand here as clashing extras.
SCHEMA = "doc_id long, text string, lang string, score double, kept boolean, spans string, shard string"


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang]) with extra columns whose names operators use too."""
    rows = [(t[0], t[1], t[2] if len(t) > 2 else None, 9.0, None, "extra", "extra") for t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [
    (1, "one two three"),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, "one two three"),
    (5, "one two three"),
    (None, "one two three four"),
    (6, "word " * 60_000),
    (7, "…—¿ ☃ 漢字 ñandú É"),
]
