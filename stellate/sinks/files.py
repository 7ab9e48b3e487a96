"""File sinks: Parquet folders, CSV with a NULL marker, JSON array files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per JSON array file; bounds the size of every grouped array.
JSON_ARRAY_ROWS = 10_000


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, null_value: str = "NULL", mode: str = "overwrite") -> str:
    """CSV with a header; values holding commas or quotes are double-quoted, NULL is a bare word.

    Empty strings are written as a quoted empty field so they stay distinct
    from NULL.  Outer spaces are kept.  Values that hold line breaks need
    ``multi_line`` when read.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_json_arrays(
    df: DataFrame, path: str, rows_per_file: int = JSON_ARRAY_ROWS, mode: str = "overwrite", folder: str | None = None
) -> str:
    """Write ``df`` as files that each hold one indented JSON array of flat objects.

    Rows are cut into chunks of at most ``rows_per_file`` by their position
    within their partition, so no chunk grows with the data or with a hot
    value.  Each chunk becomes one array text in its own sub-folder, which
    is one file.  Dates become ISO strings, NULL fields become ``null``.
    Rows that differ in column ``folder`` go to different folders; that column
    is not part of the objects.
    """
    folders = [folder] if folder else []
    chunked = df.withColumn("__pos", F.monotonically_increasing_id()).withColumn(
        "chunk", F.floor(F.col("__pos") / F.lit(rows_per_file)).cast("bigint")
    )
    objects = chunked.select(
        *folders,
        "chunk",
        "__pos",
        F.to_json(F.struct(*[F.col(c) for c in df.columns if c != folder]), {"ignoreNullFields": "false"}).alias("doc"),
    )
    arrays = objects.groupBy(*folders, "chunk").agg(
        F.concat(
            F.lit("[\n  "),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("__pos", "doc"))), lambda s: s["doc"]),
                ",\n  ",
            ),
            F.lit("\n]"),
        ).alias("value")
    )
    arrays.write.mode(mode).partitionBy(*folders, "chunk").text(path)
    return path
