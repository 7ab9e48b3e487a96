"""File sources: CSV with a NULL marker and files holding JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.schema import split_ddl


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    null_value: str = "NULL",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header; bare ``null_value`` is NULL, quoted commas stay in values.

    Pass a schema for real work: inference turns digit-only codes into
    numbers (losing leading zeros) and reads every file twice.  Files are
    split across tasks unless ``multi_line`` is set for quoted values that
    hold line breaks, which makes each file one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def json_records(text: Column, record: T.DataType) -> Column:
    """The records of a JSON array of objects, or of one object; NULL for a broken text."""
    whole = F.when(F.ltrim(text).startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.from_json(whole, T.ArrayType(record))


def json_array_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
) -> DataFrame:
    """Read files that each hold one JSON array of flat objects; one row per element.

    Each file is read whole and parsed with ``from_json`` into its records,
    every value as text; the text is then cast to ``schema`` (a DDL string),
    so decimals and dates keep their exact written values.  Without a
    schema, types are inferred over all files in one distributed pass: whole
    numbers BIGINT, fractions DECIMAL (exact), text STRING, and STRING for a
    field that is null throughout.  A file that is no whole JSON text, such as
    one cut off while written, is an error.
    """
    from stellate.streaming.schema_store import infer_json_schema

    texts = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    if schema is None:
        inferred = infer_json_schema(texts, exact_decimals=True)
        fields = [(f.name, f.dataType.simpleString().replace("void", "string")) for f in inferred.fields]
    else:
        fields = split_ddl(schema)
    record = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in fields])
    records = json_records(F.col("value"), record)
    broken = F.raise_error(F.concat(F.lit("not a whole JSON text: "), F.col("_metadata.file_path")))
    raw = texts.select(F.explode(F.coalesce(records, broken.cast(T.ArrayType(record)))).alias("r")).select("r.*")
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in fields])
