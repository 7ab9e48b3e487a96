"""Stored stream schemas: infer, overlay hints, persist beside the checkpoint.

A file stream needs a fixed schema.  The first start infers field types from
the landed files, overlays the type hints and stores the result; a restart
reuses the stored schema and only appends fields that have appeared since,
so a stored type never changes under a running table.  Fields are inferred from
the stored texts that the stream itself has taken, so none depends on a file's age.  Versions are kept as
small Spark-written text files (``v00001``, ``v00002``, ...) so the store
works on any file system the cluster uses.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.spec import spark_type


def _json_type(t: T.DataType, exact_decimals: bool = False) -> T.DataType:
    """Map a variant schema type to the type JSON inference gives.

    A variant keeps numbers written without a decimal point as integers and
    numbers written with one (``16961.00`` included, with its trailing zeros
    dropped) as DECIMAL; the latter become DOUBLE, or stay DECIMAL with
    ``exact_decimals``.
    """
    if isinstance(t, T.DecimalType):
        return t if exact_decimals else T.DoubleType()
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(t, T.VariantType):
        return T.StringType()
    return t


def infer_json_schema(texts: DataFrame, exact_decimals: bool = False) -> T.StructType:
    """Field types the JSON texts in column ``value`` infer to.

    Whole numbers are BIGINT, others DOUBLE, text STRING.  Each text is parsed
    once as a variant and the per-record schemas are merged by the
    ``schema_of_variant_agg`` aggregate, so inference is one distributed pass
    with partial merges.  A field whose values disagree in type becomes STRING;
    one that is null in every record has type VOID.
    """
    parsed = texts.select(F.expr("try_parse_json(value)").alias("p")).where(F.col("p").isNotNull())
    records = parsed.select(
        F.explode(
            F.coalesce(F.expr("try_variant_get(p, '$', 'array<variant>')"), F.array(F.col("p")))
        ).alias("r")
    ).where(F.expr("schema_of_variant(r) LIKE 'OBJECT<%'"))
    ddl = records.agg(F.expr("schema_of_variant_agg(r)")).first()[0]
    if not ddl or not ddl.startswith("OBJECT<"):
        return T.StructType([])
    merged = T.DataType.fromDDL("STRUCT<" + ddl[len("OBJECT<"):])
    return T.StructType([T.StructField(f.name, _json_type(f.dataType, exact_decimals), True) for f in merged.fields])


def overlay_hints(inferred: T.StructType, hints: Mapping[str, str]) -> tuple[T.StructType, dict[str, str]]:
    """Hinted fields take their hint's type; others keep the inferred type.

    Returns the schema and each field's origin ('hint' or 'inferred').  A
    field without a hint or any value yet is left out until it has one.
    """
    fields, origin = [], {}
    for f in inferred.fields:
        if f.name in hints:
            fields.append(T.StructField(f.name, spark_type(hints[f.name]), True))
            origin[f.name] = "hint"
        elif not isinstance(f.dataType, T.NullType):
            fields.append(T.StructField(f.name, f.dataType, True))
            origin[f.name] = "inferred"
    return T.StructType(fields), origin


def _versions(spark: SparkSession, location: str) -> list[str]:
    try:
        rows = spark.read.text(f"{location}/v*").select(F.col("_metadata.file_path").alias("f")).distinct()
        names = sorted({r.f.rstrip("/").split("/")[-2] for r in rows.collect()})
    except AnalysisException:
        return []
    return names


def _read_doc(spark: SparkSession, location: str) -> dict | None:
    versions = _versions(spark, location)
    if not versions:
        return None
    return json.loads("".join(r.value for r in spark.read.text(f"{location}/{versions[-1]}").collect()))


def read_stored_schema(spark: SparkSession, location: str) -> tuple[T.StructType, dict[str, str]] | None:
    doc = _read_doc(spark, location)
    if doc is None:
        return None
    return T.StructType.fromJson(doc["schema"]), doc["origin"]


def write_stored_schema(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    origin: Mapping[str, str],
    run: int = 0,
) -> None:
    versions = _versions(spark, location)
    nxt = f"v{len(versions) + 1:05d}"
    doc = json.dumps(
        {
            "schema": schema.jsonValue(),
            "origin": dict(origin),
            "run": run,
        }
    )
    spark.createDataFrame([(doc,)], "value STRING").coalesce(1).write.mode("errorifexists").text(f"{location}/{nxt}")


def next_run(spark: SparkSession, location: str) -> int:
    """Number of the run that will store the next schema version."""
    return len(_versions(spark, location)) + 1


def resolve_stream_schema(
    spark: SparkSession,
    texts: DataFrame,
    location: str,
    hints: Mapping[str, str],
) -> tuple[T.StructType, dict[str, str]]:
    """The schema a (re)started stream reads with.

    ``texts`` holds the stored files (``value``) and the run that took each.
    First start: infer over all of them, overlay hints, store.  Restart:
    reuse the stored schema; fields found in the texts taken since, but not
    stored, are appended (hinted or inferred), stored types never change.
    """
    run = next_run(spark, location)
    doc = _read_doc(spark, location)
    if doc is None:
        inferred = infer_json_schema(texts)
        schema, origin = overlay_hints(inferred, hints)
        for name, hint in hints.items():
            if name not in schema.fieldNames():
                schema = schema.add(name, spark_type(hint), True)
                origin[name] = "hint"
        write_stored_schema(spark, location, schema, origin, run)
        return schema, origin
    schema, origin = T.StructType.fromJson(doc["schema"]), doc["origin"]
    inferred = infer_json_schema(texts.where(F.col("run") > doc["run"]))
    new = [f for f in inferred.fields if f.name not in schema.fieldNames()]
    extra, extra_origin = overlay_hints(T.StructType(new), hints)
    for f in extra.fields:
        schema = schema.add(f)
    origin = {**origin, **extra_origin}
    write_stored_schema(spark, location, schema, origin, run)
    return schema, origin


def schema_report(spark: SparkSession, schema: T.StructType, origin: Mapping[str, str]) -> DataFrame:
    """One row per field: column_name, upper-case Spark SQL type name, origin."""
    rows = [(f.name, f.dataType.simpleString().upper(), origin.get(f.name, "inferred")) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name STRING, data_type STRING, origin STRING")
