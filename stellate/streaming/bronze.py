"""Bronze, silver and the quarantine as Structured Streaming queries.

Newly landed JSON array files are first stored as whole texts (each picked up
once, tracked by the checkpoint's file log).  Bronze streams these texts, reads
every field as raw text, types it by the stored schema's hints and adds lineage:
commit time and source file.  The Parquet file sink with a checkpoint gives exactly-once
appends, so a stop and restart neither loses nor repeats rows.

Silver reads the bronze table as a stream and joins it to static dimensions
loaded beforehand, through the same fact builder the batch fact uses; it has
its own checkpoint.  Gold stays a batch query over silver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stellate.operators import conform, report, star
from stellate.sources.files import json_records
from stellate.streaming.feed import misfit, typed_value
from stellate.streaming.schema_store import next_run, resolve_stream_schema

# File streams skip files much older than the newest unless told otherwise.
NO_FILE_TOO_OLD = "36500d"
# A backlog is taken in batches of this size, each committed on its own.
BATCH_FILES = 50_000  # landed files
BATCH_BYTES = 64 << 30  # of a table's files
LINEAGE_COLUMNS = ("ingested_at", "source_file")


def text_schema(schema: T.StructType) -> T.StructType:
    """The same field names, every one read as raw text."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def table_stream(spark: SparkSession, schema: str | T.StructType, path: str) -> DataFrame:
    """Stream the rows appended to the Parquet table at ``path``, however old its files are."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_FILE_TOO_OLD)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def whole_file_stream(spark: SparkSession, landing: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """Stream each newly landed file as one row holding its whole text."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .option("maxFilesPerTrigger", batch_files)
        .load(landing)
    )


TEXT_COLUMNS = "source_file STRING, value STRING, run INT"


def store_texts(
    spark: SparkSession, landing: str, texts: str, checkpoint: str, run: int, batch_files: int = BATCH_FILES
) -> None:
    """Append every newly landed file to the table ``texts``: its location, whole text and the run that took it.

    All later steps read this table, so schema inference, bronze and the
    quarantine see exactly the same files, whatever their modification times.
    """
    files = whole_file_stream(spark, landing, batch_files).select(
        F.col("_metadata.file_path").alias("source_file"), "value", F.lit(run).alias("run")
    )
    run_available(files, texts, checkpoint)


def record_stream(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of stored files as rows of raw text fields plus ``source_file``.

    A file holds one JSON array of objects, or one object.  A broken file gives
    no record; the quarantine keeps its text.
    """
    records = json_records(F.col("value"), text_schema(schema))
    return texts.select(F.explode(records).alias("__r"), "source_file").select("__r.*", "source_file")


def landing_path(file_path: Column, landing_root: str) -> Column:
    """The part of a file's location that starts at ``landing_root``'s own folder name.

    Locations come back as URIs (``file:/...``, ``s3a://...``); the last
    occurrence of the landing folder's name marks where the landing path
    begins.
    """
    name = landing_root.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(file_path, f".*/({re.escape(name)}/.*)$", 1)


def typed_bronze(raw: DataFrame, schema: T.StructType, order: Sequence[str] = ()) -> DataFrame:
    """Type each raw-text field by the stored schema (misfits become NULL), then add lineage.

    Fields named in ``order`` come first, the rest follow in stored order.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    names = [n for n in order if n in types] + [n for n in types if n not in order]
    return raw.select(
        *[typed_value(F.col(n), types[n]).alias(n) for n in names],
        F.current_timestamp().alias("ingested_at"),
        F.col("source_file"),
    )


def ingest_json(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    hints: Mapping[str, str],
    schema_location: str | None = None,
    texts_path: str | None = None,
) -> tuple[T.StructType, dict[str, str]]:
    """One bronze run: store new files' texts, bring the schema up to date, append typed rows with lineage."""
    location = schema_location or f"{checkpoint}/_schema"
    texts = texts_path or f"{table_path}_texts"
    store_texts(spark, landing, texts, f"{checkpoint}_texts", next_run(spark, location))
    schema, origin = resolve_stream_schema(spark, spark.read.schema(TEXT_COLUMNS).parquet(texts), location, hints)
    records = record_stream(table_stream(spark, TEXT_COLUMNS, texts), schema)
    run_available(typed_bronze(records, schema, order=list(hints)), table_path, checkpoint)
    return schema, origin


def stream_sql_view(spark: SparkSession, stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Register a stream as a temporary view and transform it in SQL; the result stays a stream."""
    stream.createOrReplaceTempView(view)
    return spark.sql(sql)


# The possessive quantifiers never step back, so values of any length match.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
NESTED_LEVELS = 16  # of objects within a record


def json_object_pattern(levels: int = NESTED_LEVELS) -> str:
    """A pattern of JSON objects that hold up to ``levels`` levels of further objects."""
    parts = rf'[^{{}}"]++|{JSON_STRING}'
    pattern = rf"\{{(?:{parts})*+\}}"
    for _ in range(levels):
        pattern = rf"\{{(?:{parts}|{pattern})*+\}}"
    return pattern


def without_inner_objects(obj: Column) -> Column:
    """The text of a JSON object's own fields, with nothing where a value holds objects."""
    return F.regexp_replace(F.substr(obj, F.lit(2)), f"({JSON_STRING})|{json_object_pattern()}", "$1")


def raw_json_value(obj: Column, field: str, parsed: Column) -> Column:
    """The text a field's value was written with.

    Spark's JSON functions re-render numbers (``20025560.123`` comes back
    as ``2.0025560123E7``), so numbers are cut from the object's own text;
    strings come from the parsed object, unescaped.
    """
    number = F.regexp_extract(obj, '"' + re.escape(field) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(number != "", number).otherwise(parsed[field])


def quarantine_rows(texts: DataFrame, hints: Mapping[str, str], landing_root: str) -> DataFrame:
    """One row per value that does not fit its hint: file, position in the file, field, original text.

    Each stored file's array is split into its objects' text, so every value
    keeps the text it was written with and its record's position is known.  A
    broken file is one row with its whole text and neither position nor field.
    """
    broken = json_records(F.col("value"), T.MapType(T.StringType(), T.StringType())).isNull()
    objects = F.when(F.col("broken"), F.array("value")).otherwise(
        F.regexp_extract_all("value", F.lit(json_object_pattern()), 0)
    )
    records = (
        texts.select(landing_path(F.col("source_file"), landing_root).alias("source_file"), "value", broken.alias("broken"))
        .select("source_file", "broken", F.posexplode(objects).alias("record_no", "obj"))
        .withColumn("fields", F.from_json("obj", "map<string,string>"))
        .withColumn("own_text", without_inner_objects(F.col("obj")))
    )
    checks = []
    for c, t in hints.items():
        if t.upper() == "STRING":
            continue
        raw = raw_json_value(F.col("own_text"), c, F.col("fields"))
        checks.append(
            F.when(misfit(raw, t), F.struct(F.lit(c).alias("column_name"), raw.alias("raw_value")))
        )
    whole = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("obj").alias("raw_value")))
    bad = F.when(F.col("broken"), whole).otherwise(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    place = F.when(~F.col("broken"), F.col("record_no")).cast("int").alias("record_no")
    return records.select("source_file", place, F.explode(bad).alias("b")).select(
        "source_file", "record_no", F.col("b.column_name").alias("column_name"), F.col("b.raw_value").alias("raw_value")
    )


def run_available(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append everything available now to the Parquet table at ``path`` under ``checkpoint``, then stop.

    The file sink commits each micro-batch in its own log, so readers of
    ``path`` only ever see whole batches and a restarted query continues
    exactly where the checkpoint says.
    """
    q = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def follow(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every batch of what is available now to ``apply`` with its number, then stop.

    After a failure a batch comes again under the same number.
    """
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def silver_stream(
    bronze: DataFrame,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
    id_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bronze rows joined to static dimensions into the narrow fact (stream-static inner joins)."""
    mapping = id_columns or {
        "employee_id": "employee_key",
        "job_id": "job_key",
        "department_id": "department_key",
    }
    employees = bronze.select(*[F.col(a).alias(b) for a, b in mapping.items()], "hire_date", "salary")
    return star.build_fact(employees, dim_jobs, dim_departments, dim_locations, star.NARROW_COLUMNS)


def missing_facts(expected: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows of ``expected`` that ``silver`` lacks, counting repeats.

    Counts per department, combined before the shuffle, show which departments
    are short of rows; only theirs are compared row by row.
    """
    held = silver.groupBy("department_key").agg(F.count(F.lit(1)).alias("held"))
    due = expected.groupBy("department_key").agg(F.count(F.lit(1)).alias("due"))
    short = due.join(held, "department_key", "left").where(F.col("due") > F.coalesce("held", F.lit(0)))
    short = short.select("department_key").checkpoint()
    of_short = lambda facts: facts.join(short, "department_key", "left_semi").select(*star.NARROW_COLUMNS)
    return of_short(expected).exceptAll(of_short(silver))


def static_dimensions(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Full job, department and location dimensions from their source frames."""
    specs = (conform.DIM_JOBS, conform.DIM_DEPARTMENTS, conform.DIM_LOCATIONS_FULL)
    return conform.conform_all(sources, specs)


def gold_department_report(silver: DataFrame, dim_departments: DataFrame) -> DataFrame:
    """Mean salary per department name over silver x department pairs, highest first (batch)."""
    per_department = silver.where(F.col("department_key").isNotNull()).groupBy("department_key").agg(
        F.count("salary").alias("n"), report.exact_sum("salary").alias("s")
    )
    names = star.bounded_broadcast(dim_departments.select("department_key", "department_name"))
    paired = per_department.join(names, "department_key", "inner")
    out = paired.groupBy("department_name").agg(
        report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary_in_department")
    )
    return report.order_by_measure(out, "average_salary_in_department", ["department_name"])


def dropped_rows(
    bronze: DataFrame,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bronze rows with no silver row and the first missing reference: job, department, location.

    A row reaches silver when its job exists, its department exists and at
    least one matching department row points at an existing location.
    """
    jobs = star.bounded_broadcast(dim_jobs.select(F.col("job_key").alias("job_id")).distinct().withColumn("__job", F.lit(True)))
    deps = dim_departments.select(F.col("department_key").alias("department_id"), "location_key")
    locs = dim_locations.select("location_key").distinct().withColumn("__loc", F.lit(True))
    dep_status = (
        deps.join(star.bounded_broadcast(locs), "location_key", "left")
        .groupBy("department_id")
        .agg(F.max(F.coalesce(F.col("__loc"), F.lit(False))).alias("__placed"))
    )
    marked = bronze.join(jobs, "job_id", "left").join(star.bounded_broadcast(dep_status), "department_id", "left")
    reason = (
        F.when(F.col("__job").isNull(), F.lit("job"))
        .when(F.col("__placed").isNull(), F.lit("department"))
        .when(~F.col("__placed"), F.lit("location"))
    )
    return marked.select(*keep, "employee_id", "job_id", "department_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
