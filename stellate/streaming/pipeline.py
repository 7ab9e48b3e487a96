"""The employee-feed medallion: landing folder -> bronze -> silver -> gold.

Folder layout under one warehouse root (normally a namespace's folder):

    <root>/texts             landed files as whole texts, read by all that follows
    <root>/bronze            Parquet table written by the bronze stream
    <root>/silver            Parquet table written by the silver stream
    <root>/silver_late       fact rows found missing in silver, which the
                             silver stream takes in with its next run
    <root>/quarantine        values that did not fit their hints
    <root>/_checkpoints/...  one checkpoint per stream; the stored schema
                             lives beside the bronze checkpoint

Each ``run_*`` call processes what has landed since the last run
(``availableNow``) and stops, so calling it again after a restart resumes
from the checkpoint and never repeats a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.streaming import bronze as b
from stellate.streaming.feed import FEED_FIELDS, FEED_HINTS


@dataclass(frozen=True)
class FeedPaths:
    landing: str  # folder the feed's files land in
    root: str  # warehouse folder for tables and checkpoints

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def texts(self) -> str:
        return f"{self.root}/texts"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def late_silver(self) -> str:
        return f"{self.root}/silver_late"

    @property
    def named_silver(self) -> str:
        return f"{self.root}/silver_named"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"

    @property
    def schema_location(self) -> str:
        return f"{self.checkpoint('bronze')}/_schema"


def run_bronze(spark: SparkSession, paths: FeedPaths, hints: Mapping[str, str] = FEED_HINTS):
    """Ingest newly landed files into bronze; returns the stream schema and field origins."""
    return b.ingest_json(
        spark, paths.landing, paths.bronze, paths.checkpoint("bronze"), hints, paths.schema_location, paths.texts
    )


def read_bronze(
    spark: SparkSession,
    paths: FeedPaths,
    landing_paths: bool = False,
    expected: Mapping[str, str] | None = None,
) -> DataFrame:
    """The bronze table in batch, columns merged across schema versions.

    Hinted fields first, drifted fields next (NULL in older files), lineage
    last.  ``expected`` names drifted fields (with SQL types) the table
    should show even before any file has carried them.  With
    ``landing_paths`` the source file is cut to its landing path.
    """
    df = spark.read.option("mergeSchema", True).parquet(paths.bronze)
    for name, dtype in (expected or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    extra = sorted(c for c in df.columns if c not in FEED_FIELDS and c not in b.LINEAGE_COLUMNS)
    cols = [F.col(c) for c in FEED_FIELDS] + [F.col(c) for c in extra] + [F.col("ingested_at")]
    source = b.landing_path(F.col("source_file"), paths.landing) if landing_paths else F.col("source_file")
    return df.select(*cols, source.alias("source_file"))


BRONZE_FACT_FIELDS = "employee_id BIGINT, job_id BIGINT, department_id BIGINT, hire_date DATE, salary DECIMAL(8,2)"
SILVER_FIELDS = (
    "fact_key BIGINT, employee_key BIGINT, job_key BIGINT, department_key BIGINT, "
    "location_key BIGINT, hire_date DATE, salary DECIMAL(8,2)"
)


def run_silver(
    spark: SparkSession,
    paths: FeedPaths,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
) -> None:
    """Stream new bronze rows through the static dimensions into silver, and late rows as they are."""
    spark.createDataFrame([], SILVER_FIELDS).write.mode("ignore").parquet(paths.late_silver)
    bronze = b.table_stream(spark, BRONZE_FACT_FIELDS, paths.bronze)
    on_time = b.silver_stream(bronze, dim_jobs, dim_departments, dim_locations)
    late = b.table_stream(spark, SILVER_FIELDS, paths.late_silver)
    silver = on_time.withColumn("backfilled", F.lit(False)).unionByName(late.withColumn("backfilled", F.lit(True)))
    b.run_available(silver, paths.silver, paths.checkpoint("silver"))


def backfill_silver(
    spark: SparkSession,
    paths: FeedPaths,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
) -> None:
    """Add the fact rows that silver lacks because their department arrived after them.

    Silver first takes in all that waits for it. What bronze and today's
    dimensions give beyond that goes through the same stream, so rows already in
    silver stay as they are, and a repeated or interrupted backfill repeats none.
    """
    dims = (dim_jobs, dim_departments, dim_locations)
    run_silver(spark, paths, *dims)
    expected = b.silver_stream(spark.read.schema(BRONZE_FACT_FIELDS).parquet(paths.bronze), *dims)
    b.missing_facts(expected, read_silver(spark, paths)).write.mode("append").parquet(paths.late_silver)
    run_silver(spark, paths, *dims)


NAMED_SILVER_SQL = """
SELECT b.employee_id AS employee_key, j.job_key, j.job_title, d.department_key, d.department_name,
       l.location_key, b.hire_date, b.salary
FROM bronze_feed b
JOIN static_jobs j ON b.job_id = j.job_key
JOIN static_departments d ON b.department_id = d.department_key
JOIN static_locations l ON d.location_key = l.location_key
"""


def run_named_silver(spark: SparkSession, paths: FeedPaths, dims: Mapping[str, DataFrame]) -> None:
    """Shape new bronze rows with ``NAMED_SILVER_SQL`` into a silver table that carries names.

    ``dims`` are the static ``dim_jobs``, ``dim_departments`` and
    ``dim_locations``, loaded before the stream starts.
    """
    for name in ("jobs", "departments", "locations"):
        dims[f"dim_{name}"].createOrReplaceTempView(f"static_{name}")
    bronze = b.table_stream(spark, BRONZE_FACT_FIELDS, paths.bronze)
    named = b.stream_sql_view(spark, bronze, "bronze_feed", NAMED_SILVER_SQL)
    b.run_available(named, paths.named_silver, paths.checkpoint("named_silver"))


def read_silver(spark: SparkSession, paths: FeedPaths, backfilled: bool = False) -> DataFrame:
    """The silver fact in batch; ``backfilled`` adds the column that marks rows added late."""
    try:
        silver = spark.read.parquet(paths.silver)
    except AnalysisException:
        silver = spark.createDataFrame([], f"{SILVER_FIELDS}, backfilled BOOLEAN")
    return silver if backfilled else silver.drop("backfilled")


def run_quarantine(spark: SparkSession, paths: FeedPaths, hints: Mapping[str, str] = FEED_HINTS) -> None:
    """Stream every value that does not fit its hint, of the files bronze has taken, into the quarantine table."""
    rows = b.quarantine_rows(b.table_stream(spark, b.TEXT_COLUMNS, paths.texts), hints, paths.landing)
    b.run_available(rows, paths.quarantine, paths.checkpoint("quarantine"))


def bronze_file_counts(bronze: DataFrame) -> DataFrame:
    """Records per landed file (lineage audit)."""
    return bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))


def feed_duplicates(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """Groups of two or more distinct records with equal employee fields (NULL equals NULL).

    Records are the distinct (source_file, record_no) pairs.  Grouping on
    the ten fields treats NULLs as equal, as the comparison requires.
    """
    records = feed.dropDuplicates(["source_file", "record_no"])
    return (
        records.groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )
