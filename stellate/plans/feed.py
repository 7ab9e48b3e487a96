"""Batch jobs over the raw employee feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import dates
from stellate.session import new_workdir, use_adaptive_execution
from stellate.sinks.versioned import GrowingTable, VersionedTables
from stellate.sources.tables import parquet_table
from stellate.streaming.feed import FEED_FIELDS
from stellate.streaming.pipeline import feed_duplicates

PROFILED = (*FEED_FIELDS, "bonus_pct")
PROFILES = "month DATE, column_name STRING, records BIGINT, nulls BIGINT, sketch BINARY"
SKETCH_BITS = 14  # distinct counts have a standard error of 0.8 %, small ones are exact


def feed_duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee records that arrived more than once with identical fields, across files or within one."""
    return feed_duplicates(parquet_table(spark, source_dir, "employee_feed"))


def profile_new_months(profiles: GrowingTable, feed: DataFrame) -> None:
    """Store a profile of each month of ``feed`` after the last one stored.

    Earlier records are not read again. A profile holds counts and, for each
    column, a sketch of its distinct values that can be merged with other months'.
    """
    done = profiles.read().agg(F.max("month")).first()[0]
    if done is not None:
        feed = feed.where(F.col("arrived_at") >= dates.utc_start(dates.next_month(done)))
    records = feed.dropDuplicates(["source_file", "record_no"])
    # Sketches pass over empty strings, so every value gets a mark in front.
    value = lambda c: F.concat(F.lit("="), F.col(c).cast("string"))
    monthly = records.groupBy(dates.utc_month("arrived_at").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        *(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in PROFILED),
        *(F.hll_sketch_agg(value(c), SKETCH_BITS).alias(f"{c}_sketch") for c in PROFILED),
    )
    columns = F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_nulls").alias("nulls"), F.col(f"{c}_sketch").alias("sketch")) for c in PROFILED)
    )
    rows = monthly.select("month", "records", F.explode(columns).alias("c"))
    profiles.tables.commit(profiles.write(rows.select("month", "c.column_name", "records", "c.nulls", "c.sketch")))


def profile_report(profiles: DataFrame) -> DataFrame:
    """Each month's NULLs and distinct values per column, beside the month before and all months so far."""
    in_order = Window.partitionBy("column_name").orderBy("month")
    share = F.col("nulls") / F.col("records")
    return profiles.select(
        "month",
        "column_name",
        "records",
        "nulls",
        F.round(share - F.lag(share).over(in_order), 6).alias("null_share_change"),
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(in_order)).alias("distinct_to_date"),
    )


def feed_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every month of the feed, so that drifting or missing values show before a load."""
    use_adaptive_execution(spark)
    profiles = GrowingTable(VersionedTables(spark, new_workdir(spark, "feed-profiles")), "profiles", PROFILES)
    profile_new_months(profiles, parquet_table(spark, source_dir, "employee_feed"))
    return profile_report(profiles.read())


FEED_DUPLICATE_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT ON (source_file, record_no) * FROM employee_feed)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, manager_id,
       department_id, count(*) AS copies, count(DISTINCT source_file) AS files
FROM rec
GROUP BY ALL
HAVING count(*) > 1
"""
_PROFILED_COLUMN = """
  SELECT month, '{c}' AS column_name, count(*) AS records, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
         (SELECT count(DISTINCT {c}) FROM rec b WHERE b.month <= rec.month) AS distinct_to_date
  FROM rec GROUP BY month"""
# Distinct counts are exact here; the job estimates them.
FEED_PROFILE_HISTORY_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (source_file, record_no) *, CAST(date_trunc('month', arrived_at) AS DATE) AS month FROM employee_feed),
profiles AS ({" UNION ALL ".join(_PROFILED_COLUMN.format(c=c) for c in PROFILED)})
SELECT month, column_name, records, nulls,
       round(nulls / records - lag(nulls / records) OVER (PARTITION BY column_name ORDER BY month), 6) AS null_share_change,
       distinct_values, distinct_to_date
FROM profiles
"""
