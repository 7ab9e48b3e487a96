"""Calendar jobs: hire-date attributes and the fiscal-year report.

The date dimension is generated, not read: ``spark.range`` over the days of
the needed span, one projection of built-in date expressions per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import dates
from stellate.operators import conform, report, star
from stellate.session import new_workdir, scratch_root, use_adaptive_execution
from stellate.sinks.files import write_parquet
from stellate.sources.tables import parquet_table

HIRE_DATE_ATTRIBUTES = (
    "date_key",
    "day_of_week",
    "day_name_of_week",
    "week_of_year",
    "is_last_day_of_month",
    "calendar_year_qtr",
    "fiscal_year",
    "fiscal_year_qtr",
)


def hire_date_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar and fiscal attributes of every employee's hire date (offset +6 months)."""
    employees = parquet_table(spark, source_dir, "employees")
    cols = dates.calendar_columns("hire_date", dates.FISCAL_MONTH_OFFSET)
    return employees.select("employee_id", "hire_date", *[cols[c].alias(c) for c in HIRE_DATE_ATTRIBUTES])


def hire_date_span(spark: SparkSession, source_dir: str) -> tuple[dt.date, dt.date]:
    """Earliest and latest hire date; a span that ends before it begins if there is none."""
    first, last = parquet_table(spark, source_dir, "employees").agg(F.min("hire_date"), F.max("hire_date")).first()
    return (first, last) if first else (dt.date(2000, 1, 2), dt.date(2000, 1, 1))


def date_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of every day from the earliest to the latest hire date."""
    return dates.date_dimension(spark, *hire_date_span(spark, source_dir))


def append_days(spark: SparkSession, calendar: str, begin: dt.date, end: dt.date) -> DataFrame:
    """Append the days of a range that the calendar table at path ``calendar`` lacks.

    Days already there are refused and stay as they are.  One row per day
    asked for: ``date_key``, ``full_date`` and whether it was ``added``.
    """
    new, clashes = dates.extend_date_dimension(spark, spark.read.parquet(calendar), begin, end)
    refused = clashes.select("date_key", F.lit(False).alias("added"))
    asked = new.select("date_key", "full_date").join(refused, "date_key", "left")
    decided = write_parquet(
        asked.withColumn("added", F.coalesce("added", F.lit(True))), f"{new_workdir(spark, 'calendar-days')}/decided"
    )
    days = spark.read.parquet(decided)
    write_parquet(new.join(days.where("added"), "date_key", "left_semi"), calendar, mode="append")
    return days


def date_dimension_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the calendar of 2000 to 2010 to cover every hire date; which days were added."""
    calendar = write_parquet(
        dates.date_dimension(spark, "2000-01-01", "2010-12-31"), f"{new_workdir(spark, 'calendar')}/dim_date"
    )
    return append_days(spark, calendar, *hire_date_span(spark, source_dir))


def fiscal_year_salary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hires and mean salary per fiscal year, through the date dimension.

    The fact's totals per hire date come from the star (map-side joins when
    the dimensions are small, pre-aggregated totals otherwise); a date
    dimension spanning the earliest to the latest hire date of the fact is
    generated, written to the shared scratch folder and joined on
    ``date_key`` (its size is bounded by the number of days, so it is
    broadcast).
    """
    scratch_root(spark)
    use_adaptive_execution(spark)
    specs = conform.FULL_DIMENSIONS
    d = conform.conform_all({s.source: parquet_table(spark, source_dir, s.source) for s in specs}, specs)
    totals = star.star_partials(
        d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"], employee_groups=["hire_date"]
    )
    # Totals per hire date are small next to the fact; kept, they serve both
    # the span query and the report.
    fact = totals.groupBy("hire_date").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    fact = fact.checkpoint()

    span = fact.agg(F.min("hire_date"), F.max("hire_date")).first()
    calendar = dates.date_dimension(spark, span[0], span[1]) if span[0] is not None else dates.date_dimension(
        spark, "2000-01-02", "2000-01-01"
    )
    path = write_parquet(calendar, f"{new_workdir(spark, 'dim-date')}/dim_date")
    dim_date = F.broadcast(spark.read.parquet(path).select("date_key", "fiscal_year"))

    keyed = fact.withColumn("date_key", dates.date_key("hire_date"))
    joined = keyed.join(dim_date, "date_key", "inner")
    out = joined.groupBy("fiscal_year").agg(
        F.sum("rows").cast("bigint").alias("hires"),
        report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary"),
    )
    return out.orderBy("fiscal_year")


HIRE_DATE_ATTRIBUTES_SQL = """
SELECT employee_id, hire_date,
       CAST(year(hire_date) * 10000 + month(hire_date) * 100 + day(hire_date) AS INTEGER) AS date_key,
       CAST(dayofweek(hire_date) + 1 AS TINYINT) AS day_of_week,
       dayname(hire_date) AS day_name_of_week,
       CAST(weekofyear(hire_date) AS TINYINT) AS week_of_year,
       CASE WHEN hire_date = last_day(hire_date) THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
       CAST(year(hire_date) AS VARCHAR) || 'Q' || CAST(quarter(hire_date) AS VARCHAR) AS calendar_year_qtr,
       CAST(year(hire_date + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
       CAST(year(hire_date + INTERVAL 6 MONTH) AS VARCHAR) || 'Q'
         || CAST(quarter(hire_date + INTERVAL 6 MONTH) AS VARCHAR) AS fiscal_year_qtr
FROM employees
"""

FISCAL_YEAR_SALARY_REPORT_SQL = """
SELECT CAST(year(e.hire_date + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, count(*) AS hires,
       CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_salary
FROM employees e
JOIN jobs j ON e.job_id = j.job_id
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
GROUP BY 1 ORDER BY 1
"""

DATE_DIMENSION_EXTEND_SQL = """
SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, CAST(day AS DATE) AS full_date,
       year(day) NOT BETWEEN 2000 AND 2010 AS added
FROM (SELECT unnest(generate_series(min(hire_date), max(hire_date), INTERVAL 1 DAY)) AS day FROM employees)
"""
DATE_DIMENSION_BUILD_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS full_date,
       strftime(d, '%Y/%m/%d') AS date_name, strftime(d, '%m/%d/%Y') AS date_name_us, strftime(d, '%d/%m/%Y') AS date_name_eu,
       dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name_of_week, day(d) AS day_of_month, dayofyear(d) AS day_of_year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_weekend, week(d) AS week_of_year,
       monthname(d) AS month_name, month(d) AS month_of_year,
       CASE WHEN d = last_day(d) THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
       quarter(d) AS calendar_quarter, year(d) AS calendar_year, strftime(d, '%Y-%m') AS calendar_year_month,
       year(d) || 'Q' || quarter(d) AS calendar_year_qtr,
       month(f) AS fiscal_month_of_year, quarter(f) AS fiscal_quarter, year(f) AS fiscal_year,
       strftime(f, '%Y-%m') AS fiscal_year_month, year(f) || 'Q' || quarter(f) AS fiscal_year_qtr
FROM (SELECT CAST(day AS DATE) AS d, CAST(day + INTERVAL 6 MONTH AS DATE) AS f
      FROM (SELECT unnest(generate_series(min(hire_date), max(hire_date), INTERVAL 1 DAY)) AS day FROM employees))
"""
