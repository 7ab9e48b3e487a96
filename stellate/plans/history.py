"""Employee records over time: merging the feed, versioned history, monthly headcount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators import conform, report, star
from stellate.session import new_workdir, use_adaptive_execution
from stellate.sinks.files import write_parquet
from stellate.sinks.versioned import KeyedTable, VersionedTables
from stellate.sources.tables import parquet_table
from stellate.streaming.feed import FEED_FIELDS, latest_records


def employee_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee table with every employee's latest feed record in place of its old rows.

    New employees are added; rows without an id, or whose id the feed lacks, stay.
    """
    use_adaptive_execution(spark)
    employees = parquet_table(spark, source_dir, "employees").select(*FEED_FIELDS)
    latest = latest_records(parquet_table(spark, source_dir, "employee_feed"), "employee_id").select(*FEED_FIELDS)
    kept = employees.join(latest.select("employee_id"), "employee_id", "left_anti").select(*FEED_FIELDS)
    path = write_parquet(kept.unionByName(latest), f"{new_workdir(spark, 'employee-merge')}/employees")
    return spark.read.parquet(path)


def fact_rows(
    employees: DataFrame, dims: Mapping[str, DataFrame], broadcast_rows: float | None = star.BROADCAST_ROW_LIMIT
) -> DataFrame:
    """The narrow fact of source employee rows."""
    keys = [F.col(f"{c}_id").alias(f"{c}_key") for c in ("employee", "job", "department")]
    rows = employees.select(*keys, "hire_date", "salary")
    static = dims["dim_jobs"], dims["dim_departments"], dims["dim_locations"]
    return star.build_fact(rows, *static, broadcast_rows=broadcast_rows)


def update_fact(fact: KeyedTable, latest: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Carry the employees ``latest`` into the written fact; the fact rows that this added and removed.

    Only their fact rows are built and compared, and only the parts of the fact
    that hold changed employees are rewritten. Carrying the same employees in
    again changes nothing.
    """
    tables = fact.tables
    saved = lambda df, name: df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, tables.new_folder(name)))
    latest = saved(latest, "latest")
    fresh = saved(fact_rows(latest, dims), "fresh")
    updated = latest.select(F.col("employee_id").alias("employee_key"))
    stale = saved(fact.read(updated).select(*fresh.columns), "stale")
    added = fresh.exceptAll(stale).select(F.lit("added").alias("change"), "*")
    changes = saved(added.unionByName(stale.exceptAll(fresh).select(F.lit("removed").alias("change"), "*")), "changes")
    changed = changes.select("employee_key").distinct()
    if not changed.isEmpty():
        tables.commit(fact.write(fresh.join(changed, "employee_key", "left_semi"), changed))
    return changes


def fact_incremental_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the employee fact, carry the feed into it and report what that added and removed."""
    use_adaptive_execution(spark)
    dims = conform.conform_all(
        {n: parquet_table(spark, source_dir, n) for n in ("jobs", "departments", "locations")},
        (conform.DIM_JOBS, conform.DIM_DEPARTMENTS, conform.DIM_LOCATIONS_FULL),
    )
    before = fact_rows(parquet_table(spark, source_dir, "employees"), dims)
    tables = VersionedTables(spark, new_workdir(spark, "fact-update"))
    fact = KeyedTable(tables, "fact", "employee_key", before.schema)
    tables.commit(fact.write(before))
    return update_fact(fact, latest_records(parquet_table(spark, source_dir, "employee_feed"), "employee_id"), dims)


def employee_history_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of an employee that the feed delivered, with the period in which it held."""
    use_adaptive_execution(spark)
    records = latest_records(parquet_table(spark, source_dir, "employee_feed"), "employee_id", "arrived_at")
    in_order = Window.partitionBy("employee_id").orderBy("arrived_at")
    content = F.struct(*FEED_FIELDS[1:])
    opened = records.withColumn("before", F.lag(content).over(in_order)).where(~F.col("before").eqNullSafe(content))
    named = [F.col(c).alias(c.removesuffix("_id") + "_key" if c.endswith("_id") else c) for c in FEED_FIELDS]
    until = F.lead("arrived_at").over(in_order)
    return opened.select(
        *named, F.col("arrived_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current")
    )


def monthly_department_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and mean salary per department name at every month end, from the employee history.

    A version adds to the month it starts in and is taken off again in the
    month it ends in; running totals of these changes give every month's
    figures without listing each employee each month.
    """
    history = employee_history_dimension(spark, source_dir)
    names = parquet_table(spark, source_dir, "departments").select(
        F.col("department_id").alias("department_key"), "department_name"
    )
    month = lambda at: F.trunc(F.to_utc_timestamp(at, F.current_timezone()).cast("date"), "month")
    change = lambda sign, at: F.struct(F.lit(sign).alias("sign"), month(at).alias("month"))
    changes = history.select(
        "department_key", "salary", F.explode(F.array(change(1, "valid_from"), change(-1, "valid_to"))).alias("c")
    ).where("c.month IS NOT NULL")
    per_department = changes.groupBy("department_key", "c.month").agg(
        F.sum("c.sign").alias("heads"),
        F.sum(F.when(F.col("salary").isNotNull(), F.col("c.sign")).otherwise(0)).alias("n"),
        F.sum(F.coalesce("salary", F.lit(0)).cast("decimal(38,2)") * F.col("c.sign")).alias("s"),
    )
    monthly = (
        per_department.join(names.distinct(), "department_key")
        .groupBy("department_name", "month")
        .agg(*(F.sum(c).alias(c) for c in ("heads", "n", "s")))
    )
    running = Window.partitionBy("department_name").orderBy("month")
    last = history.agg(month(F.max("valid_from")).alias("last"))
    until = F.coalesce(F.add_months(F.lead("month").over(running), -1), F.col("last"))
    totals = monthly.join(F.broadcast(last)).select(
        "department_name", "month", until.alias("until"), *(F.sum(c).over(running).alias(c) for c in ("heads", "n", "s"))
    )
    # A month without changes repeats the totals of the one before.
    held = totals.where("heads > 0 AND month <= until").withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    return held.select(
        F.last_day("month").alias("month_end"),
        "department_name",
        F.col("heads").cast("bigint").alias("headcount"),
        report.mean_from_totals(F.col("s"), F.col("n")).alias("average_salary"),
    )


_TYPED_RECORDS = """
WITH typed AS (
  SELECT DISTINCT ON (source_file, record_no) arrived_at, source_file, record_no,
         employee_id, first_name, last_name, email, phone_number,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE) END AS hire_date,
         job_id,
         TRY_CAST(round(TRY_CAST(CAST(salary AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(8,2)) AS salary,
         manager_id, department_id
  FROM employee_feed WHERE employee_id IS NOT NULL
)
"""
EMPLOYEE_FEED_MERGE_SQL = (
    _TYPED_RECORDS
    + """
SELECT * EXCLUDE (arrived_at, source_file, record_no) FROM (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY arrived_at DESC, source_file DESC, record_no DESC) = 1)
UNION ALL
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.employee_id = e.employee_id)
"""
)
_FACT = """
  SELECT e.employee_id AS fact_key, e.employee_id AS employee_key, e.job_id AS job_key, e.department_id AS department_key,
         d.location_id AS location_key, e.hire_date, e.salary
  FROM {employees} e JOIN jobs j ON e.job_id = j.job_id JOIN departments d ON e.department_id = d.department_id
  JOIN locations l ON d.location_id = l.location_id
"""
FACT_INCREMENTAL_UPDATE_SQL = f"""
WITH merged AS ({EMPLOYEE_FEED_MERGE_SQL}),
old_fact AS ({_FACT.format(employees="employees")}),
new_fact AS ({_FACT.format(employees="merged")})
SELECT 'added' AS change, * FROM (SELECT * FROM new_fact EXCEPT ALL SELECT * FROM old_fact)
UNION ALL SELECT 'removed', * FROM (SELECT * FROM old_fact EXCEPT ALL SELECT * FROM new_fact)
"""
_HISTORY = (
    _TYPED_RECORDS
    + """, counting AS (
  SELECT *, row(first_name, last_name, email, phone_number, hire_date, job_id, salary, manager_id, department_id) AS content
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY employee_id, arrived_at ORDER BY source_file DESC, record_no DESC) = 1
), opened AS (
  SELECT * FROM counting
  WINDOW w AS (PARTITION BY employee_id ORDER BY arrived_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
), history AS (
  SELECT employee_id AS employee_key, first_name, last_name, email, phone_number, hire_date, job_id AS job_key, salary,
         manager_id AS manager_key, department_id AS department_key, arrived_at AS valid_from,
         lead(arrived_at) OVER (PARTITION BY employee_id ORDER BY arrived_at) AS valid_to
  FROM opened
)
"""
)
EMPLOYEE_HISTORY_DIMENSION_SQL = _HISTORY + "SELECT *, valid_to IS NULL AS is_current FROM history"
MONTHLY_DEPARTMENT_SNAPSHOT_SQL = (
    _HISTORY
    + """, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH)) AS month
  FROM history
)
SELECT last_day(month) AS month_end, department_name, count(*) AS headcount,
       CAST(round(avg(salary), 6) AS DOUBLE) AS average_salary
FROM months JOIN history ON valid_from < month + INTERVAL 1 MONTH
  AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
JOIN (SELECT DISTINCT department_id, department_name FROM departments) ON department_id = department_key
GROUP BY ALL
"""
)
