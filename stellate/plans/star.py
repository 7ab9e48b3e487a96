"""Star-schema jobs over a folder of source tables: dimensions, facts, reports.

Each job takes the session and the folder holding the source tables as
Parquet (``<folder>/<table>.parquet``) and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over views named after the
source tables; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import conform, report, star
from stellate.sources.tables import parquet_table
from stellate.session import use_adaptive_execution


def _dims(spark: SparkSession, source_dir: str, slim: bool = False) -> dict[str, DataFrame]:
    use_adaptive_execution(spark)
    specs = conform.SLIM_DIMENSIONS if slim else conform.FULL_DIMENSIONS
    sources = {s.source: parquet_table(spark, source_dir, s.source) for s in specs}
    return conform.conform_all(sources, specs)


# ---------------------------------------------------------------- dimensions


def dim_employees_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee column, ids renamed to keys, one row per source row."""
    return conform.build_dimension(parquet_table(spark, source_dir, "employees"), conform.DIM_EMPLOYEES_FULL)


def dim_employees_slim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee key, hire date, job key, salary, department key."""
    return conform.build_dimension(parquet_table(spark, source_dir, "employees"), conform.DIM_EMPLOYEES_SLIM)


def dim_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.build_dimension(parquet_table(spark, source_dir, "jobs"), conform.DIM_JOBS)


def dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.build_dimension(parquet_table(spark, source_dir, "departments"), conform.DIM_DEPARTMENTS)


def dim_locations_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.build_dimension(parquet_table(spark, source_dir, "locations"), conform.DIM_LOCATIONS_FULL)


def dim_locations_slim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location key and province only."""
    return conform.build_dimension(parquet_table(spark, source_dir, "locations"), conform.DIM_LOCATIONS_SLIM)


DIM_EMPLOYEES_FULL_SQL = """
SELECT employee_id AS employee_key, first_name, last_name, email, phone_number, hire_date,
       job_id AS job_key, salary, manager_id AS manager_key, department_id AS department_key
FROM employees
"""
DIM_EMPLOYEES_SLIM_SQL = """
SELECT employee_id AS employee_key, hire_date, job_id AS job_key, salary, department_id AS department_key
FROM employees
"""
DIM_JOBS_SQL = "SELECT job_id AS job_key, job_title, min_salary, max_salary FROM jobs"
DIM_DEPARTMENTS_SQL = """
SELECT department_id AS department_key, department_name, location_id AS location_key FROM departments
"""
DIM_LOCATIONS_FULL_SQL = """
SELECT location_id AS location_key, street_address, postal_code, city, state_province,
       country_id AS country_key
FROM locations
"""
DIM_LOCATIONS_SLIM_SQL = "SELECT location_id AS location_key, state_province FROM locations"


# --------------------------------------------------------------------- facts


def fact_narrow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, hire date and salary per employee x job x department x location match."""
    d = _dims(spark, source_dir)
    return star.build_fact(
        d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"], star.NARROW_COLUMNS
    )


def fact_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with job title and department name carried beside the keys."""
    d = _dims(spark, source_dir, slim=True)
    return star.build_fact(
        d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"], star.WIDE_COLUMNS
    )


_FACT_FROM = """
FROM employees e
JOIN jobs j ON e.job_id = j.job_id
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
"""
FACT_NARROW_SQL = (
    """
SELECT e.employee_id AS fact_key, e.employee_id AS employee_key, e.job_id AS job_key,
       e.department_id AS department_key, d.location_id AS location_key, e.hire_date, e.salary
"""
    + _FACT_FROM
)
FACT_WIDE_SQL = (
    """
SELECT e.employee_id AS employee_key, e.job_id AS job_key, j.job_title,
       e.department_id AS department_key, d.department_name, d.location_id AS location_key,
       e.hire_date, e.salary
"""
    + _FACT_FROM
)


# ------------------------------------------------------------------- reports


def _partials(spark: SparkSession, source_dir: str, jobs=(), departments=(), locations=()) -> DataFrame:
    d = _dims(spark, source_dir, slim=False)
    return star.star_partials(
        d["dim_employees"],
        d["dim_jobs"],
        d["dim_departments"],
        d["dim_locations"],
        carry_jobs=jobs,
        carry_departments=departments,
        carry_locations=locations,
    )


def department_salary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: mean salary per department name over fact x department pairs, highest first.

    The fact's totals per (job, department) are paired with every department
    row of that key (a repeated department row counts the fact twice, as the
    star join does) and then rolled up by name.
    """
    d = _dims(spark, source_dir)
    partials = star.star_partials(d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"])
    names = star.bounded_broadcast(d["dim_departments"].select("department_key", "department_name"))
    paired = partials.join(names, "department_key", "inner")
    out = report.rollup_partials(paired, "department_name", "average_salary_in_department")
    return report.order_by_measure(out, "average_salary_in_department", ["department_name"])


def department_report_nocase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship with names grouped ignoring case and trailing spaces."""
    d = _dims(spark, source_dir)
    partials = star.star_partials(d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"])
    names = star.bounded_broadcast(
        d["dim_departments"].select(
            "department_key", F.lower(F.rtrim(F.col("department_name"))).alias("department_name")
        )
    )
    paired = partials.join(names, "department_key", "inner")
    out = report.rollup_partials(paired, "department_name", "average_salary_in_department")
    return report.order_by_measure(out, "average_salary_in_department", ["department_name"])


def job_salary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and mean salary per exact job title, highest mean first."""
    partials = _partials(spark, source_dir, jobs=("job_title",))
    out = report.rollup_partials(partials, "job_title", "average_salary", rows_alias="fact_rows")
    return report.order_by_measure(out.select("job_title", "fact_rows", "average_salary"), "average_salary", ["job_title"])


def location_salary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and mean salary per state or province (NULL is one group)."""
    partials = _partials(spark, source_dir, locations=("state_province",))
    out = report.rollup_partials(partials, "state_province", "average_salary", rows_alias="fact_rows")
    return report.order_by_measure(
        out.select("state_province", "fact_rows", "average_salary"), "average_salary", ["state_province"]
    )


def region_salary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean salary per region along department -> location -> country -> region."""
    partials = _partials(spark, source_dir, locations=("country_key",))
    countries = star.bounded_broadcast(
        parquet_table(spark, source_dir, "countries").select(
            F.col("country_id").alias("country_key"), "region_id"
        )
    )
    regions = star.bounded_broadcast(parquet_table(spark, source_dir, "regions").select("region_id", "region_name"))
    placed = partials.join(countries, "country_key", "inner").join(regions, "region_id", "inner")
    out = placed.groupBy("region_name").agg(
        F.countDistinct("country_key").alias("countries"),
        F.sum("rows").alias("fact_rows"),
        report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary"),
    )
    return report.order_by_measure(out, "average_salary", ["region_name"])


ROLLUP_LEVELS = ("department", "country", "region", "total")


def salary_rollup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and mean salary per department name within country and region, with all subtotals.

    Totals per department are summed once and then added up along the levels, so
    every mean is that of its group's salaries. A country without a name is a
    group of its own; ``level`` tells it from a subtotal.
    """
    partials = _partials(spark, source_dir, departments=("department_name",), locations=("country_key",))
    totals = partials.groupBy("country_key", "department_name").agg(*(F.sum(c).alias(c) for c in ("rows", "n", "s")))
    countries = parquet_table(spark, source_dir, "countries").withColumnRenamed("country_id", "country_key")
    placed = totals.join(countries, "country_key").join(parquet_table(spark, source_dir, "regions"), "region_id")
    names = ["region_name", "country_name", "department_name"]
    level = F.element_at(F.array(*map(F.lit, ROLLUP_LEVELS)), F.bit_count(F.grouping_id()) + 1)
    return (
        placed.rollup(*names)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("fact_rows"),
            report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary"),
        )
        .where("fact_rows > 0")
        .select("level", *names, "fact_rows", "average_salary")
    )


def ordered_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` employees by id (NULL last), then email, then salary (NULL last)."""
    employees = parquet_table(spark, source_dir, "employees")
    order = [
        F.col("employee_id").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("salary").asc_nulls_last(),
    ]
    return report.preview_limit(employees, n, order)


_WIDE_CTE = "WITH fact AS (" + FACT_WIDE_SQL + ")\n"
DEPARTMENT_SALARY_REPORT_SQL = (
    _WIDE_CTE
    + """
SELECT d.department_name, CAST(round(avg(f.salary), 6) AS DOUBLE) AS average_salary_in_department
FROM fact f JOIN departments d ON f.department_key = d.department_id
GROUP BY d.department_name
ORDER BY average_salary_in_department DESC NULLS LAST
"""
)
DEPARTMENT_REPORT_NOCASE_SQL = (
    _WIDE_CTE
    + """
SELECT lower(rtrim(d.department_name)) AS department_name,
       CAST(round(avg(f.salary), 6) AS DOUBLE) AS average_salary_in_department
FROM fact f JOIN departments d ON f.department_key = d.department_id
GROUP BY lower(rtrim(d.department_name))
ORDER BY average_salary_in_department DESC NULLS LAST
"""
)
JOB_SALARY_REPORT_SQL = (
    _WIDE_CTE
    + """
SELECT job_title, count(*) AS fact_rows, CAST(round(avg(salary), 6) AS DOUBLE) AS average_salary
FROM fact GROUP BY job_title ORDER BY average_salary DESC NULLS LAST
"""
)
LOCATION_SALARY_REPORT_SQL = (
    """
SELECT l.state_province, count(*) AS fact_rows, CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_salary
"""
    + _FACT_FROM
    + "GROUP BY l.state_province ORDER BY average_salary DESC NULLS LAST"
)
REGION_SALARY_REPORT_SQL = (
    """
SELECT r.region_name, count(DISTINCT c.country_id) AS countries, count(*) AS fact_rows,
       CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_salary
"""
    + _FACT_FROM
    + """
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
GROUP BY r.region_name ORDER BY average_salary DESC NULLS LAST
"""
)
SALARY_ROLLUP_REPORT_SQL = (
    """
SELECT CASE grouping_id(r.region_name, c.country_name, d.department_name)
         WHEN 0 THEN 'department' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       r.region_name, c.country_name, d.department_name, count(*) AS fact_rows,
       CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_salary
"""
    + _FACT_FROM
    + """
JOIN countries c ON l.country_id = c.country_id JOIN regions r ON c.region_id = r.region_id
GROUP BY ROLLUP (r.region_name, c.country_name, d.department_name) HAVING count(*) > 0
"""
)
ORDERED_PREVIEW_SQL = """
SELECT * FROM employees
ORDER BY employee_id ASC NULLS LAST, email ASC, salary ASC NULLS LAST
LIMIT 20
"""


# ------------------------------------------------------- approximate reports

# Sketch size for distinct counts: 2^14 registers, about 0.8% standard
# error, and exact while a group holds only a few hundred ids.
HLL_LG_CONFIG_K = 14
# Quantile sketch accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_department_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and estimated distinct employees per department name.

    Distinct ids are kept as mergeable HLL sketches, so no task ever holds a
    group's ids.  With small dimensions employees are joined map-side and
    each task builds one sketch per name; otherwise one per (job, department)
    is replicated through the star joins and unioned per name.
    """
    d = _dims(spark, source_dir)
    if star.fits_broadcast(d["dim_jobs"]) and star.fits_broadcast(d["dim_departments"]):
        fact = star.build_fact(
            d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"], ["employee_key", "department_name"]
        )
        return fact.groupBy("department_name").agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("employee_key", HLL_LG_CONFIG_K)).cast("bigint").alias("approx_employees"),
        )
    partial = (
        d["dim_employees"]
        .where(F.col("job_key").isNotNull() & F.col("department_key").isNotNull())
        .groupBy("job_key", "department_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("employee_key", HLL_LG_CONFIG_K).alias("ids"),
        )
    )
    jobs = d["dim_jobs"].select("job_key")
    places = star.department_locations(d["dim_departments"], d["dim_locations"], ["department_name"])
    joined = partial.join(jobs, "job_key").join(places, "department_key")
    return joined.groupBy("department_name").agg(
        F.sum("rows").cast("bigint").alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("bigint").alias("approx_employees"),
    )


def approx_salary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary count, approximate median and 90th percentile per department name."""
    fact = fact_wide(spark, source_dir).where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        fact.groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("salaries"), q.alias("q"))
        .select(
            "department_name",
            "salaries",
            F.col("q")[0].cast("double").alias("salary_p50"),
            F.col("q")[1].cast("double").alias("salary_p90"),
        )
    )


APPROX_DEPARTMENT_HEADCOUNT_EXACT_SQL = (
    _WIDE_CTE
    + """
SELECT department_name, count(*) AS fact_rows, count(DISTINCT employee_key) AS approx_employees
FROM fact GROUP BY department_name
"""
)


def salary_estimate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated salary per fact row from job, department, location and tenure.

    Tenure runs to the latest hire date in the data, so the result does
    not depend on the day the job runs.  Rows whose salary is far from the
    estimate are flagged.
    """
    from stellate.operators.salary_model import fit_salary_model

    fact = fact_narrow(spark, source_dir)
    as_of = fact.agg(F.max("hire_date")).first()[0]
    scored, _ = fit_salary_model(fact, F.lit(as_of), key="employee_key")
    return scored
