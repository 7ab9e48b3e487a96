"""Further staff reports over the source tables.

- Salary-band violations: employees paid outside their job's declared band.
- Dependents per department: how many dependents the staff of each
  department name carry.
- Hires per department and year: the star fact rolled up by department name
  and calendar year of hire.
- Team pay by manager's title: what the direct reports of managers with each
  job title earn on average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import conform, report, star
from stellate.session import use_adaptive_execution
from stellate.sources.tables import parquet_table


def salary_band_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee rows whose salary lies below their job's minimum or above its maximum.

    One row per (employee row, matching job row); a NULL bound checks
    nothing on its side, a NULL salary is never a violation.  ``issue`` is
    'below' when under the minimum, else 'above'.
    """
    use_adaptive_execution(spark)
    employees = parquet_table(spark, source_dir, "employees").select("employee_id", "job_id", "salary")
    jobs = star.bounded_broadcast(
        parquet_table(spark, source_dir, "jobs").select("job_id", "min_salary", "max_salary")
    )
    joined = employees.where(F.col("salary").isNotNull()).join(jobs, "job_id", "inner")
    issue = (
        F.when(F.col("salary") < F.col("min_salary"), F.lit("below"))
        .when(F.col("salary") > F.col("max_salary"), F.lit("above"))
    )
    return joined.select("employee_id", "job_id", "salary", "min_salary", "max_salary", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def dependents_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department name: staff with dependents and their dependents.

    Dependents are counted per employee id before any join (a partial
    aggregate).  An employee counts once for a department name, also with
    repeated source rows or two departments of that name.
    """
    use_adaptive_execution(spark)
    per_employee = (
        parquet_table(spark, source_dir, "dependents")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("dependents"))
    )
    placement = (
        parquet_table(spark, source_dir, "employees")
        .where(F.col("employee_id").isNotNull() & F.col("department_id").isNotNull())
        .select("employee_id", "department_id")
        .distinct()
    )
    names = star.bounded_broadcast(
        parquet_table(spark, source_dir, "departments").select("department_id", "department_name").distinct()
    )
    named = placement.join(names, "department_id", "inner").select("employee_id", "department_name").distinct()
    return per_employee.join(named, "employee_id", "inner").groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees_with_dependents"),
        F.sum("dependents").cast("bigint").alias("dependents"),
    )


def hires_by_department_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and mean salary per (department name, calendar year of hire).

    Totals come from the star with the hire year kept on the employee side,
    so the rollup shuffles totals, not employees.
    """
    use_adaptive_execution(spark)
    specs = conform.FULL_DIMENSIONS
    d = conform.conform_all({s.source: parquet_table(spark, source_dir, s.source) for s in specs}, specs)
    joined = star.star_partials(
        d["dim_employees"],
        d["dim_jobs"],
        d["dim_departments"],
        d["dim_locations"],
        carry_departments=["department_name"],
        employee_groups=[F.year("hire_date").alias("hire_year")],
    )
    out = joined.groupBy("department_name", "hire_year").agg(
        F.sum("rows").cast("bigint").alias("hires"),
        report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary"),
    )
    return out.orderBy("department_name", "hire_year")


def team_pay_by_manager_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean salary of direct reports per job title of their manager, highest first.

    Every employee row with a known manager counts; repeated rows of the manager
    count once, and a manager recorded with two jobs counts for both. Nobody is
    their own report.
    """
    use_adaptive_execution(spark)
    employees = parquet_table(spark, source_dir, "employees")
    reports = conform.select_columns(employees, ["employee_id", "manager_id", "salary"])
    managers = conform.select_columns(employees, ["employee_id", "job_id"]).distinct()
    led = star.join_on(reports, managers, "report", "manager", [("manager_id", "employee_id")])
    led = led.where(~F.col("report.employee_id").eqNullSafe(F.col("manager.employee_id")))
    pay = conform.select_columns(led, [("manager.job_id", "job_id"), ("report.salary", "salary")])
    titles = conform.select_columns(parquet_table(spark, source_dir, "jobs"), ["job_id", "job_title"])
    out = report.group_average(star.join_using(pay, titles, "job_id"), "job_title", "salary", "average_team_salary")
    return report.order_by_measure(out, "average_team_salary", ["job_title"])


SALARY_BAND_VIOLATIONS_SQL = """
SELECT e.employee_id, e.job_id, e.salary, j.min_salary, j.max_salary,
       CASE WHEN e.salary < j.min_salary THEN 'below' ELSE 'above' END AS issue
FROM employees e JOIN jobs j ON e.job_id = j.job_id
WHERE e.salary IS NOT NULL AND (e.salary < j.min_salary OR e.salary > j.max_salary)
"""
DEPENDENTS_PER_DEPARTMENT_SQL = """
WITH per_employee AS (SELECT employee_id, count(*) AS dependents FROM dependents GROUP BY employee_id),
placement AS (SELECT DISTINCT employee_id, department_id FROM employees
              WHERE employee_id IS NOT NULL AND department_id IS NOT NULL),
named AS (SELECT DISTINCT employee_id, department_name FROM placement JOIN departments USING (department_id))
SELECT n.department_name, count(*) AS employees_with_dependents, CAST(sum(d.dependents) AS BIGINT) AS dependents
FROM per_employee d JOIN named n ON d.employee_id = n.employee_id
GROUP BY n.department_name
"""
HIRES_BY_DEPARTMENT_YEAR_SQL = """
SELECT d.department_name, year(e.hire_date) AS hire_year, count(*) AS hires,
       CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_salary
FROM employees e
JOIN jobs j ON e.job_id = j.job_id
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
GROUP BY 1, 2 ORDER BY 1, 2
"""
TEAM_PAY_BY_MANAGER_TITLE_SQL = """
WITH managers AS (SELECT DISTINCT employee_id, job_id FROM employees)
SELECT j.job_title, CAST(round(avg(e.salary), 6) AS DOUBLE) AS average_team_salary
FROM employees e
JOIN managers m ON e.manager_id = m.employee_id AND e.employee_id IS DISTINCT FROM m.employee_id
JOIN jobs j ON m.job_id = j.job_id
GROUP BY j.job_title
ORDER BY average_team_salary DESC NULLS LAST, j.job_title
"""
