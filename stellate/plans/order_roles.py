"""The staff star over the shared order tables.

Orders play employees, customers play departments and nations play
locations: id = ``o_orderkey``, hire date = order date, salary = order total
as DECIMAL(18,2), department = customer, job = first digit of the order
priority (jobs are the digits 1 to 5; a priority that starts with anything
else has none), manager = ``o_orderkey div 10``
(NULL for key 0).  Customers are named by market segment, which repeats, so
reports exercise grouping by a shared name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import report, star
from stellate.sources.tables import parquet_table
from stellate.session import use_adaptive_execution


def job_digit(priority: str = "o_orderpriority"):
    return F.substring(F.col(priority), 1, 1).try_cast("bigint")


def order_role_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Conformed employees, jobs, departments and locations over orders, customer, nation."""
    orders = parquet_table(spark, source_dir, "orders")
    customer = parquet_table(spark, source_dir, "customer")
    nation = parquet_table(spark, source_dir, "nation")
    employees = orders.select(
        F.col("o_orderkey").alias("employee_key"),
        F.to_date("o_orderdate").alias("hire_date"),
        job_digit().alias("job_key"),
        F.col("o_totalprice").cast("decimal(18,2)").alias("salary"),
        F.when(F.col("o_orderkey") != 0, F.expr("o_orderkey div 10")).alias("manager_key"),
        F.col("o_custkey").alias("department_key"),
    )
    jobs = spark.range(1, 6).select(F.col("id").alias("job_key"), F.col("id").cast("string").alias("job_title"))
    departments = customer.select(
        F.col("c_custkey").alias("department_key"),
        F.col("c_mktsegment").alias("department_name"),
        F.col("c_nationkey").cast("bigint").alias("location_key"),
    )
    locations = nation.select(
        F.col("n_nationkey").cast("bigint").alias("location_key"),
        F.col("n_name").alias("state_province"),
        F.col("n_regionkey").cast("bigint").alias("country_key"),
    )
    return {
        "dim_employees": employees,
        "dim_jobs": jobs,
        "dim_departments": departments,
        "dim_locations": locations,
    }


def driver_flagship_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order total per market segment over the bound star, highest first."""
    use_adaptive_execution(spark)
    d = order_role_dimensions(spark, source_dir)
    partials = star.star_partials(
        d["dim_employees"],
        d["dim_jobs"],
        d["dim_departments"],
        d["dim_locations"],
        carry_departments=("department_name",),
    )
    out = report.rollup_partials(partials, "department_name", "average_salary_in_department")
    return report.order_by_measure(out, "average_salary_in_department", ["department_name"])


DRIVER_FLAGSHIP_REPORT_SQL = """
SELECT c.c_mktsegment AS department_name,
       CAST(round(avg(CAST(o.o_totalprice AS DECIMAL(18,2))), 6) AS DOUBLE) AS average_salary_in_department
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE substr(o.o_orderpriority, 1, 1) BETWEEN '1' AND '5'
GROUP BY c.c_mktsegment
ORDER BY average_salary_in_department DESC
"""
