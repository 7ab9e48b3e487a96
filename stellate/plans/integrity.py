"""Integrity jobs over the staff source tables: keys, column rules, references,
cascades, surrogate keys and the management hierarchy.

Each job reads ``<folder>/<table>.parquet`` and returns the violations or
results as a DataFrame.  Jobs that change tables (cascades) never rewrite
their input: they write the changed tables to a fresh staging folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import hierarchy, integrity
from stellate.session import new_workdir, use_adaptive_execution
from stellate.sinks.files import write_parquet
from stellate.sources.tables import parquet_table
from stellate.spec import EMPLOYEES, SOURCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated primary keys of every source table, with their row counts."""
    use_adaptive_execution(spark)
    parts = []
    for spec in SOURCE_TABLES:
        df = parquet_table(spark, source_dir, spec.name)
        v = integrity.check_primary_key(df, spec.key)
        parts.append(
            v.select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).cast("string").alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return _union(parts)


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees breaking a NOT NULL or declared-length rule, one row per (row, rule)."""
    employees = parquet_table(spark, source_dir, "employees")
    return integrity.check_columns(employees, EMPLOYEES, "employee_id")


# References checked by foreign_key_orphans: every declared foreign key
# except the employees' manager link, which has its own checks.
CHECKED_REFERENCES = (
    ("countries", "region_id", "regions", "region_id"),
    ("locations", "country_id", "countries", "country_id"),
    ("departments", "location_id", "locations", "location_id"),
    ("employees", "job_id", "jobs", "job_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("dependents", "employee_id", "employees", "employee_id"),
)


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: non-NULL child values with no parent, and how many child rows hold them."""
    use_adaptive_execution(spark)
    parts = []
    for child, fk, parent, pk in CHECKED_REFERENCES:
        v = integrity.check_foreign_key(
            parquet_table(spark, source_dir, child), fk, parquet_table(spark, source_dir, parent), pk
        )
        parts.append(
            v.select(
                F.lit(child).alias("child_table"),
                F.lit(fk).alias("fk_column"),
                F.col(fk).cast("string").alias("fk_value"),
                F.col("child_rows").cast("bigint"),
            )
        )
    return _union(parts)


def manager_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee rows whose manager id matches no employee id."""
    employees = parquet_table(spark, source_dir, "employees")
    return integrity.self_reference_orphans(employees, "employee_id", "manager_id").select(
        "employee_id", "manager_id"
    )


def manager_removal_blockers(spark: SparkSession, source_dir: str, department_id: int = 10) -> DataFrame:
    """Remaining employees who report to someone in the removal set (a department's staff)."""
    employees = parquet_table(spark, source_dir, "employees")
    removed = F.col("department_id") == F.lit(department_id)
    return integrity.removal_blockers(employees, removed, "employee_id", "manager_id").select(
        "employee_id", "manager_id"
    )


def order_line_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite (order, line number) key check of the line-item table."""
    lineitem = parquet_table(spark, source_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return integrity.check_primary_key(lineitem, ["l_orderkey", "l_linenumber"])


def surrogate_key_assignment(spark: SparkSession, source_dir: str, start: int = 1) -> DataFrame:
    """Employees with every missing id replaced by a new consecutive key above the highest."""
    employees = parquet_table(spark, source_dir, "employees").select("employee_id", "email")
    keyed = integrity.assign_surrogate_keys(employees, "employee_id", start=start)
    return keyed.select("employee_id", "supplied", "email")


def cascade_delete_countries(
    spark: SparkSession, source_dir: str, region_id: int = 1, staging: str | None = None
) -> DataFrame:
    """Remove a region's countries and everything that cascades from them.

    Countries -> locations -> departments -> employees -> dependents, each
    removed when its reference holds a removed key (NULL references
    survive).  The manager link does not cascade: if a surviving employee
    reports to a removed one, the whole removal is refused and nothing is
    written.  Otherwise the surviving tables go to ``staging`` (a new folder
    under the scratch folder by default).
    """
    use_adaptive_execution(spark)
    names = ("countries", "locations", "departments", "employees", "dependents")
    t = {n: parquet_table(spark, source_dir, n) for n in names}
    removed = F.coalesce(F.col("region_id") == F.lit(region_id), F.lit(False))
    marked, refused = integrity.cascade_delete(t, removed)
    if not refused:
        target = staging or new_workdir(spark, "cascade-delete")
        for name, df in marked.items():
            write_parquet(df.where(~F.col("removed")).select(*t[name].columns), f"{target}/{name}")
    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.when(F.col("removed"), F.lit(1))).alias("removed_rows"),
            F.count(F.when(~F.col("removed"), F.lit(1))).alias("kept_rows"),
        )
        for name, df in marked.items()
    ]
    return _union(counts).withColumn("refused", F.lit(refused))


def cascade_rekey_departments(
    spark: SparkSession, source_dir: str, shift: int = 1_000_000_000_000_000
) -> DataFrame:
    """Give every department the key ``id + shift`` and carry it into employees.

    Re-keyed departments and employees are written to a new staging folder;
    the result lists each employee row with its old and new department key
    (NULL and orphan references unchanged).
    """
    use_adaptive_execution(spark)
    departments = parquet_table(spark, source_dir, "departments")
    employees = parquet_table(spark, source_dir, "employees")
    mapping = departments.where(F.col("department_id").isNotNull()).select(
        F.col("department_id").alias("old_key"), (F.col("department_id") + F.lit(shift)).alias("new_key")
    ).distinct()
    staging = new_workdir(spark, "cascade-rekey")
    write_parquet(integrity.rekey(departments, "department_id", mapping), f"{staging}/departments")
    changed = integrity.rekey(employees, "department_id", mapping, new_column="new_department_id")
    write_parquet(
        changed.drop("department_id").withColumnRenamed("new_department_id", "department_id").select(*employees.columns),
        f"{staging}/employees",
    )
    return changed.select(
        "employee_id", F.col("department_id").alias("old_department_id"), "new_department_id"
    )


def reporting_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest number of manager links from every employee id up to a top manager."""
    use_adaptive_execution(spark)
    links = hierarchy.hierarchy_links(parquet_table(spark, source_dir, "employees"), "employee_id", "manager_id")
    return hierarchy.hierarchy_depth(links).select(F.col("id").alias("employee_id"), "depth")


def indirect_report_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct and all (direct or indirect) reports of every manager."""
    use_adaptive_execution(spark)
    links = hierarchy.hierarchy_links(parquet_table(spark, source_dir, "employees"), "employee_id", "manager_id")
    return hierarchy.span_of_control(links)


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST({s.key} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {s.name} GROUP BY {s.key} HAVING count(*) > 1 OR {s.key} IS NULL"
    for s in SOURCE_TABLES
)

COLUMN_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT employee_id, '{c}' AS column_name, 'required' AS rule FROM employees WHERE {c} IS NULL"
        for c in EMPLOYEES.required
    ]
    + [
        f"SELECT employee_id, '{c}' AS column_name, 'too_long' AS rule FROM employees WHERE length({c}) > {n}"
        for c, n in EMPLOYEES.lengths.items()
    ]
)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{fk}' AS fk_column, CAST({fk} AS VARCHAR) AS fk_value, "
    f"count(*) AS child_rows FROM {child} c WHERE {fk} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk}) GROUP BY {fk}"
    for child, fk, parent, pk in CHECKED_REFERENCES
)

MANAGER_ORPHANS_SQL = """
SELECT employee_id, manager_id FROM employees e
WHERE manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = e.manager_id)
"""

MANAGER_REMOVAL_BLOCKERS_SQL = """
SELECT employee_id, manager_id FROM employees
WHERE NOT coalesce(department_id = 10, false)
  AND manager_id IN (SELECT employee_id FROM employees WHERE department_id = 10 AND employee_id IS NOT NULL)
"""

ORDER_LINE_KEY_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS occurrences FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""

CASCADE_REKEY_DEPARTMENTS_SQL = """
SELECT employee_id, department_id AS old_department_id,
       CASE WHEN department_id IN (SELECT department_id FROM departments)
            THEN department_id + 1000000000000000 ELSE department_id END AS new_department_id
FROM employees
"""

CASCADE_DELETE_COUNTRIES_SQL = """
WITH gc AS (SELECT country_id FROM countries WHERE region_id = 1),
gl AS (SELECT location_id FROM locations WHERE country_id IN (SELECT country_id FROM gc)),
gd AS (SELECT department_id FROM departments WHERE location_id IN (SELECT location_id FROM gl)),
em AS (SELECT *, coalesce(department_id IN (SELECT department_id FROM gd), false) AS removed FROM employees),
ge AS (SELECT DISTINCT employee_id FROM em WHERE removed AND employee_id IS NOT NULL),
refusal AS (SELECT EXISTS (SELECT 1 FROM em WHERE NOT removed AND manager_id IN (SELECT employee_id FROM ge)) AS refused),
counts AS (
  SELECT 'countries' AS table_name, count(*) FILTER (WHERE coalesce(region_id = 1, false)) AS removed_rows,
         count(*) FILTER (WHERE NOT coalesce(region_id = 1, false)) AS kept_rows FROM countries
  UNION ALL
  SELECT 'locations', count(*) FILTER (WHERE country_id IN (SELECT country_id FROM gc)),
         count(*) FILTER (WHERE NOT coalesce(country_id IN (SELECT country_id FROM gc), false)) FROM locations
  UNION ALL
  SELECT 'departments', count(*) FILTER (WHERE location_id IN (SELECT location_id FROM gl)),
         count(*) FILTER (WHERE NOT coalesce(location_id IN (SELECT location_id FROM gl), false)) FROM departments
  UNION ALL
  SELECT 'employees', count(*) FILTER (WHERE removed), count(*) FILTER (WHERE NOT removed) FROM em
  UNION ALL
  SELECT 'dependents', count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM ge)),
         count(*) FILTER (WHERE NOT coalesce(employee_id IN (SELECT employee_id FROM ge), false)) FROM dependents
)
SELECT table_name, removed_rows, kept_rows, refused FROM counts, refusal
"""
