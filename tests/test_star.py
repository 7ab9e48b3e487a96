"""Dimensions, facts and reports against their SQL statements, plus plan checks."""

from __future__ import annotations

import pytest
from sql_rows import assert_same_rows, duck_rows, physical_plan

from stellate.plans import order_roles
from stellate.plans import star as jobs

CASES = [
    (jobs.dim_employees_full, jobs.DIM_EMPLOYEES_FULL_SQL),
    (jobs.dim_employees_slim, jobs.DIM_EMPLOYEES_SLIM_SQL),
    (jobs.dim_jobs, jobs.DIM_JOBS_SQL),
    (jobs.dim_departments, jobs.DIM_DEPARTMENTS_SQL),
    (jobs.dim_locations_full, jobs.DIM_LOCATIONS_FULL_SQL),
    (jobs.dim_locations_slim, jobs.DIM_LOCATIONS_SLIM_SQL),
    (jobs.fact_narrow, jobs.FACT_NARROW_SQL),
    (jobs.fact_wide, jobs.FACT_WIDE_SQL),
    (jobs.department_salary_report, jobs.DEPARTMENT_SALARY_REPORT_SQL),
    (jobs.salary_rollup_report, jobs.SALARY_ROLLUP_REPORT_SQL),
    (jobs.department_report_nocase, jobs.DEPARTMENT_REPORT_NOCASE_SQL),
    (jobs.job_salary_report, jobs.JOB_SALARY_REPORT_SQL),
    (jobs.location_salary_report, jobs.LOCATION_SALARY_REPORT_SQL),
    (jobs.region_salary_report, jobs.REGION_SALARY_REPORT_SQL),
    (order_roles.driver_flagship_report, order_roles.DRIVER_FLAGSHIP_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[8:10], ids=[c[0].__name__ for c in CASES[8:10]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))


def test_flagship_known_values(spark, sf01):
    rows = order_roles.driver_flagship_report(spark, sf01).collect()
    assert [(r[0], r[1]) for r in rows] == [
        ("MACHINERY", 253762.500801),
        ("BUILDING", 250634.483878),
        ("FURNITURE", 250584.998129),
        ("HOUSEHOLD", 250471.123563),
        ("AUTOMOBILE", 247195.530177),
    ]


def test_reports_are_ordered(spark, sf001):
    for job, measure in [
        (jobs.department_salary_report, "average_salary_in_department"),
        (jobs.job_salary_report, "average_salary"),
    ]:
        values = [r[measure] for r in job(spark, sf001).collect()]
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
        assert values[: len(present)] == present


def test_ordered_preview_is_first_rows(spark, sf001):
    rows = jobs.ordered_preview(spark, sf001, n=20).collect()
    expected = duck_rows(sf001, jobs.ORDERED_PREVIEW_SQL)
    assert [(r[0], r[3], r[7]) for r in rows] == [(e[0], e[3], e[7]) for e in expected]


def test_fact_plan_has_no_python_or_cartesian(spark, sf001):
    plan = physical_plan(jobs.fact_wide(spark, sf001))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_drop_unknown_column_is_an_error(spark):
    from stellate.operators.conform import drop_columns

    df = spark.createDataFrame([(1, "a")], "employee_id BIGINT, email STRING")
    with pytest.raises(KeyError):
        drop_columns(df, "no_such_column")


def test_shuffle_joins_give_the_same_fact_and_report(spark, sf001):
    from stellate.operators import conform, report, star

    specs = conform.FULL_DIMENSIONS
    src = {s.source: spark.read.parquet(f"{sf001}/{s.source}.parquet") for s in specs}
    d = conform.conform_all(src, specs)
    args = (d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"])
    broadcast_fact = sorted(star.build_fact(*args, star.NARROW_COLUMNS).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = star.build_fact(*args, star.NARROW_COLUMNS, broadcast_rows=0)
        assert "SortMergeJoin [department_key" in physical_plan(shuffled)
        assert sorted(shuffled.collect()) == broadcast_fact
        partials = star.star_partials(*args, carry_departments=["department_name"], broadcast_rows=0)
        by_name = report.rollup_partials(partials, "department_name", "avg", rows_alias="rows")
        got = {r.department_name: (r.rows, r.avg) for r in by_name.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    wide = duck_rows(sf001, jobs.FACT_WIDE_SQL)
    counts = {}
    for row in wide:
        counts[row[4]] = counts.get(row[4], 0) + 1
    assert {k: v[0] for k, v in got.items()} == counts


def test_partials_keep_employee_groups_on_both_plans(spark, sf001):
    from pyspark.sql import functions as F

    from stellate.operators import conform, star

    specs = conform.FULL_DIMENSIONS
    src = {s.source: spark.read.parquet(f"{sf001}/{s.source}.parquet") for s in specs}
    d = conform.conform_all(src, specs)
    args = (d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"])
    year = [F.year("hire_date").alias("hire_year")]
    results = []
    for rows in (star.BROADCAST_ROW_LIMIT, 0):
        totals = star.star_partials(*args, broadcast_rows=rows, employee_groups=year)
        results.append({r.hire_year: r.rows for r in totals.groupBy("hire_year").agg(F.sum("rows").alias("rows")).collect()})
    want = {r[0]: r[1] for r in duck_rows(sf001, "SELECT year(e.hire_date), count(*)" + jobs._FACT_FROM + "GROUP BY 1")}
    assert results[0] == want and results[1] == want


def test_repeated_locations_are_not_broadcast_as_if_they_were_few(spark):
    from stellate.operators import star

    employees = spark.createDataFrame([(1, 1, 7, 10), (2, 1, 8, 20)], "employee_key int, job_key int, department_key int, salary int")
    dim_jobs = spark.createDataFrame([(1,)], "job_key int")
    departments = spark.createDataFrame([(7, 5), (8, 5)], "department_key int, location_key int")
    locations = spark.createDataFrame([(5,)] * 80, "location_key int")
    columns = ["employee_key", "location_key"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Departments and locations fit by themselves, the 160 rows of both together don't.
        fact = star.build_fact(employees, dim_jobs, departments, locations, columns, broadcast_rows=100)
        assert "SortMergeJoin [department_key" in physical_plan(fact)
        assert sorted(map(tuple, fact.collect())) == [(1, 5)] * 80 + [(2, 5)] * 80
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
