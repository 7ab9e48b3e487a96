"""Calendar, approximate reports and the salary model."""

from __future__ import annotations

import math

import pandas as pd
from sql_rows import assert_same_rows, duck_rows
from pyspark.sql import functions as F
from stellate.operators.salary_model import fit_salary_model
from stellate.plans import calendar, star


def test_hire_date_attributes_match_sql(spark, sf001):
    assert_same_rows(
        calendar.hire_date_attributes(spark, sf001).collect(), duck_rows(sf001, calendar.HIRE_DATE_ATTRIBUTES_SQL)
    )


def test_fiscal_year_report_matches_sql(spark, sf001):
    assert_same_rows(
        calendar.fiscal_year_salary_report(spark, sf001).collect(),
        duck_rows(sf001, calendar.FISCAL_YEAR_SALARY_REPORT_SQL),
    )


def test_approx_headcount_within_bounds(spark, sf01):
    got = {r.department_name: (r.fact_rows, r.approx_employees) for r in star.approx_department_headcount(spark, sf01).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sf01, star.APPROX_DEPARTMENT_HEADCOUNT_EXACT_SQL)}
    assert set(got) == set(exact)
    for name, (rows, approx) in got.items():
        true_rows, true_ids = exact[name]
        assert rows == true_rows
        if true_ids < 100:
            assert approx == true_ids
        else:
            assert abs(approx - true_ids) <= 0.05 * true_ids


def test_approx_quantiles_rank_bounds(spark, sf01):
    fact = pd.DataFrame(duck_rows(sf01, star.FACT_WIDE_SQL + " WHERE e.salary IS NOT NULL"),
                        columns=["employee_key", "job_key", "job_title", "department_key", "department_name",
                                 "location_key", "hire_date", "salary"])
    out = star.approx_salary_quantiles(spark, sf01).collect()
    assert len(out) == fact.department_name.nunique()
    for r in out:
        values = sorted(float(v) for v in fact[fact.department_name == r.department_name].salary)
        n = len(values)
        assert r.salaries == n
        for q, got in ((0.5, r.salary_p50), (0.9, r.salary_p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be a value of the group"
            assert any(abs(k - target) <= tol for k in ranks)


def test_salary_model_beats_mean_on_held_out_rows(spark):
    # Invented staff rows: salary depends on job, department and tenure, plus noise.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        job, dept, loc = rnd.randrange(8), rnd.randrange(20), rnd.randrange(5)
        years = rnd.uniform(0, 30)
        salary = 30000 + job * 9000 + dept * 700 + loc * 1500 + years * 800 + rnd.gauss(0, 3000)
        hire = pd.Timestamp("2026-01-01") - pd.Timedelta(days=int(years * 365.25))
        rows.append((i, job, dept, loc, hire.date(), round(salary, 2)))
    fact = spark.createDataFrame(
        rows, "employee_key BIGINT, job_key BIGINT, department_key BIGINT, location_key BIGINT, hire_date DATE, salary DOUBLE"
    )
    scored, summary = fit_salary_model(fact, F.lit("2026-01-01").cast("date"))
    assert summary.test_rows > 500
    assert summary.test_rmse < 0.5 * summary.baseline_rmse
    assert scored.count() == 4000


def test_salary_model_on_tables(spark, sf001):
    out = star.salary_estimate_model(spark, sf001)
    fact_rows = star.fact_narrow(spark, sf001).where("salary IS NOT NULL").count()
    assert out.count() == fact_rows
    assert out.where("estimate IS NULL").count() == 0
