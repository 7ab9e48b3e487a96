"""Monthly warehouse runs and feed profiles against SQL over the whole feed, and what repeating them does."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from sql_rows import assert_same_rows, duck_rows
from stellate.operators import conform
from stellate.plans import feed, history, monthly
from stellate.sources.tables import parquet_table


@pytest.fixture(scope="module")
def some_months(sf001, tmp_path_factory) -> str:
    """The tables with the feed of March to July 2025, in which two months have no records."""
    folder = str(tmp_path_factory.mktemp("months"))
    for name in os.listdir(sf001):
        if name != "employee_feed.parquet":
            os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
    duckdb.execute("SET TimeZone = 'UTC'")
    duckdb.execute(
        f"COPY (SELECT * FROM '{sf001}/employee_feed.parquet' WHERE arrived_at >= '2025-03-01' AND arrived_at < '2025-08-01')"
        f" TO '{folder}/employee_feed.parquet' (FORMAT parquet)"
    )
    return folder


def by_employee(rows):
    held = defaultdict(Counter)
    for r in rows:
        held[r[0]][tuple(r)] += 1
    return held


def expected_log(folder):
    """Merge the whole feed up to each month's end anew and compare the employee tables."""
    before, log = by_employee(duck_rows(folder, "SELECT * FROM employees")), []
    for month in range(3, 8):
        upto = f"FROM (SELECT * FROM employee_feed WHERE arrived_at < '2025-{month + 1:02}-01')"
        merged = history.EMPLOYEE_FEED_MERGE_SQL.replace("FROM employee_feed", upto)
        after = by_employee(duck_rows(folder, merged))
        records = duck_rows(
            folder, f"SELECT count(DISTINCT (source_file, record_no)) FROM employee_feed WHERE month(arrived_at) = {month}"
        )[0][0]
        fact = duck_rows(
            folder,
            f"""SELECT count(*), round(avg(salary), 6) FROM ({merged}) e JOIN jobs USING (job_id)
            JOIN departments d ON d.department_id = e.department_id JOIN locations USING (location_id)""",
        )[0]
        changed = sum(i in before and rows != before[i] for i, rows in after.items())
        log.append((dt.date(2025, month, 1), records, len(after.keys() - before.keys()), changed, *fact))
        before = after
    return log


def test_monthly_runs_match_merging_the_feed_anew(spark, some_months, tmp_path):
    table = lambda name: parquet_table(spark, some_months, name)
    dims = conform.conform_all(
        {n: table(n) for n in ("jobs", "departments", "locations")},
        (conform.DIM_JOBS, conform.DIM_DEPARTMENTS, conform.DIM_LOCATIONS_FULL),
    )
    warehouse = monthly.MonthlyWarehouse(spark, str(tmp_path), dims, buckets=2)
    warehouse.start(table("employees"))
    monthly.run_months(warehouse, table("employee_feed"))
    assert_same_rows(warehouse.log.read().collect(), expected_log(some_months))

    merged = history.employee_feed_merge(spark, some_months)
    fact = history.fact_rows(merged, dims)
    days = warehouse.calendar.read()
    first, last, n = days.agg(F.min("full_date"), F.max("full_date"), F.count_distinct("date_key")).first()
    assert days.count() == n == (last - first).days + 1
    assert fact.where(~F.col("hire_date").between(F.lit(first), F.lit(last))).isEmpty()
    assert sorted(warehouse.report.read().collect()) == sorted(warehouse.staff.department_report().collect())

    monthly.run_months(warehouse, table("employee_feed"))  # every month again
    assert warehouse.log.read().count() == 5
    assert_same_rows(warehouse.staff.employees().collect(), merged.collect())
    assert_same_rows(warehouse.fact.read().collect(), fact.collect())


def test_each_run_reads_only_its_own_records(spark, sf001, tmp_path, monkeypatch):
    dims = conform.conform_all(
        {n: parquet_table(spark, sf001, n) for n in ("jobs", "departments", "locations")},
        (conform.DIM_JOBS, conform.DIM_DEPARTMENTS, conform.DIM_LOCATIONS_FULL),
    )
    warehouse = monthly.MonthlyWarehouse(spark, str(tmp_path), dims)
    schema = parquet_table(spark, sf001, "employee_feed").schema
    at = lambda *when: dt.datetime(*when, tzinfo=dt.timezone.utc)
    # Made up for the test; one record comes twice and one has no moment of arrival.
    moments = [at(2025, 1, 1), at(2025, 1, 31, 23, 59), at(2025, 1, 31, 23, 59), at(2025, 3, 1), None]
    rows = [{"source_file": "f", "record_no": n, "arrived_at": m} for n, m in zip((1, 2, 2, 3, 4), moments)]
    feed = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    found = {}
    monkeypatch.setattr(warehouse, "run", lambda month, records: found.update({month.month: records}))
    monthly.run_months(warehouse, feed)
    assert {m: sorted(r["record_no"] for r in records.collect()) for m, records in found.items()} == {1: [1, 2, 2], 2: [], 3: [3]}
    files = {m: set(records.inputFiles()) for m, records in found.items()}
    assert files[1] and files[3] and not files[2] and not files[1] & files[3]


def assert_profiles(rows, exact):
    """Counts are exact; distinct counts may be off by 5 % from 100 on."""
    exact = {r[:2]: r[2:] for r in exact}
    assert len(rows) == len(exact)
    for r in rows:
        month, column, records, nulls, change, *distinct = r
        want = exact[month, column]
        assert (records, nulls) == want[:2]
        assert change == want[2] or abs(change - want[2]) < 2e-6
        assert all(a == b if b < 100 else abs(a - b) <= 0.05 * b for a, b in zip(distinct, want[3:]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_profiles_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_profiles(feed.feed_profile_history(spark, d).collect(), duck_rows(d, feed.FEED_PROFILE_HISTORY_SQL))
