"""Tables updated by key: what an update writes, and what readers see of it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameReader

from stellate.plans import monthly

FIELDS = "id long, v string"


def test_a_month_reads_the_commit_log_once(spark, tmp_path, monkeypatch):
    dims = {
        "dim_jobs": spark.createDataFrame([(1,)], "job_key long"),
        "dim_departments": spark.createDataFrame([(7, 5, "Sales")], "department_key long, location_key long, department_name string"),
        "dim_locations": spark.createDataFrame([(5,)], "location_key long"),
    }
    fields = (
        "source_file string, arrived_at timestamp, record_no int, employee_id long, first_name string, last_name string, "
        "email string, phone_number string, hire_date string, job_id long, salary double, manager_id long, department_id long"
    )
    # Made up for the test.
    record = lambda n, pay: ("f", dt.datetime(2025, 1, 2), n, n, "Ada", "Example", "a@example.com", None, "2020-01-01", 1, pay, None, 7)
    warehouse = monthly.MonthlyWarehouse(spark, str(tmp_path), dims)
    warehouse.start(spark.createDataFrame([record(1, 10.0)], fields))
    reads, read = [], DataFrameReader.json
    monkeypatch.setattr(DataFrameReader, "json", lambda self, path, *a, **k: reads.append(path) or read(self, path, *a, **k))
    warehouse.run(dt.date(2025, 1, 1), spark.createDataFrame([record(1, 20.0), record(2, 40.0)], fields))
    assert len(reads) == 1
    assert [tuple(r)[1:] for r in warehouse.log.read().collect()] == [(2, 1, 1, 2, 30.0)]
