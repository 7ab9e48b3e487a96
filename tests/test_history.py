"""Feed merge, employee history, calendar growth and positional loads against SQL and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from stellate.plans import calendar, history, order_roles, staff
from stellate.sources import files, tables


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_order_report_counts_each_digit_once(spark, tmp_path):
    day = dt.date(2020, 1, 1)
    orders = [(1, 1, day, 100.0, "1-URGENT"), (2, 1, day, 200.0, "1-urgent"), (3, 1, day, 600.0, "5"), (4, 1, day, 9.0, "none"), (5, 1, day, 9.0, "7-X")]
    save(
        spark, tmp_path,
        orders=(orders, "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice double, o_orderpriority string"),
        customer=([(1, "AUTO", 3)], "c_custkey long, c_mktsegment string, c_nationkey int"),
        nation=([(3, "X", 1)], "n_nationkey int, n_name string, n_regionkey int"),
    )
    rows = order_roles.driver_flagship_report(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("AUTO", 300.0)]


def test_dependents_count_once_per_department_name(spark, tmp_path):
    save(
        spark, tmp_path,
        dependents=([(1, 7), (2, 7), (3, 8)], "dependent_id long, employee_id long"),
        employees=([(7, 1), (7, 2), (7, 1), (8, 3)], "employee_id long, department_id long"),
        departments=([(1, "Legal"), (2, "Legal"), (3, "IT"), (3, "IT")], "department_id long, department_name string"),
    )
    rows = staff.dependents_per_department(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [("IT", 1, 1), ("Legal", 1, 2)]


def test_a_cut_off_array_file_is_an_error(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": 1}, {"k"')  # made up for the test
    with pytest.raises(Exception, match="not a whole JSON text"):
        files.json_array_scan(spark, str(tmp_path), "k long").collect()
