"""Tables that follow the feed batch by batch, over records made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stellate.operators.as_of import as_of_join
from stellate.streaming import bronze, delivery, live, pay_changes, redelivery, shared_streams

RECORD = (
    "source_file string, arrived_at timestamp, record_no int, employee_id long, first_name string, last_name string, "
    "email string, phone_number string, hire_date string, job_id long, salary double, manager_id long, department_id long"
)


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


@pytest.fixture
def feed(spark):
    """Records of (day, position, employee, salary, manager, department)."""

    def records(*rows: tuple):
        full = [
            (f"f{d}", day(d), n, e, "Ada", "Example", "ada@example.com", None, "2020-01-01", 1, pay, boss, unit)
            for d, n, e, pay, boss, unit in rows
        ]
        return spark.createDataFrame(full, RECORD)

    return records


@pytest.fixture
def staff(spark, tmp_path):
    dims = {
        "dim_jobs": spark.createDataFrame([(1,)], "job_key long"),
        "dim_departments": spark.createDataFrame(
            [(7, 5, "Sales"), (8, 5, "Ships"), (8, 5, "Ships")], "department_key long, location_key long, department_name string"
        ),
        "dim_locations": spark.createDataFrame([(5,)], "location_key long"),
    }
    return live.LiveStaff(spark, str(tmp_path), dims, buckets=4)


def report(staff) -> list[tuple]:
    return [tuple(r) for r in staff.department_report().collect()]


def test_corrections_replace_old_salaries(feed, staff):
    staff.start(feed((1, 0, 1, 100.0, None, 7), (1, 1, 2, 300.0, None, 7), (1, 2, None, 500.0, None, 7)))
    assert report(staff) == [("Sales", 300.0, 3)]
    staff.apply(feed((2, 0, 1, 200.0, None, 7), (2, 1, 3, 50.0, None, 8)), 0)
    # Both rows of department 8 meet both of its rows again.
    assert report(staff) == [("Sales", pytest.approx(1000 / 3), 3), ("Ships", 50.0, 4)]
    staff.apply(feed((3, 0, 3, 60.0, None, 7)), 1)
    assert report(staff) == [("Sales", 265.0, 4)]


def test_a_repeated_batch_changes_nothing(feed, staff):
    staff.start(feed((1, 0, 1, 100.0, None, 7)))
    batch = feed((2, 0, 1, 200.0, None, 7), (2, 1, 2, 400.0, None, 7))
    for _ in range(2):
        staff.apply(batch, 0)
        staff.start(feed((1, 0, 9, 1.0, None, 7)))
        assert report(staff) == [("Sales", 300.0, 2)] and staff.employees().count() == 2


def test_of_records_that_arrived_together_the_later_in_order_stays(feed, staff):
    staff.start(feed())
    staff.apply(feed((2, 5, 1, 200.0, None, 7)), 0)
    staff.apply(feed((2, 4, 1, 999.0, None, 7)), 1)
    assert report(staff) == [("Sales", 200.0, 1)]


def test_a_batch_later_than_all_it_replaces_is_not_compared_with_it(feed, staff):
    staff.start(feed((1, 0, 1, 100.0, None, 7)))
    staff.apply(feed((2, 0, 1, 200.0, None, 7), (2, 1, 2, 50.0, None, 8)), 0)
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    latest, held = staff.changes(feed((3, 0, 1, 300.0, None, 7), (3, 1, 3, 10.0, None, 7)))
    assert joins(latest) == joins(held) == 0
    assert sorted(r.employee_id for r in latest.collect()) == [1, 3] and [r.salary for r in held.collect()] == [200]


def test_version_in_force_before_each_event(spark):
    events = spark.createDataFrame([("a", 1), ("a", 2), ("a", 5), ("a", 9), ("b", 3), (None, 4), ("a", None)], "k string, at int")
    versions = spark.createDataFrame([("a", 1, "x"), ("a", 5, None), ("a", 7, "z"), (None, 0, "none")], "k string, since int, v string")
    found = as_of_join(events, versions, "k", "at", "since").collect()
    expected = {("a", 1, None), ("a", 2, "x"), ("a", 5, "x"), ("a", 9, "z"), ("b", 3, None), (None, 4, None), ("a", None, None)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_later_news_about_a_manager_alters_no_reported_change(spark, feed, tmp_path):
    review = pay_changes.PayReview(spark, str(tmp_path), buckets=4)
    batches = [
        feed((1, 0, 1, 10.0, 9, 7), (1, 1, 9, 90.0, None, 7)),
        feed((2, 0, 9, 95.0, None, 8), (2, 1, 1, 20.0, 9, 7), (3, 0, 1, None, 9, 7), (3, 1, 1, None, 9, 7)),
        feed((4, 0, 9, 99.0, None, 8), (4, 1, 1, None, 9, 8)),
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):  # the second time after a failure
            review.apply(batch, number)
    money = lambda x: None if x is None else Decimal(x)
    expected = {
        (1, day(2), 10, 20, 9, 7, 90),
        (9, day(2), 90, 95, None, None, None),
        (1, day(3), 20, None, 9, 8, 95),
        (9, day(4), 95, 99, None, None, None),
    }
    found = [tuple(r) for r in review.changes().collect()]
    assert len(found) == 4 and set(found) == {(*e[:2], money(e[2]), money(e[3]), *e[4:6], money(e[6])) for e in expected}


def test_copies_are_known_across_batches(spark, feed, tmp_path):
    kept = redelivery.FirstDeliveries(spark, str(tmp_path), RECORD)
    kept.apply(feed((1, 0, 1, 10.0, None, None), (1, 1, 1, 10.0, None, None), (1, 2, 2, 10.0, None, None)), 0)
    for _ in range(2):
        kept.apply(feed((9, 0, 1, 10.0, None, None), (9, 1, 1, 11.0, None, None)), 1)
    found = sorted((r.arrived_at, r.record_no, r.employee_id) for r in kept.records().collect())
    assert found == [(day(1), 0, 1), (day(1), 2, 2), (day(9), 1, 1)]


def test_a_day_closes_at_its_deadline_and_later_records_count_apart(spark, tmp_path):
    days = delivery.DeliveryDays(spark, str(tmp_path), "source_file string, arrived_at timestamp, record_no int")
    path = "landing/employees/2025/01/01/a.json"

    def batch(*rows: tuple):
        return spark.createDataFrame([(f, at, i) for i, (f, at) in enumerate(rows)], "source_file string, arrived_at timestamp, record_no int")

    days.apply(batch((path, day(1)), (path, dt.datetime(2025, 1, 8, 23, 59, 59)), ("other/2025/02/30/b.json", day(2))), 0)
    held = {r.feed_day: r.closed for r in days.days.read().collect()}
    assert held == {dt.date(2025, 1, 1): False, None: False}
    for _ in range(2):
        days.apply(batch((path, day(9)), ("other/b.json", day(31))), 1)
    assert {tuple(r) for r in days.report().collect()} == {(dt.date(2025, 1, 1), 2, 1), (None, 2, 0)}
    assert [r.arrived_at for r in days.late.read().collect()] == [day(9)]
    assert {r.feed_day for r in days.days.read().where("closed").collect()} == {dt.date(2025, 1, 1)}


def test_purchases_meet_clicks_of_the_day_before_whichever_comes_first(spark, tmp_path):
    fields = "event_id long, user_id long, ts timestamp_ntz"
    at = lambda d, h: dt.datetime(2025, 3, d, h)

    def land(kind: str, *rows: tuple) -> None:
        spark.createDataFrame(list(rows), fields).write.mode("append").parquet(f"{tmp_path}/{kind}")

    def run() -> None:
        sides = [bronze.table_stream(spark, fields, f"{tmp_path}/{kind}") for kind in ("purchase", "click")]
        bronze.run_available(shared_streams.purchase_clicks(*sides), f"{tmp_path}/pairs", f"{tmp_path}/log")

    land("click", (1, 1, at(1, 10)), (2, 1, at(1, 9)), (3, 2, at(1, 10)), (4, None, at(1, 10)), (5, 1, None))
    land("purchase", (10, 1, at(1, 10)))
    run()
    land("purchase", (11, 1, at(2, 10)), (11, 1, at(2, 10)), (12, None, at(2, 10)), (13, 2, at(5, 0)))
    run()
    land("click", (6, 2, at(4, 0)), (7, 2, at(5, 1)))
    run()
    found = sorted((r.purchase_id, r.click_id) for r in spark.read.parquet(f"{tmp_path}/pairs").collect())
    assert found == [(10, 1), (10, 2), (11, 1), (11, 1), (13, 6)]
