"""The feed's streams over landing folders with late, broken and changing files, all made up for the tests."""

from __future__ import annotations

import json
import os
import time

import pytest

from stellate.streaming import bronze, pipeline

DAY = 86_400


@pytest.fixture
def feed(spark, tmp_path):
    """Land texts by name with an age in days, run bronze and the quarantine, return the tables' rows."""
    paths = pipeline.FeedPaths(landing=f"{tmp_path}/landing", root=f"{tmp_path}/warehouse")

    def land(files: dict[str, tuple[str, float]]):
        for name, (text, age) in files.items():
            os.makedirs(paths.landing, exist_ok=True)
            full = f"{paths.landing}/{name}"
            with open(full, "w") as out:
                out.write(text)
            os.utime(full, (time.time() - age * DAY,) * 2)
        schema, _ = pipeline.run_bronze(spark, paths)
        pipeline.run_quarantine(spark, paths)
        return schema, pipeline.read_bronze(spark, paths).collect(), spark.read.parquet(paths.quarantine).collect()

    return land


def test_old_files_and_their_new_fields_arrive(feed):
    feed({"a.json": ('[{"employee_id": 1}]', 0)})
    schema, rows, _ = feed({"b.json": ('[{"employee_id": 2, "bonus_pct": 1.5}]', 10)})
    assert schema["bonus_pct"].dataType.simpleString() == "double"
    assert sorted((r.employee_id, r.bonus_pct) for r in rows if r.bonus_pct) == [(2, 1.5)] and len(rows) == 2
    assert len(feed({})[1]) == 2


def test_a_field_without_values_waits_for_its_type(feed):
    schema, rows, _ = feed({"a.json": ('[{"employee_id": 1, "grade": null}]', 0)})
    assert "grade" not in schema.fieldNames() and len(rows) == 1
    schema, rows, _ = feed({"b.json": ('{"employee_id": 2, "grade": 7}', 0)})
    assert schema["grade"].dataType.simpleString() == "bigint"
    assert {(r.employee_id, r.grade) for r in rows} == {(1, None), (2, 7)}


def test_a_cut_off_file_is_quarantined_whole(feed):
    cut = '[{"employee_id": 1}, {"employee_id": 2}, {"employ'
    _, rows, bad = feed({"cut.json": (cut, 0), "one.json": ('{"employee_id": 3', 0), "good.json": ('[{"employee_id": 4}]', 0)})
    assert [r.employee_id for r in rows] == [4]
    assert sorted((r.source_file, r.record_no, r.column_name, r.raw_value) for r in bad) == [
        ("landing/cut.json", None, None, cut),
        ("landing/one.json", None, None, '{"employee_id": 3'),
    ]


def test_a_very_long_value_passes_the_quarantine(feed):
    name = 'x{"}\\' * 200_000
    _, rows, bad = feed({"a.json": (json.dumps([{"first_name": name, "hire_date": "soon", "employee_id": 1}]), 0)})
    assert rows[0].first_name == name and rows[0].hire_date is None
    assert [(r.record_no, r.column_name, r.raw_value) for r in bad] == [(0, "hire_date", "soon")]


def test_bad_values_beside_nested_objects_are_quarantined(spark):
    # Made-up records whose inner objects repeat a field's name and whose texts hold braces.
    text = """[{"home": {"salary": 5, "more": {"x": "}"}}, "tags": [{"salary": 6}], "salary": -20025560.123},
               {"note": "a{", "hire_date": "soon", "home": {"hire_date": "never"}}, {"salary": 1e99}]"""
    texts = spark.createDataFrame([("/in/landing/a.json", text)], "source_file string, value string")
    bad = bronze.quarantine_rows(texts, {"salary": "DECIMAL(8,2)", "hire_date": "DATE"}, "/in/landing")
    assert sorted((r.record_no, r.column_name, r.raw_value) for r in bad.collect()) == [
        (0, "salary", "-20025560.123"), (1, "hire_date", "soon"), (2, "salary", "1e99"),
    ]


def test_late_departments_are_backfilled_once(spark, tmp_path):
    paths = pipeline.FeedPaths(landing=f"{tmp_path}/landing", root=f"{tmp_path}/warehouse")
    os.makedirs(paths.landing)
    # Made-up records: a repeated one, one without an id, one whose department never comes.
    people = [(1, 7), (2, 8), (2, 8), (None, 8), (3, 9), (4, None)]
    with open(f"{paths.landing}/a.json", "w") as out:
        json.dump([{"employee_id": e, "job_id": 1, "department_id": d, "salary": 10} for e, d in people], out)
    jobs = spark.createDataFrame([(1,)], "job_key long")
    departments = spark.createDataFrame([(7, 5), (8, 5), (8, 5)], "department_key long, location_key long")
    locations = spark.createDataFrame([(5,)], "location_key long")
    pipeline.run_bronze(spark, paths)
    pipeline.run_silver(spark, paths, jobs, departments.where("department_key = 7"), locations)
    assert [r.employee_key for r in pipeline.read_silver(spark, paths).collect()] == [1]
    for _ in range(2):
        pipeline.backfill_silver(spark, paths, jobs, departments, locations)
        rows = pipeline.read_silver(spark, paths, backfilled=True).collect()
        found = sorted((r.department_key, r.employee_key or 0, r.backfilled) for r in rows)
        assert found == [(7, 1, False), *[(8, 0, True)] * 2, *[(8, 2, True)] * 4]


def test_a_backlog_is_stored_in_batches(spark, tmp_path):
    os.makedirs(f"{tmp_path}/landing")
    for i in range(5):
        with open(f"{tmp_path}/landing/{i}.json", "w") as out:
            out.write(f'[{{"employee_id": {i}}}]')
    bronze.store_texts(spark, f"{tmp_path}/landing", f"{tmp_path}/texts", f"{tmp_path}/log", run=1, batch_files=2)
    assert len(os.listdir(f"{tmp_path}/log/commits")) >= 2 * 3  # each commit with its checksum file
    assert spark.read.parquet(f"{tmp_path}/texts").count() == 5
