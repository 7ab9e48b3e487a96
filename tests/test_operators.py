"""Small operators on invented rows: projection, joins, grouping, ordering, JDBC gates."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stellate.operators import conform, report, star

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_select_columns_reorders_aliases_and_reuses(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "employee_id BIGINT, name STRING, salary DOUBLE")
    out = conform.select_columns(df, ["name", ("employee_id", "employee_key"), ("employee_id", "fact_key")])
    assert out.columns == ["name", "employee_key", "fact_key"]
    assert tuple(out.first()) == ("a", 1, 1)


def test_rename_keys_only_touches_id_columns(spark):
    df = spark.createDataFrame([(1, 2, "x")], "job_id BIGINT, paid BIGINT, valid STRING")
    assert conform.rename_keys(df).columns == ["job_key", "paid", "valid"]


def test_join_using_and_join_on(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k BIGINT, name STRING")
    b = spark.createDataFrame([(1, "p"), (None, "q")], "k BIGINT, name STRING")
    assert star.join_using(a, b.withColumnRenamed("name", "other"), "k").collect() == [(1, "x", "p")]
    joined = star.join_on(a, b, "x", "y", [("k", "k")]).select("x.name", F.col("y.name").alias("b_name"))
    assert [tuple(r) for r in joined.collect()] == [("x", "p")]


def test_group_average_ignores_nulls_and_orders(spark):
    from decimal import Decimal

    rows = [("a", Decimal("1.00")), ("a", None), ("b", Decimal("4.00")), ("b", Decimal("5.00")), ("c", None)]
    df = spark.createDataFrame(rows, "g STRING, v DECIMAL(8,2)")
    out = report.order_by_measure(report.group_average(df, "g", "v", "avg_v"), "avg_v", ["g"]).collect()
    assert [(r.g, r.avg_v) for r in out] == [("b", 4.5), ("a", 1.0), ("c", None)]


def test_preview_limit_is_repeatable_with_order(spark):
    df = spark.range(100).withColumn("k", (F.col("id") * 7) % 100)
    first = [r.k for r in report.preview_limit(df.repartition(7), 5, [F.col("k")]).collect()]
    assert first == [0, 1, 2, 3, 4]


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    assert "BroadcastHashJoin" in _plan(spark.range(1000).join(star.bounded_broadcast(small, 10), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(spark.range(1000).join(star.bounded_broadcast(small, 9), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    from sql_rows import physical_plan

    return physical_plan(df)


@pytest.fixture()
def derby_url():
    return f"jdbc:derby:memory:ops_{uuid.uuid4().hex[:8]};create=true"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    # Invented rows: key 1 holds most of the big side; key 9 has no dimension row.
    big = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(2, 1), (2, 2), (9, 3), (None, 4)], "k BIGINT, v BIGINT"
    )
    dim = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two"), (3, "three")], "k BIGINT, name STRING")
    plain = sorted((tuple(r) for r in big.join(dim, "k", how).collect()), key=repr)
    salted = star.skew_join(big, dim, "k", how, hot_rows=50, buckets=8)
    assert sorted((tuple(r) for r in salted.collect()), key=repr) == plain


def test_fact_with_salted_joins_matches(spark, sf001):
    from sql_rows import duck_rows

    from stellate.plans import star as jobs

    specs = conform.FULL_DIMENSIONS
    src = {s.source: spark.read.parquet(f"{sf001}/{s.source}.parquet") for s in specs}
    d = conform.conform_all(src, specs)
    previous = (star.HOT_KEY_ROWS, star.BROADCAST_ROW_LIMIT)
    star.HOT_KEY_ROWS = 20
    try:
        fact = star.build_fact(
            d["dim_employees"], d["dim_jobs"], d["dim_departments"], d["dim_locations"], star.NARROW_COLUMNS,
            broadcast_rows=10,
        )
        got = sorted(tuple(r) for r in fact.collect())
    finally:
        star.HOT_KEY_ROWS = previous[0]
    want = sorted(duck_rows(sf001, jobs.FACT_NARROW_SQL))
    assert len(got) == len(want)
    assert [r[:5] for r in got] == [r[:5] for r in want]


def test_workdirs_live_under_the_configured_checkpoint_folder(spark):
    from stellate.session import new_workdir, scratch_root

    root = scratch_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_workdir(spark, "x"), new_workdir(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")
