"""Integrity jobs against SQL, and hierarchy / key laws against brute force."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sql_rows import assert_same_rows, duck_rows

from stellate.operators import hierarchy, integrity
from stellate.plans import integrity as jobs

CASES = [
    (jobs.primary_key_violations, jobs.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.column_rule_violations, jobs.COLUMN_RULE_VIOLATIONS_SQL),
    (jobs.foreign_key_orphans, jobs.FOREIGN_KEY_ORPHANS_SQL),
    (jobs.manager_orphans, jobs.MANAGER_ORPHANS_SQL),
    (jobs.manager_removal_blockers, jobs.MANAGER_REMOVAL_BLOCKERS_SQL),
    (jobs.order_line_key_check, jobs.ORDER_LINE_KEY_CHECK_SQL),
    (jobs.cascade_rekey_departments, jobs.CASCADE_REKEY_DEPARTMENTS_SQL),
    (jobs.cascade_delete_countries, jobs.CASCADE_DELETE_COUNTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, sql))


def test_order_line_key_repeats_at_sf001(spark, sf01):
    assert jobs.order_line_key_check(spark, sf01).count() == 11785


def _links(source_dir):
    e = pd.read_parquet(f"{source_dir}/employees.parquet", columns=["employee_id", "manager_id"])
    e = e[e.employee_id.notna()].drop_duplicates()
    return [(int(a), None if pd.isna(b) else int(b)) for a, b in e.itertuples(index=False)]


def _brute_depth(links):
    children = defaultdict(set)
    ids = set()
    roots = set()
    for c, p in links:
        ids.add(c)
        if p is None:
            roots.add(c)
        else:
            children[p].add(c)
    depth = {r: 0 for r in roots}
    q = deque(roots)
    while q:
        n = q.popleft()
        for ch in children[n]:
            if ch not in depth:
                depth[ch] = depth[n] + 1
                q.append(ch)
    return {i: depth.get(i) for i in ids}


def _brute_span(links):
    children = defaultdict(set)
    for c, p in links:
        if p is not None:
            children[p].add(c)
    out = {}
    for m in list(children):
        seen = set()
        stack = list(children[m])
        while stack:
            n = stack.pop()
            if n in seen:
                continue
            seen.add(n)
            stack.extend(children.get(n, ()))
        seen.discard(m)
        if seen:
            out[m] = (len(children[m] - {m}), len(seen))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reporting_depth_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.employee_id: r.depth for r in jobs.reporting_depth(spark, d).collect()}
    assert got == _brute_depth(_links(d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_indirect_reports_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.manager_id: (r.direct_reports, r.all_reports) for r in jobs.indirect_report_counts(spark, d).collect()}
    assert got == _brute_span(_links(d))


def test_hierarchy_with_cycle_and_self_link(spark):
    # Invented links: 1 is the top, 2 and 3 manage each other, 4 manages itself.
    rows = [(1, None), (2, 3), (3, 2), (4, 4), (5, 1), (6, 5), (6, 2), (7, 999)]
    links = hierarchy.hierarchy_links(
        spark.createDataFrame(rows, "employee_id BIGINT, manager_id BIGINT"), "employee_id", "manager_id"
    )
    depth = {r.id: r.depth for r in hierarchy.hierarchy_depth(links).collect()}
    assert depth == {1: 0, 5: 1, 6: 2, 2: None, 3: None, 4: None, 7: None}
    span = {r.manager_id: (r.direct_reports, r.all_reports) for r in hierarchy.span_of_control(links).collect()}
    assert span == _brute_span(rows)


def _spans(spark, rows):
    links = hierarchy.hierarchy_links(spark.createDataFrame(rows, "id BIGINT, boss BIGINT"), "id", "boss")
    return {r.manager_id: (r.direct_reports, r.all_reports) for r in hierarchy.span_of_control(links).collect()}


def test_spans_around_cycles(spark):
    rows = [(1, 2), (2, 3), (3, 1), (4, 2), (5, 4), (6, 4), (6, 5)]  # 6 has two managers below a cycle
    rows += [(10, 11), (11, 10)]  # nobody below
    rows += [(20, 21), (21, 20), (22, 20), (22, 21), (23, 22)]  # two managers of one cycle
    rows += [(30, 31), (31, 32), (32, 30), (31, 33), (33, None), (34, 30)]  # one of a cycle has a manager outside
    rows += [(40, 33), (40, 1), (41, 40)]  # below a cycle and a top manager
    assert _spans(spark, rows) == _brute_span(rows)


def test_spans_of_random_links(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(60)) for i in range(60)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(6)]
    assert _spans(spark, rows) == _brute_span(rows)


def test_a_long_chain_below_a_cycle_takes_few_rounds(spark, monkeypatch):
    written = []
    store = hierarchy._stored
    monkeypatch.setattr(hierarchy, "_stored", lambda df, label: written.append(label) or store(df, label))
    length = 2000
    spans = _spans(spark, [(1, 2), (2, 1)] + [(i, i - 1) for i in range(3, length + 1)])
    assert spans[1] == (1, length - 1) and spans[2] == (2, length - 1)
    assert all(spans[i] == (1, length - i) for i in range(3, length))
    assert len(written) < 45  # some three tables for each doubling


def test_chains_past_their_end_stay_spread_over_tasks(spark):
    ended = spark.range(1000, numPartitions=4).selectExpr(
        "id", "CAST(NULL AS BIGINT) AS up", "id AS least", "1L AS size", "true AS done"
    )
    going_on = spark.sql("SELECT 1000L AS id, 7L AS up, 1000L AS least, 1L AS size, false AS done")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # join as large tables do
    try:
        found = hierarchy._look_up(ended.unionByName(going_on))
        followed = found.where("id = 1000").select("up", "next", "up_least", "up_done").collect()
        tasks = found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [tuple(row) for row in followed] == [(7, None, 7, True)]
    assert tasks[0] == 1001 and tasks[1] < 500


def test_surrogate_keys_fill_gaplessly_and_ignore_partitioning(spark):
    rows = [(5, "a"), (None, "b"), (9, "c"), (None, "d"), (None, "e"), (9, "f")]
    df = spark.createDataFrame(rows, "employee_id BIGINT, email STRING")
    for parts in (1, 3, 6):
        out = integrity.assign_surrogate_keys(df.repartition(parts), "employee_id", start=1).collect()
        new = sorted(r.employee_id for r in out if not r.supplied)
        assert new == [10, 11, 12]
        assert sorted(r.employee_id for r in out if r.supplied) == [5, 9, 9]
    out = integrity.assign_surrogate_keys(df, "employee_id", start=100).collect()
    assert sorted(r.employee_id for r in out if not r.supplied) == [100, 101, 102]


def test_surrogate_keys_on_table(spark, sf001):
    out = jobs.surrogate_key_assignment(spark, sf001).toPandas()
    src = pd.read_parquet(f"{sf001}/employees.parquet")
    m = int(src.employee_id.isna().sum())
    h = int(src.employee_id.max())
    assert len(out) == len(src)
    assert sorted(out[~out.supplied].employee_id) == list(range(max(1, h + 1), max(1, h + 1) + m))


def test_column_rules_on_invented_rows(spark):
    from stellate.spec import EMPLOYEES

    cols = EMPLOYEES.column_names
    # Invented rows: one clean, one with a missing email and an over-long first name.
    good = (1, "Ann", "Lee", "a@x", None, None, 1, None, None, None)
    bad = (2, "A" * 21, "Lee", None, "1" * 20, None, 1, None, None, None)
    df = spark.createDataFrame([good, bad], ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "BIGINT", "STRING", "STRING", "STRING", "STRING", "DATE", "BIGINT", "DECIMAL(8,2)", "BIGINT", "BIGINT"])))
    got = sorted(tuple(r) for r in integrity.check_columns(df, EMPLOYEES, "employee_id").collect())
    assert (2, "first_name", "too_long") in got and (2, "email", "required") in got
    assert (2, "phone_number", "too_long") not in got
    assert all(r[0] in (1, 2) for r in got)


def _cascade_tables(spark, manager_of_survivor):
    # Invented rows: region 1 holds country AA; its location 10 hosts department 100,
    # whose employees 1000 and 1001 have one dependent; everything else survives.
    return {
        "countries": spark.createDataFrame([("AA", 1), ("BB", 2)], "country_id STRING, region_id BIGINT"),
        "locations": spark.createDataFrame([(10, "AA"), (11, "BB"), (12, "aa")], "location_id BIGINT, country_id STRING"),
        "departments": spark.createDataFrame(
            [(100, 10), (101, 11), (102, None)], "department_id BIGINT, location_id BIGINT"
        ),
        "employees": spark.createDataFrame(
            [(1000, 100, None), (1001, 100, 1000), (2000, 101, manager_of_survivor), (2001, None, None)],
            "employee_id BIGINT, department_id BIGINT, manager_id BIGINT",
        ),
        "dependents": spark.createDataFrame([(1, 1001), (2, 2000)], "dependent_id BIGINT, employee_id BIGINT"),
    }


def test_cascade_delete_marks_descendants(spark):
    from pyspark.sql import functions as F

    tables = _cascade_tables(spark, manager_of_survivor=2001)
    marked, refused = integrity.cascade_delete(tables, F.col("region_id") == 1)
    assert not refused
    keys = {"countries": "country_id", "locations": "location_id", "departments": "department_id",
            "employees": "employee_id", "dependents": "dependent_id"}
    removed = {n: sorted(r[0] for r in df.where("removed").select(keys[n]).collect()) for n, df in marked.items()}
    assert removed == {
        "countries": ["AA"],
        "locations": [10],
        "departments": [100],
        "employees": [1000, 1001],
        "dependents": [1],
    }


def test_cascade_delete_refused_by_surviving_report(spark):
    from pyspark.sql import functions as F

    tables = _cascade_tables(spark, manager_of_survivor=1000)
    _, refused = integrity.cascade_delete(tables, F.col("region_id") == 1)
    assert refused


def test_cascade_delete_job_writes_survivors(spark, tmp_path):
    for name, df in _cascade_tables(spark, manager_of_survivor=2001).items():
        df.write.parquet(str(tmp_path / "src" / f"{name}.parquet"))
    staging = str(tmp_path / "staged")
    out = {r.table_name: (r.removed_rows, r.kept_rows, r.refused) for r in jobs.cascade_delete_countries(spark, str(tmp_path / "src"), staging=staging).collect()}
    assert out["employees"] == (2, 2, False)
    assert spark.read.parquet(f"{staging}/employees").count() == 2
    assert sorted(r.location_id for r in spark.read.parquet(f"{staging}/locations").collect()) == [11, 12]
