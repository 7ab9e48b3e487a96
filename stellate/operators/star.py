"""Joins and fact assembly over the staff star schema.

The fact is one row per matching combination of an employee, a job, a
department and the department's location (inner joins: NULL or unmatched
keys drop the row, repeated dimension rows multiply it).  The same builder
serves batch and streaming, so it never triggers an action on the fact side.

Join strategy: dimensions are pruned to the columns the fact carries and
snowflaked first (department -> location), so the large employee side passes
through one chain of hash joins.  A dimension is broadcast only after its
measured rows and bytes prove it small; otherwise the join shuffles both sides and
keys holding more than ``HOT_KEY_ROWS`` rows (one department may hold a third
of all employees) are salted over ``SALT_BUCKETS`` tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension that we ship whole to every executor, in rows and in bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20
FIXED_BYTES = 16  # of a number, date or flag and its share of the row's frame


def fits_broadcast(df: DataFrame, max_rows: float = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``BROADCAST_BYTE_LIMIT`` bytes.

    One aggregate: every task sends a single row.  Meant for stored tables
    and projections of them, which cost no more to read than to count.
    ``math.inf`` says that the frame is known to fit, so nothing is counted.
    """
    if max_rows == math.inf:
        return True
    texts = [c for c, kind in df.dtypes if kind in ("string", "binary")]
    length = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(length.cast("bigint"))).first()
    return rows <= max_rows and rows * FIXED_BYTES * len(df.columns) + (size or 0) <= BROADCAST_BYTE_LIMIT


def bounded_broadcast(df: DataFrame, max_rows: float | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably fits; see ``fits_broadcast``.

    ``None`` disables the check and leaves the choice to the planner, which
    suits frames that are costly to compute.
    """
    if max_rows is None or df.isStreaming:
        return df
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# A key with more rows than this on the large side of a shuffle join is
# salted: its rows are spread over SALT_BUCKETS tasks.
HOT_KEY_ROWS = 5_000_000
SALT_BUCKETS = 64


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Shuffle join that spreads hot keys of ``big`` over ``buckets`` tasks.

    Hot keys are found with a partial aggregate of ``big`` by ``key``
    (one partial row per key per task).  Their rows on the big side get a
    bucket by a hash of the whole row, which a repeated task gives again;
    the matching rows on the small side are replicated once
    per bucket; other keys use bucket 0.  The join on (key, bucket) gives
    exactly the rows of the plain join.  ``how`` is 'inner', 'left',
    'left_semi' or 'left_anti' (the big side is the left side).
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    buckets = SALT_BUCKETS if buckets is None else buckets
    hot = (
        big.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where((F.col("__rows") > hot_rows) & F.col(key).isNotNull())
        .select(key, F.lit(True).alias("__hot"))
    )
    by_row = F.pmod(F.xxhash64(*big.columns), F.lit(buckets)).cast("int")
    spread = F.coalesce("__hot", F.col(key).isNull())  # rows without a key match nothing wherever they are
    salted_big = (
        big.join(hot, key, "left")
        .withColumn("__bucket", F.when(spread, by_row).otherwise(F.lit(0)))
        .drop("__hot")
    )
    salted_small = (
        small.join(hot, key, "left")
        .withColumn(
            "__bucket",
            F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("__hot")
    )
    return salted_big.join(salted_small, [key, "__bucket"], how).drop("__bucket")


def join_dimension(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: float | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large frame to a dimension: broadcast when provably small, else a salted shuffle join."""
    if broadcast_rows is None or big.isStreaming:
        return big.join(bounded_broadcast(dim, broadcast_rows), key, how)
    if fits_broadcast(dim, broadcast_rows):
        return big.join(F.broadcast(dim), key, how)
    return skew_join(big, dim, key, how)


def join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared column names; the key appears once and NULLs match nothing.

    Spark moves the key columns to the front; the left side's column order
    follows, then the right side's.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right, keys, how)


def join_on(
    left: DataFrame,
    right: DataFrame,
    left_alias: str,
    right_alias: str,
    pairs: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join two aliased frames that may share non-key column names."""
    cond: Column | None = None
    for lcol, rcol in pairs:
        term = F.col(f"{left_alias}.{lcol}") == F.col(f"{right_alias}.{rcol}")
        cond = term if cond is None else cond & term
    return left.alias(left_alias).join(right.alias(right_alias), cond, how)


NARROW_COLUMNS = (
    "fact_key",
    "employee_key",
    "job_key",
    "department_key",
    "location_key",
    "hire_date",
    "salary",
)
WIDE_COLUMNS = (
    "employee_key",
    "job_key",
    "job_title",
    "department_key",
    "department_name",
    "location_key",
    "hire_date",
    "salary",
)


def department_locations(
    dim_departments: DataFrame,
    dim_locations: DataFrame,
    carry_departments: Sequence[str] = (),
    carry_locations: Sequence[str] = (),
    broadcast_rows: float | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The department -> location hop of the snowflake, joined once up front.

    With locations small enough to broadcast the hop is a map-side join.
    Repeated departments and locations multiply, so the result can be much
    larger than either; it is measured itself before it is broadcast.
    """
    deps = dim_departments.select("department_key", "location_key", *carry_departments)
    locs = dim_locations.select("location_key", *carry_locations)
    return deps.join(bounded_broadcast(locs, broadcast_rows), "location_key", "inner")


def broadcast_limit(dim_jobs: DataFrame, dim_departments: DataFrame, dim_locations: DataFrame) -> float:
    """The ``broadcast_rows`` for many joins to the same dimensions: ``math.inf`` if all of them fit, measured here once."""
    places = department_locations(dim_departments, dim_locations)
    fit = all(fits_broadcast(d) for d in (dim_jobs, dim_departments, dim_locations, places))
    return math.inf if fit else BROADCAST_ROW_LIMIT


def build_fact(
    dim_employees: DataFrame,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
    columns: Sequence[str] = NARROW_COLUMNS,
    broadcast_rows: float | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Assemble the employee fact from conformed dimensions.

    ``columns`` picks the output: ``NARROW_COLUMNS`` (keys, hire date,
    salary, with ``fact_key`` = ``employee_key``) or ``WIDE_COLUMNS`` (job
    title and department name beside the keys).  Any column of the four
    inputs may be carried by naming it.
    """
    wanted = [c for c in columns if c != "fact_key"]
    job_carry = [c for c in wanted if c in dim_jobs.columns and c != "job_key"]
    dep_carry = [
        c for c in wanted if c in dim_departments.columns and c not in ("department_key", "location_key")
    ]
    loc_carry = [c for c in wanted if c in dim_locations.columns and c != "location_key"]
    emp_cols = [
        c
        for c in dict.fromkeys(["employee_key", "job_key", "department_key", *wanted])
        if c in dim_employees.columns and c not in job_carry + dep_carry + loc_carry + ["location_key"]
    ]

    employees = dim_employees.select(*emp_cols)
    jobs = dim_jobs.select("job_key", *job_carry)
    places = department_locations(dim_departments, dim_locations, dep_carry, loc_carry, broadcast_rows)
    with_jobs = join_dimension(employees, jobs, "job_key", "inner", broadcast_rows)
    joined = join_dimension(with_jobs, places, "department_key", "inner", broadcast_rows)
    out = []
    for c in columns:
        if c == "fact_key":
            out.append(F.col("employee_key").alias("fact_key"))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def star_partials(
    dim_employees: DataFrame,
    dim_jobs: DataFrame,
    dim_departments: DataFrame,
    dim_locations: DataFrame,
    carry_jobs: Sequence[str] = (),
    carry_departments: Sequence[str] = (),
    carry_locations: Sequence[str] = (),
    broadcast_rows: float | None = BROADCAST_ROW_LIMIT,
    employee_groups: Sequence[str | Column] = (),
) -> DataFrame:
    """Fact totals ``rows``, ``n`` (non-NULL salaries) and ``s`` (exact salary sum),
    joined to the dimension attributes a report groups by.

    ``employee_groups`` adds employee-side grouping columns (names or
    aliased expressions, e.g. the hire year) that the totals keep.

    Grouping these totals by any carried attribute gives the same counts and
    means as grouping the row-level fact.  Two plans give the same totals:

    - dimensions small enough to broadcast: every employee row is joined
      map-side and carries its own totals (1, 0 or 1, salary), so the
      report's aggregate combines them inside each task before its one
      small shuffle;
    - otherwise employees are first summed per (job_key, department_key), a
      map-side partial aggregate, so no hot department overloads a task and
      the shuffle joins move totals instead of employees.  The joins then
      replicate each total once per matching dimension row, exactly as the
      row-level fact multiplies.
    """
    employees = dim_employees.where(F.col("job_key").isNotNull() & F.col("department_key").isNotNull())
    jobs = dim_jobs.select("job_key", *carry_jobs)
    places = department_locations(dim_departments, dim_locations, carry_departments, carry_locations, broadcast_rows)
    small = (
        broadcast_rows is not None
        and not employees.isStreaming
        and fits_broadcast(jobs, broadcast_rows)
        and fits_broadcast(places, broadcast_rows)
    )
    groups = [F.col(g) if isinstance(g, str) else g for g in employee_groups]
    if small:
        rows = employees.select(
            "job_key",
            "department_key",
            *groups,
            F.lit(1).cast("bigint").alias("rows"),
            F.col("salary").isNotNull().cast("bigint").alias("n"),
            F.col("salary").cast("decimal(38,2)").alias("s"),
        )
        return rows.join(F.broadcast(jobs), "job_key", "inner").join(F.broadcast(places), "department_key", "inner")
    partial = employees.groupBy("job_key", "department_key", *groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary").alias("n"),
        F.sum(F.col("salary").cast("decimal(38,2)")).alias("s"),
    )
    with_jobs = join_dimension(partial, jobs, "job_key", "inner", broadcast_rows)
    return join_dimension(with_jobs, places, "department_key", "inner", broadcast_rows)
