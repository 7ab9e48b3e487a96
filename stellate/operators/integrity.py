"""Key, column and reference rules as Spark jobs.

File tables enforce no constraints, so each rule is a query that returns its
violations as a DataFrame.  Checks aggregate before they join: a reference
check first counts child rows per referenced value (a map-side partial
aggregate, so a hot value costs one row per task), then anti-joins those
distinct values against the parent's keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators.star import join_dimension
from stellate.session import scratch_root
from stellate.spec import TableSpec


def _cols(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_primary_key(df: DataFrame, key: str | Sequence[str], count_alias: str = "occurrences") -> DataFrame:
    """Key values that are NULL (in any part) or occur more than once, with their counts.

    All rows with a NULL key part and equal non-NULL parts form one group.
    """
    keys = _cols(key)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias))
    return counted.where((F.col(count_alias) > 1) | any_null(keys))


def key_health(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, rows with a NULL key, distinct non-NULL keys occurring more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("c") > 1), F.lit(1))).cast("bigint").alias("repeated_keys"),
    )


def column_rule_checks(spec: TableSpec, df: DataFrame) -> list[Column]:
    """One nullable ``struct(column_name, rule)`` per rule; non-NULL when broken."""
    checks = []
    for c in spec.required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule"))))
    for c, n in spec.lengths.items():
        if c in df.columns:
            checks.append(
                F.when(
                    F.char_length(F.col(c)) > n,
                    F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")),
                )
            )
    for col in spec.columns:
        if col.dtype.startswith("DECIMAL") and col.name in df.columns:
            checks.append(
                F.when(
                    F.col(col.name).isNotNull() & F.expr(f"try_cast({col.name} AS {col.dtype})").isNull(),
                    F.struct(F.lit(col.name).alias("column_name"), F.lit("overflow").alias("rule")),
                )
            )
    return checks


def check_columns(df: DataFrame, spec: TableSpec, id_column: str | None = None) -> DataFrame:
    """One row per (row, broken rule): required values, declared lengths, decimal fit.

    A single pass: every rule is a conditional struct, the non-NULL ones are
    exploded.  NULL strings are never too long.
    """
    checks = column_rule_checks(spec, df)
    id_column = id_column or spec.key
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(F.col(id_column), F.explode(broken).alias("v")).select(
        id_column, F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")
    )


def rows_breaking_columns(df: DataFrame, spec: TableSpec) -> Column:
    """Boolean: the row breaks at least one column rule."""
    cond = F.lit(False)
    for check in column_rule_checks(spec, df):
        cond = cond | check.isNotNull()
    return cond


def check_foreign_key(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    count_alias: str = "child_rows",
) -> DataFrame:
    """Non-NULL child references with no parent, with the number of child rows holding each."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias(count_alias))
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(fk)).distinct()
    return per_value.join(parents, fk, "left_anti")


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """The child rows themselves (repeats kept) whose non-NULL reference has no parent.

    Orphan values are found on aggregated data first; the rows are then
    picked with a semi-join against that (usually small) set.
    """
    values = check_foreign_key(child, fk, parent, pk).select(fk)
    return child.join(values, fk, "left_semi")


def self_reference_orphans(df: DataFrame, key: str, ref: str) -> DataFrame:
    """Rows whose non-NULL ``ref`` equals no non-NULL ``key`` of the same table."""
    return orphan_rows(df, ref, df, key)


def removal_blockers(df: DataFrame, removed: Column, key: str, ref: str) -> DataFrame:
    """Rows outside the removal set whose ``ref`` points at a removed key.

    ``removed`` is a boolean condition selecting the rows to remove; only
    their non-NULL keys count as removed.  A non-empty result means the
    removal would break a non-cascading reference.
    """
    removed_keys = df.where(removed & F.col(key).isNotNull()).select(F.col(key).alias(ref)).distinct()
    remaining = df.where(~F.coalesce(removed, F.lit(False)))
    return remaining.join(removed_keys, ref, "left_semi")


def mark_removed(df: DataFrame, column: str, removed_values: DataFrame, flag: str = "removed") -> DataFrame:
    """Add boolean ``flag``: the row's ``column`` is among ``removed_values`` (NULL is never removed)."""
    marks = removed_values.select(F.col(removed_values.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
    return join_dimension(df, marks, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rekey(df: DataFrame, column: str, mapping: DataFrame, new_column: str | None = None) -> DataFrame:
    """Replace ``column`` by the mapped key where ``mapping(old_key, new_key)`` has one.

    Unmapped values (orphans) and NULLs stay as they are.  With
    ``new_column`` the old column is kept and the result added beside it.
    """
    m = mapping.select(F.col("old_key").alias(column), F.col("new_key").alias("__new"), F.lit(True).alias("__old"))
    joined = join_dimension(df, m.distinct(), column, "left")
    target = new_column or column
    replaced = F.when(F.col("__old").isNotNull(), F.col("__new")).otherwise(F.col(column))
    out = [F.col(c) for c in df.columns if new_column or c != column]
    if new_column:
        return joined.select(*out, replaced.alias(target))
    return joined.select(*[replaced.alias(c) if c == column else F.col(c) for c in df.columns])


def assign_surrogate_keys(df: DataFrame, key: str, start: int = 1, supplied_flag: str = "supplied") -> DataFrame:
    """Keep supplied keys; give rows without one the next consecutive keys.

    New keys run from ``max(start, highest key + 1)`` without gaps.  Rows to
    number are checkpointed with their position inside their partition, the
    per-partition counts (one row per partition) become running offsets, and
    every row gets ``base + offset[partition] + position``.  No global window
    or single-task sort is needed, and which keys are handed out does not
    depend on how the data is partitioned.
    """
    scratch_root(df.sparkSession)
    highest = df.agg(F.max(key)).first()[0]
    base = max(start, (highest + 1) if highest is not None else start)
    supplied = df.where(F.col(key).isNotNull()).withColumn(supplied_flag, F.lit(True))
    missing = (
        df.where(F.col(key).isNull())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    shift = F.lit(1 << 33)
    located = missing.withColumn("__part", F.floor(F.col("__pos") / shift).cast("bigint")).withColumn(
        "__index", F.col("__pos") - F.col("__part") * shift
    )
    counts = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so one ordered window is cheap.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).fillna(0, subset=["__before"])
    numbered = located.join(F.broadcast(offsets), "__part").withColumn(
        key, (F.lit(base) + F.col("__before") + F.col("__index")).cast("bigint")
    )
    new_rows = numbered.select(*df.columns).withColumn(supplied_flag, F.lit(False))
    return supplied.unionByName(new_rows)


# The cascading references of the staff schema, parents first:
# (child table, child column, parent table, parent key).
CASCADE_CHAIN = (
    ("locations", "country_id", "countries", "country_id"),
    ("departments", "location_id", "locations", "location_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("dependents", "employee_id", "employees", "employee_id"),
)


def cascade_delete(
    tables: dict[str, DataFrame],
    removed: Column,
    root: str = "countries",
    chain=CASCADE_CHAIN,
    self_reference: tuple[str, str, str] = ("employees", "employee_id", "manager_id"),
) -> tuple[dict[str, DataFrame], bool]:
    """Mark the rows an ``ON DELETE CASCADE`` removal takes, and whether it is refused.

    ``removed`` selects the root rows.  Each child row is removed when its
    reference equals the key of a removed parent row (NULL never does).
    Removed keys of each level are checkpointed once, so each level's join
    reads a small settled set.  The removal is refused when a surviving row
    still points at a removed row through the non-cascading self-reference.
    Returns every table with a boolean ``removed`` column, and the refusal.
    """
    scratch_root(tables[root].sparkSession)
    marked = {root: tables[root].withColumn("removed", F.coalesce(removed, F.lit(False)))}
    for child, fk, parent, pk in chain:
        gone = (
            marked[parent].where(F.col("removed") & F.col(pk).isNotNull()).select(pk).distinct().checkpoint()
        )
        marked[child] = mark_removed(tables[child], fk, gone)
    table, key, ref = self_reference
    gone_keys = marked[table].where(F.col("removed") & F.col(key).isNotNull()).select(F.col(key).alias(ref)).distinct()
    blockers = marked[table].where(~F.col("removed")).join(gone_keys, ref, "left_semi")
    return marked, not blockers.isEmpty()
