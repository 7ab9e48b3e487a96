"""Conforming source tables into dimensions: rename, drop, select.

A dimension is one ``select`` over its source: columns kept, ``*_id`` keys
renamed ``*_key``, values and types unchanged.  Every function here is a
narrow projection, so it adds no shuffle and stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_name(column: str, suffix_from: str = "_id", suffix_to: str = "_key") -> str:
    """``employee_id`` -> ``employee_key``; other names pass through."""
    if column.endswith(suffix_from):
        return column[: -len(suffix_from)] + suffix_to
    return column


def rename_keys(df: DataFrame, suffix_from: str = "_id", suffix_to: str = "_key") -> DataFrame:
    """Rename every ``*_id`` column to ``*_key``; values are unchanged."""
    mapping = {c: key_name(c, suffix_from, suffix_to) for c in df.columns}
    mapping = {a: b for a, b in mapping.items() if a != b}
    return df.withColumnsRenamed(mapping) if mapping else df


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising on a name the frame does not have.

    Spark's own ``drop`` silently ignores unknown names, which would hide a
    misspelt column in a dimension spec.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns {missing}; frame has {df.columns}")
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Select, reorder and alias: each entry is a name or ``(source, alias)``.

    One source column may feed several outputs.
    """
    exprs = []
    for entry in columns:
        if isinstance(entry, tuple):
            source, alias = entry
            exprs.append(F.col(source).alias(alias))
        else:
            exprs.append(F.col(entry))
    return df.select(*exprs)


@dataclass(frozen=True)
class DimensionSpec:
    """How a source table becomes a dimension.

    ``drop`` removes columns (unknown names are an error); ``keep`` instead
    lists the source columns to keep, in order.  Remaining ``*_id`` columns
    are renamed ``*_key``; ``casts`` maps output columns to SQL types.
    """

    name: str
    source: str
    drop: tuple[str, ...] = ()
    keep: tuple[str, ...] | None = None
    casts: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> str:
        return key_name(self.keep[0]) if self.keep else ""


def build_dimension(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Conform ``df`` into the dimension ``spec`` describes, in one projection."""
    if spec.keep is not None:
        missing = [c for c in spec.keep if c not in df.columns]
        if missing:
            raise KeyError(f"{spec.name}: unknown columns {missing}")
        df = df.select(*spec.keep)
    if spec.drop:
        df = drop_columns(df, *spec.drop)
    df = rename_keys(df)
    if spec.casts:
        casts = dict(spec.casts)
        df = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    return df


# The dimensions of the staff warehouse.  Full forms keep every source
# column; slim forms drop names, contact details, manager and most of the
# address.
DIM_EMPLOYEES_FULL = DimensionSpec("dim_employees", "employees")
DIM_EMPLOYEES_SLIM = DimensionSpec(
    "dim_employees",
    "employees",
    drop=("first_name", "last_name", "email", "phone_number", "manager_id"),
)
DIM_JOBS = DimensionSpec("dim_jobs", "jobs")
DIM_DEPARTMENTS = DimensionSpec("dim_departments", "departments")
DIM_LOCATIONS_FULL = DimensionSpec("dim_locations", "locations")
DIM_LOCATIONS_SLIM = DimensionSpec(
    "dim_locations", "locations", drop=("street_address", "postal_code", "city", "country_id")
)

FULL_DIMENSIONS = (DIM_EMPLOYEES_FULL, DIM_JOBS, DIM_DEPARTMENTS, DIM_LOCATIONS_FULL)
SLIM_DIMENSIONS = (DIM_EMPLOYEES_SLIM, DIM_JOBS, DIM_DEPARTMENTS, DIM_LOCATIONS_SLIM)


def conform_all(sources: dict[str, DataFrame], specs: Iterable[DimensionSpec]) -> dict[str, DataFrame]:
    """Build each dimension from its source frame; keyed by dimension name."""
    return {s.name: build_dimension(sources[s.source], s) for s in specs}
