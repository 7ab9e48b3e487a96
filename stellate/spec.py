"""Declarative table specs: columns, types, keys, column rules and references.

Spark's file tables enforce none of a relational schema's constraints, so the
constraints live here and the integrity operators turn them into Spark jobs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # Spark SQL type name
    nullable: bool = True
    max_length: int | None = None  # characters, for strings


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str
    cascades: bool = True  # ON DELETE / ON UPDATE CASCADE


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        """NOT NULL columns other than the key (the key check covers the key)."""
        return [c.name for c in self.columns if not c.nullable and c.name != self.key]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.dtype), True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


def spark_type(sql_name: str) -> T.DataType:
    """Spark type for the few SQL type names the specs use."""
    simple = {
        "BIGINT": T.LongType(),
        "INT": T.IntegerType(),
        "STRING": T.StringType(),
        "DATE": T.DateType(),
        "DOUBLE": T.DoubleType(),
        "TIMESTAMP": T.TimestampType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
        "BOOLEAN": T.BooleanType(),
    }
    if sql_name in simple:
        return simple[sql_name]
    match = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", sql_name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    raise ValueError(f"unsupported type name {sql_name!r}")


def _c(name, dtype, nullable=True, max_length=None):
    return Column(name, dtype, nullable, max_length)


# The human-resources source schema: declared NOT NULL columns, VARCHAR/CHAR
# lengths and foreign keys.  Ids are BIGINT so that keys of any size fit.
REGIONS = TableSpec(
    "regions",
    (_c("region_id", "BIGINT", False), _c("region_name", "STRING", True, 25)),
    key="region_id",
)
COUNTRIES = TableSpec(
    "countries",
    (
        _c("country_id", "STRING", False, 2),
        _c("country_name", "STRING", True, 40),
        _c("region_id", "BIGINT", False),
    ),
    key="country_id",
    references=(Reference("region_id", "regions", "region_id"),),
)
LOCATIONS = TableSpec(
    "locations",
    (
        _c("location_id", "BIGINT", False),
        _c("street_address", "STRING", True, 40),
        _c("postal_code", "STRING", True, 12),
        _c("city", "STRING", False, 30),
        _c("state_province", "STRING", True, 25),
        _c("country_id", "STRING", False, 2),
    ),
    key="location_id",
    references=(Reference("country_id", "countries", "country_id"),),
)
JOBS = TableSpec(
    "jobs",
    (
        _c("job_id", "BIGINT", False),
        _c("job_title", "STRING", False, 35),
        _c("min_salary", "DECIMAL(8,2)"),
        _c("max_salary", "DECIMAL(8,2)"),
    ),
    key="job_id",
)
DEPARTMENTS = TableSpec(
    "departments",
    (
        _c("department_id", "BIGINT", False),
        _c("department_name", "STRING", False, 30),
        _c("location_id", "BIGINT"),
    ),
    key="department_id",
    references=(Reference("location_id", "locations", "location_id"),),
)
EMPLOYEES = TableSpec(
    "employees",
    (
        _c("employee_id", "BIGINT", False),
        _c("first_name", "STRING", True, 20),
        _c("last_name", "STRING", False, 25),
        _c("email", "STRING", False, 100),
        _c("phone_number", "STRING", True, 20),
        _c("hire_date", "DATE", False),
        _c("job_id", "BIGINT", False),
        _c("salary", "DECIMAL(8,2)", False),
        _c("manager_id", "BIGINT"),
        _c("department_id", "BIGINT"),
    ),
    key="employee_id",
    references=(
        Reference("job_id", "jobs", "job_id"),
        Reference("department_id", "departments", "department_id"),
        Reference("manager_id", "employees", "employee_id", cascades=False),
    ),
)
DEPENDENTS = TableSpec(
    "dependents",
    (
        _c("dependent_id", "BIGINT", False),
        _c("first_name", "STRING", False, 50),
        _c("last_name", "STRING", False, 50),
        _c("relationship", "STRING", False, 25),
        _c("employee_id", "BIGINT", False),
    ),
    key="dependent_id",
    references=(Reference("employee_id", "employees", "employee_id"),),
)

# Parents before children, the order a constrained load must follow.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    REGIONS,
    COUNTRIES,
    LOCATIONS,
    JOBS,
    DEPARTMENTS,
    EMPLOYEES,
    DEPENDENTS,
)
SOURCE_BY_NAME = {t.name: t for t in SOURCE_TABLES}
