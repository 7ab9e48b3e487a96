"""The current employee table and its salary report, kept up to date by the feed.

Every batch of feed records replaces the rows of the employees it names. The
report's totals per department are corrected by the difference that makes: what
the old rows had added is taken off, what the new ones add is put on. Table and
totals are committed together, so a batch that is repeated after a failure
changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import report, star
from stellate.session import together
from stellate.sinks.files import write_parquet
from stellate.sinks.versioned import KeyedTable, VersionedTables, WholeTable
from stellate.streaming.feed import ARRIVAL, FEED_FIELDS, FEED_HINTS, latest_records

PAID = ("job_id", "department_id", "salary")
TOTALS = "department_key BIGINT, rows BIGINT, n BIGINT, s DECIMAL(38,2)"


class LiveStaff:
    """Employees and salary totals under ``root``, over static job, department and location dimensions."""

    def __init__(self, spark: SparkSession, root: str, dims: Mapping[str, DataFrame], buckets: int = 64):
        self.spark, self.dims = spark, dims
        self.tables = VersionedTables(spark, root)
        fields = FEED_HINTS | ARRIVAL
        schema = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in fields.items())).schema
        self.table = KeyedTable(self.tables, "employees", "employee_id", schema, buckets)
        self.totals = WholeTable(self.tables, "department_totals", TOTALS)

    @cached_property
    def broadcast_rows(self) -> float:
        """Measured once, since the dimensions never change."""
        return star.broadcast_limit(*(self.dims[f"dim_{d}"] for d in ("jobs", "departments", "locations")))

    def start(self, employees: DataFrame) -> None:
        """Take the employees known before the feed; a second call changes nothing."""
        if self.tables.folders():
            return
        arrival = [F.lit(None).cast(t).alias(c) for c, t in ARRIVAL.items()]
        rows = employees.select(*(F.col(c).cast(FEED_HINTS[c]).alias(c) for c in FEED_FIELDS), *arrival)
        totals = self._totals(rows.withColumn("sign", F.lit(1)))
        self.tables.commit(self.table.write(rows) | self.totals.write(totals))

    def _totals(self, employees: DataFrame) -> DataFrame:
        """Fact rows, salaries and their sum per department, each times the employee row's ``sign``."""
        keyed = employees.select("salary", "sign", *(F.col(f"{c}_id").alias(f"{c}_key") for c in ("job", "department")))
        dims = (self.dims[f"dim_{d}"] for d in ("jobs", "departments", "locations"))
        partials = star.star_partials(keyed, *dims, broadcast_rows=self.broadcast_rows, employee_groups=["sign"])
        signed = [F.sum(F.col(c) * F.col("sign")).cast(t).alias(c) for c, t in (("rows", "bigint"), ("n", "bigint"), ("s", "decimal(38,2)"))]
        return partials.groupBy("department_key").agg(*signed)

    def apply(self, records: DataFrame, batch: int) -> None:
        """Merge one batch of feed records into the table and the totals, once."""
        with self.tables.writing():
            done = self.tables.last_batch()
            if done is None or batch > done:
                latest, held = self.changes(records, PAID)
                table, totals = together(self.spark, lambda: self.table.write(latest, latest), lambda: self.write_totals(latest, held))
                self.tables.commit(table | totals, batch)

    def changes(self, records: DataFrame, fields: Sequence[str] = FEED_FIELDS[1:]) -> tuple[DataFrame, DataFrame]:
        """The rows that feed records give employees, and ``fields`` of the rows these replace."""
        saved = lambda df, name: self.spark.read.schema(df.schema).parquet(write_parquet(df, self.tables.new_folder(name)))
        named = records.where(F.col("employee_id").isNotNull()).select(F.col("employee_id").cast("bigint"))
        replaced = lambda: self.table.read(named).select("employee_id", *fields, *ARRIVAL)
        latest, held = together(
            self.spark,
            lambda: saved(latest_records(records, "employee_id"), "latest"),
            lambda: saved(replaced(), "held"),
        )
        # Mostly all of a batch arrived after the rows it replaces; then no row needs comparing with its successor.
        place = F.struct(*ARRIVAL)
        last = held.where("arrived_at IS NOT NULL").agg(F.max(place).alias("last"))
        if last.crossJoin(latest.agg(F.min(place).alias("first"))).where("last >= first").isEmpty():
            return latest.select(*self.table.schema.fieldNames()), held
        # A record may come after a later one of the same employee, if both arrived at one moment.
        newest = held.where("arrived_at IS NOT NULL").select("employee_id", place.alias("held"))
        latest = latest.join(newest, "employee_id", "left").where(F.col("held").isNull() | (place > F.col("held")))
        latest = latest.select(*self.table.schema.fieldNames())
        return latest, held.join(latest.select("employee_id"), "employee_id", "left_semi")

    def write_totals(self, latest: DataFrame, held: DataFrame) -> dict[str, str]:
        """Write the totals once ``latest`` replaces ``held``; the result is to be committed."""
        change = held.select(*PAID, F.lit(-1).alias("sign")).unionByName(latest.select(*PAID, F.lit(1).alias("sign")))
        totals = self.totals.read().unionByName(self._totals(change)).groupBy("department_key").agg(
            *(F.sum(c).cast(t).alias(c) for c, t in (("rows", "bigint"), ("n", "bigint"), ("s", "decimal(38,2)")))
        )
        return self.totals.write(totals.where("rows != 0"))

    def employees(self) -> DataFrame:
        return self.table.read().select(*FEED_FIELDS)

    def department_report(self, totals: DataFrame | None = None) -> DataFrame:
        """Mean salary and number of salaries per department name, highest mean first.

        Each department row of a key counts its fact rows, as the batch report does.
        ``totals`` can be newer ones that are not committed yet.
        """
        names = self.dims["dim_departments"].select("department_key", "department_name")
        out = (totals or self.totals.read()).join(names, "department_key").groupBy("department_name").agg(
            report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary_in_department"),
            F.sum("n").alias("salaries"),
        )
        return report.order_by_measure(out, "average_salary_in_department", ["department_name"])
