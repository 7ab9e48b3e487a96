"""The staff warehouse run forward month by month from the employee feed.

A run merges one month's records into the employee table and carries the changed
employees into the fact, the calendar, the department salary report and the run
log. Everything a run writes counts from one commit on, so a run that broke off
can be repeated, and repeating a finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import dates
from stellate.operators import conform, report
from stellate.plans.history import fact_rows
from stellate.session import new_workdir, together, use_adaptive_execution
from stellate.sinks.versioned import GrowingTable, KeyedTable, WholeTable
from stellate.sources.tables import parquet_table
from stellate.streaming.feed import ARRIVAL, FEED_FIELDS
from stellate.streaming.live import TOTALS, LiveStaff

RUN_LOG = (
    "run_month DATE, records BIGINT, new_employees BIGINT, changed_employees BIGINT, fact_rows BIGINT, average_salary DOUBLE"
)
MONTH = "__month"


class MonthlyWarehouse:
    """Employees, fact, calendar, salary report and run log under ``root``, over static dimensions.

    A month's records concern employees of every bucket, so more than one would save no reading.
    """

    def __init__(self, spark: SparkSession, root: str, dims: Mapping[str, DataFrame], buckets: int = 1):
        self.spark, self.dims = spark, dims
        self.staff = LiveStaff(spark, root, dims, buckets)
        self.tables = self.staff.tables
        schema = fact_rows(self.staff.employees(), dims, self.staff.broadcast_rows).schema
        self.fact = KeyedTable(self.tables, "fact", "employee_key", schema, buckets)
        day = dt.date(2000, 1, 1)
        self.calendar = GrowingTable(self.tables, "calendar", dates.date_dimension(spark, day, day).schema)
        self.report = WholeTable(self.tables, "department_report", self.staff.department_report().schema)
        self.log = GrowingTable(self.tables, "run_log", RUN_LOG)

    def start(self, employees: DataFrame) -> None:
        """Take the employees known before the first run; a second call changes nothing."""
        self.staff.start(employees)
        if "fact/0" not in self.tables.folders():
            rows = fact_rows(self.staff.employees(), self.dims, self.staff.broadcast_rows)
            self.tables.commit(self.fact.write(rows) | self._new_days(rows))

    def _new_days(self, fact: DataFrame) -> dict[str, str]:
        """Write the days that the calendar lacks to span the hire dates of ``fact``; to be committed."""
        first, last = fact.agg(F.min("hire_date"), F.max("hire_date")).first()
        if first is None:
            return {}
        # The calendar has no gaps, so only its two ends can grow.
        calendar, ends = self.calendar.read(), (F.min("full_date"), F.max("full_date"))
        if calendar.where(F.col("full_date").isin(first, last)).agg(*ends).first() == (first, last):
            return {}
        known_first, known_last = calendar.agg(*ends).first()
        if known_first is None:
            return self.calendar.write(dates.date_dimension(self.spark, first, last))
        span = dates.date_dimension(self.spark, min(first, known_first), max(last, known_last))
        return self.calendar.write(span.where(~F.col("full_date").between(F.lit(known_first), F.lit(known_last))))

    def has_run(self, month: dt.date) -> bool:
        done = self.tables.last_batch()
        return done is not None and _number(month) <= done

    def run(self, month: dt.date, records: DataFrame) -> None:
        """Carry the feed records that arrived in ``month`` into every table, once. Months come in order."""
        with self.tables.writing():
            if not self.has_run(month):
                self._run(month, records)

    def _run(self, month: dt.date, records: DataFrame) -> None:
        arrived, changes = together(
            self.spark,
            lambda: records.select("source_file", "record_no").distinct().count(),
            lambda: self.staff.changes(records),
        )
        folders, totals, new, changed = self._merged(*changes) if arrived else ({}, self.staff.totals.read(), 0, 0)
        if self.report.name not in self.tables.folders() | folders:
            folders |= self.report.write(self.staff.department_report(totals))
        counts = {"records": arrived, "new_employees": new, "changed_employees": changed}
        entry = totals.agg(
            F.lit(month).alias("run_month"),
            *(F.lit(n).cast("bigint").alias(c) for c, n in counts.items()),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("fact_rows"),
            report.mean_from_totals(F.sum("s"), F.sum("n")).alias("average_salary"),
        )
        self.tables.commit(folders | self.log.write(entry), _number(month))

    def _merged(self, latest: DataFrame, held: DataFrame) -> tuple[dict[str, str], DataFrame, int, int]:
        """Write every table but the log with ``latest`` in place of ``held``, to be committed; the totals, new and changed employees."""
        table, (report_folders, totals), (fact_folders, new, changed) = together(
            self.spark,
            lambda: self.staff.table.write(latest, latest),
            lambda: self._new_report(latest, held),
            lambda: self._new_facts(latest, held),
        )
        return table | report_folders | fact_folders, totals, new, changed

    def _new_report(self, latest: DataFrame, held: DataFrame) -> tuple[dict[str, str], DataFrame]:
        folders = self.staff.write_totals(latest, held)
        totals = self.spark.read.schema(TOTALS).parquet(folders[self.staff.totals.name])
        return folders | self.report.write(self.staff.department_report(totals)), totals

    def _new_facts(self, latest: DataFrame, held: DataFrame) -> tuple[dict[str, str], int, int]:
        content = F.struct(*FEED_FIELDS[1:])
        before = held.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"), F.max(content).alias("old"))
        compared = latest.select(*FEED_FIELDS, content.alias("new")).join(before, "employee_id", "left")
        differs = F.col("rows").isNull() | (F.col("rows") > 1) | ~F.col("old").eqNullSafe(F.col("new"))
        path = self.tables.new_folder("differing")
        compared.where(differs).select(*FEED_FIELDS, F.col("rows").isNull().alias("is_new")).write.parquet(path)
        differing = self.spark.read.schema(compared.select(*FEED_FIELDS, F.lit(True).alias("is_new")).schema).parquet(path)
        total, new = differing.agg(F.count(F.lit(1)), F.count_if("is_new")).first()
        if not total:
            return {}, 0, 0
        fresh = fact_rows(differing, self.dims, self.staff.broadcast_rows)
        replaced = differing.select(F.col("employee_id").alias("employee_key"))
        fact, days = together(self.spark, lambda: self.fact.write(fresh, replaced), lambda: self._new_days(fresh))
        return fact | days, new, total - new


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month


def run_months(warehouse: MonthlyWarehouse, feed: DataFrame) -> None:
    """One run for every month from the feed's first to its last, those without records included.

    The records of the months still to run are first written by month, so a run
    reads its own folder and not the whole feed, and its joins are planned by that size.
    """
    spark, month_of = warehouse.spark, dates.utc_month("arrived_at").alias(MONTH)
    arrived = {r[0] for r in feed.where("arrived_at IS NOT NULL").select(month_of).distinct().collect()}
    with warehouse.tables.writing():
        if not arrived or warehouse.has_run(max(arrived)):
            return
        month = min(arrived)
        while warehouse.has_run(month):
            month = dates.next_month(month)
        due = feed.where(F.col("arrived_at") >= dates.utc_start(month)).select(*FEED_FIELDS, *ARRIVAL)
        path = warehouse.tables.new_folder("feed")
        due.withColumn(MONTH, month_of).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
        while month <= max(arrived):
            folder = f"{path}/{MONTH}={month}"
            records = spark.read.schema(due.schema).parquet(folder) if month in arrived else spark.createDataFrame([], due.schema)
            warehouse.run(month, records)
            month = dates.next_month(month)


def warehouse_monthly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of running the staff warehouse forward over every month of the feed."""
    use_adaptive_execution(spark)
    dims = conform.conform_all(
        {n: parquet_table(spark, source_dir, n) for n in ("jobs", "departments", "locations")},
        (conform.DIM_JOBS, conform.DIM_DEPARTMENTS, conform.DIM_LOCATIONS_FULL),
    )
    warehouse = MonthlyWarehouse(spark, new_workdir(spark, "monthly-warehouse"), dims)
    warehouse.start(parquet_table(spark, source_dir, "employees"))
    run_months(warehouse, parquet_table(spark, source_dir, "employee_feed"))
    return warehouse.log.read()
