"""Pay changes found in the feed as it arrives, each beside the manager's record of that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.as_of import as_of_join
from stellate.sinks.files import write_parquet
from stellate.sinks.versioned import GrowingTable, KeyedTable, VersionedTables
from stellate.streaming.feed import FEED_FIELDS, FEED_HINTS, latest_records

CHANGE_FIELDS = (
    "employee_key BIGINT, changed_at TIMESTAMP, old_salary DECIMAL(8,2), new_salary DECIMAL(8,2), "
    "manager_key BIGINT, manager_department_key BIGINT, manager_salary DECIMAL(8,2)"
)


class PayReview:
    """The pay changes so far, and each employee's latest version, by which the next change is known.

    A version is a feed record whose content differs from the employee's record
    before it. Batches come in order of arrival, and records that arrived at one
    moment come in one batch; then no later batch alters a change already reported.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.tables = VersionedTables(spark, root)
        fields = FEED_HINTS | {"arrived_at": "TIMESTAMP"}
        schema = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in fields.items())).schema
        self.latest = KeyedTable(self.tables, "latest_versions", "employee_id", schema, buckets)
        self.reported = GrowingTable(self.tables, "pay_changes", CHANGE_FIELDS)

    def apply(self, records: DataFrame, batch: int) -> None:
        """Report the pay changes of one batch; a repeated batch reports none again."""
        done = self.tables.last_batch()
        if done is not None and batch <= done:
            return
        spark, columns = records.sparkSession, self.latest.schema.fieldNames()
        saved = lambda df, name: spark.read.schema(df.schema).parquet(write_parquet(df, self.tables.new_folder(name)))
        came = saved(latest_records(records, "employee_id", "arrived_at").select(*columns), "arrived")
        before = self.latest.read(came).select(*columns)
        in_order = Window.partitionBy("employee_id").orderBy("arrived_at")
        content = F.struct(*FEED_FIELDS[1:])
        rows = came.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        rows = rows.withColumn("last", F.lag(content).over(in_order))
        opened = saved(rows.where(F.col("new") & ~F.col("last").eqNullSafe(content)).drop("new"), "versions")

        changed = opened.where(F.col("last").isNotNull() & ~F.col("last.salary").eqNullSafe(F.col("salary")))
        changed = changed.select(
            F.col("employee_id").alias("employee_key"),
            F.col("arrived_at").alias("changed_at"),
            F.col("last.salary").alias("old_salary"),
            F.col("salary").alias("new_salary"),
            F.col("manager_id").alias("manager_key"),
        )
        known = self.latest.read(changed.select(F.col("manager_key").alias("employee_id"))).unionByName(opened.select(*columns))
        managers = known.select(
            F.col("employee_id").alias("manager_key"),
            "arrived_at",
            F.col("department_id").alias("manager_department_key"),
            F.col("salary").alias("manager_salary"),
        )
        reported = as_of_join(changed, managers, "manager_key", "changed_at", "arrived_at")
        newest = opened.groupBy("employee_id").agg(F.max_by(F.struct(*columns), "arrived_at").alias("v")).select("v.*")
        self.tables.commit(self.reported.write(reported) | self.latest.write(newest, newest), batch)

    def changes(self) -> DataFrame:
        return self.reported.read()
