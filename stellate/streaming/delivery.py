"""How the feed is delivered: records per day, with those that came too late apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.sinks.versioned import GrowingTable, VersionedTables, WholeTable

DAY_FIELDS = "feed_day DATE, on_time_records BIGINT, late_records BIGINT, closed BOOLEAN"


class DeliveryDays:
    """Counts per feed day, kept up to date, and a table of the late records.

    A record's feed day is the date in its file's path. The day is open until
    ``deadline_days`` full days have passed since it ended; records that arrive
    later count as late, so its other count never changes again. Without a valid
    date a record is never late and its day never closes.
    """

    def __init__(self, spark: SparkSession, root: str, fields: str, deadline_days: int = 7):
        self.open_days = deadline_days + 1
        self.tables = VersionedTables(spark, root)
        self.days = WholeTable(self.tables, "days", DAY_FIELDS)
        self.late = GrowingTable(self.tables, "late_records", fields)

    def apply(self, records: DataFrame, batch: int) -> None:
        """Count one batch; a repeated batch counts nothing twice."""
        done = self.tables.last_batch()
        if done is not None and batch <= done:
            return
        feed_day = F.try_to_date(F.regexp_extract("source_file", r"/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
        arrived = F.to_utc_timestamp("arrived_at", F.current_timezone()).cast("date")
        late = F.coalesce(arrived >= F.date_add("feed_day", self.open_days), F.lit(False))
        marked = records.withColumn("feed_day", feed_day).withColumn("__arrived", arrived).withColumn("__late", late)
        counts = marked.groupBy("feed_day").agg(
            F.count_if(~F.col("__late")).alias("on_time_records"), F.count_if("__late").alias("late_records"), F.max("__arrived").alias("until")
        )
        both = self.days.read().withColumn("until", F.lit(None).cast("date")).drop("closed").unionByName(counts)
        days = both.groupBy("feed_day").agg(*(F.sum(c).alias(c) for c in ("on_time_records", "late_records")))
        until = counts.agg(F.max("until").alias("until"))
        closed = F.coalesce(F.col("until") >= F.date_add("feed_day", self.open_days), F.lit(False)).alias("closed")
        days = days.join(F.broadcast(until)).select("feed_day", "on_time_records", "late_records", closed)
        late_rows = marked.where("__late").select(*records.columns)
        self.tables.commit(self.days.write(days) | self.late.write(late_rows), batch)

    def report(self) -> DataFrame:
        return self.days.read().drop("closed")
