"""Feed records without those that had been delivered before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.sinks.versioned import GrowingTable, VersionedTables
from stellate.streaming.feed import ARRIVAL


class FirstDeliveries:
    """A table of feed records in which no two have the same content.

    Content is every field but the record's place in the feed. Of equal records
    the one that arrived first stays. Each batch is compared with the digests of
    all records kept so far, so a copy is known however long ago the first came.
    """

    def __init__(self, spark: SparkSession, root: str, fields: str):
        self.tables = VersionedTables(spark, root)
        self.table = GrowingTable(self.tables, "records", f"{fields}, content STRING")

    def apply(self, records: DataFrame, batch: int) -> None:
        """Add what is new in one batch; a repeated batch adds nothing."""
        done = self.tables.last_batch()
        if done is not None and batch <= done:
            return
        fields = [c for c in records.columns if c not in ARRIVAL]
        content = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
        first = F.min_by(F.struct(*records.columns), F.struct(*ARRIVAL)).alias("first")
        firsts = records.groupBy(content.alias("content")).agg(first)
        new = firsts.join(self.table.read().select("content"), "content", "left_anti").select("first.*", "content")
        self.tables.commit(self.table.write(new), batch)

    def records(self) -> DataFrame:
        return self.table.read().drop("content")
