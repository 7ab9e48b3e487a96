"""Streams over the shared order and event tables.

Orders land as JSON files and stream through bronze into a narrow fact bound
to the staff roles (order = employee, customer = department, nation =
location).  Events land as JSON files, get lineage in bronze and are
enriched with their customer's market segment.  Both reuse the bronze
ingest of the employee feed; dimensions are static and joined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.star import bounded_broadcast
from stellate.streaming.bronze import ingest_json, run_available, table_stream

# Type hints for the order and event files.
ORDER_HINTS = {
    "o_orderkey": "BIGINT",
    "o_custkey": "BIGINT",
    "o_orderstatus": "STRING",
    "o_totalprice": "DOUBLE",
    "o_orderdate": "TIMESTAMP_NTZ",
    "o_orderpriority": "STRING",
}
EVENT_HINTS = {
    "event_id": "BIGINT",
    "ts": "TIMESTAMP_NTZ",
    "user_id": "BIGINT",
    "event_type": "STRING",
    "value": "DOUBLE",
    "props": "STRING",
}


def run_order_bronze(spark: SparkSession, landing: str, bronze: str, checkpoint: str) -> None:
    ingest_json(spark, landing, bronze, checkpoint, ORDER_HINTS)


def run_event_bronze(spark: SparkSession, landing: str, bronze: str, checkpoint: str) -> None:
    ingest_json(spark, landing, bronze, checkpoint, EVENT_HINTS)


def order_fact_stream(bronze: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders whose customer and customer's nation exist, as the narrow staff fact."""
    customers = customer.select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").cast("bigint").alias("location_key")
    )
    nations = bounded_broadcast(nation.select(F.col("n_nationkey").cast("bigint").alias("location_key")))
    placed = bounded_broadcast(customers.join(nations, "location_key", "inner"))
    joined = bronze.join(placed, "o_custkey", "inner")
    return joined.select(
        F.col("o_orderkey").alias("fact_key"),
        F.col("o_orderkey").alias("employee_key"),
        F.substring("o_orderpriority", 1, 1).try_cast("bigint").alias("job_key"),
        F.col("o_custkey").alias("department_key"),
        "location_key",
        F.to_date("o_orderdate").alias("hire_date"),
        F.col("o_totalprice").cast("decimal(18,2)").alias("salary"),
    )


def run_order_silver(
    spark: SparkSession, bronze: str, silver: str, checkpoint: str, customer: DataFrame, nation: DataFrame
) -> None:
    schema = "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    stream = table_stream(spark, schema, bronze)
    run_available(order_fact_stream(stream, customer, nation), silver, checkpoint)


def event_enrich_stream(bronze: DataFrame, customer: DataFrame) -> DataFrame:
    """Each event paired with the customer whose key equals its user id, with the segment."""
    segments = bounded_broadcast(customer.select(F.col("c_custkey").alias("user_id"), F.col("c_mktsegment").alias("segment")))
    return bronze.join(segments, "user_id", "inner").select("event_id", "ts", "user_id", "event_type", "value", "segment")


def run_event_enrich(spark: SparkSession, bronze: str, enriched: str, checkpoint: str, customer: DataFrame) -> None:
    schema = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE"
    stream = table_stream(spark, schema, bronze)
    run_available(event_enrich_stream(stream, customer), enriched, checkpoint)


# How far a stream of events may lag behind the other before its rows count as lost.
EVENT_LAG = "1 day"


def purchase_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each purchase with every click of the same user in the 24 hours up to it; both sides are streams.

    Both take columns ``event_id``, ``user_id`` and ``ts``. Whichever stream is
    ahead waits for the other: rows are kept until both have passed the time in
    which a partner could come.
    """
    # Event times as instants, free of any time zone's clock changes.
    at = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)"))
    bought = purchases.select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"), at.alias("bought")
    ).withWatermark("bought", EVENT_LAG)
    clicked = clicks.select(
        F.col("event_id").alias("click_id"), F.col("user_id").alias("clicker"), F.col("ts").alias("clicked_at"), at.alias("clicked")
    ).withWatermark("clicked", EVENT_LAG)
    day_before = F.expr("clicker = user_id AND clicked <= bought AND clicked >= bought - INTERVAL 24 HOURS")
    return bought.join(clicked, day_before).select("purchase_id", "click_id", "user_id", "purchased_at", "clicked_at")
