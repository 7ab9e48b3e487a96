"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stellate.llm.text import written


def _joined_to_least(links: DataFrame, label: str) -> DataFrame:
    """Each link (a, b) with ``least``, the smallest node among a and its neighbours."""
    least = written(links.groupBy("a").agg(F.min("b").alias("m")), label)
    return links.join(least, "a").select("a", "b", F.least("a", "m").alias("least"))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, the least node of each component.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Each round turns
    the links into stars around ever smaller nodes; about log(n) rounds do. The
    links stay in stored tables; only their count and a checksum reach the driver.
    """
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = written(ordered(links), "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _joined_to_least(both, "least-neighbours").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(ordered(large), "large-stars")
        small = _joined_to_least(large, "least-lower-neighbours")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = written(ordered(small), "small-stars")
