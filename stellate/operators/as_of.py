"""Joining events to the version of a record that was in force at their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Every event with the latest version of its ``key`` that began before it, or NULLs.

    ``events`` has ``key`` and the moment ``at``; ``versions`` has ``key`` and its
    begin ``since``. A version that begins at the very moment of an event comes too
    late for it. Each version is first given its end, so a plain join on the key and
    the time between finds the one match; a key with very many events can then be
    split over several tasks. Versions must not share a key and a begin. The
    versions' other columns follow those of the events.
    """
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    spans = versions.withColumn("__until", until).withColumnsRenamed({key: "__key", since: "__since"})
    in_force = (
        (F.col(key) == F.col("__key"))
        & (F.col("__since") < F.col(at))
        & (F.col("__until").isNull() | (F.col("__until") >= F.col(at)))
    )
    return events.join(spans, in_force, "left").drop("__key", "__since", "__until")
