"""Warehouse and source tables: Parquet folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes its columns and pushes filters into the
    Parquet reader for whatever the caller builds on top.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def parquet_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: parquet_table(spark, source_dir, n) for n in names}


def table_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a catalog table by its (optionally namespace-qualified) name."""
    return spark.table(qualified_name)
