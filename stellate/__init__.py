"""stellate: dimensional-warehouse building blocks on Spark.

Conform source tables into dimensions, generate a calendar, assemble facts,
check keys and references, feed bronze and silver tables with Structured
Streaming and answer aggregate reports over the star schema.  Every operator
is a DataFrame -> DataFrame function that Catalyst plans; I/O sits at the
edges in ``sources`` and ``sinks``; ``plans`` composes operators into jobs
that read a directory of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
