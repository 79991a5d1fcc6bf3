"""gridflow: power-grid telemetry pipelines on Apache Spark.

Readings land as wide CSV exports from many feeds. gridflow types, cleans and
deduplicates them into a silver table, builds the gold reports (daily
generation mix, monthly demand summary, daily output against monthly demand)
and a set of operational analytics, in batch and as Structured Streaming jobs.
Every function takes and returns DataFrames; I/O stays at the edges.
"""

from gridflow.schema import EXPECTED_HEADER, MEASURES, READING_FIELDS

__all__ = ["EXPECTED_HEADER", "MEASURES", "READING_FIELDS"]
