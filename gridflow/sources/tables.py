"""Readers for the landed tables: the feed catalog, the landing-folder listing,
the raw reading lines and the file-arrival messages.

Each reader is a lazy Parquet scan, so Catalyst prunes columns and pushes
filters into the scan of whichever query uses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("grid_feeds", "landed_files", "raw_readings", "file_notices")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class GridTables:
    """The landed tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def raw_readings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "raw_readings")

    @property
    def landed_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landed_files")

    @property
    def grid_feeds(self) -> DataFrame:
        return read_table(self.spark, self.folder, "grid_feeds")

    @property
    def file_notices(self) -> DataFrame:
        return read_table(self.spark, self.folder, "file_notices")


def grid_tables(spark: SparkSession, folder: str) -> GridTables:
    return GridTables(spark, folder)
