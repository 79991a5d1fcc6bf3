"""Helpers shared by the corpus operators: folds, staged tables, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.session import new_run_dir, ship_package
from gridflow.sources.tables import read_table

#: Texts are handed to vectorised code in groups of about this many characters.
SLICE_CHARS = 2_000_000

#: Spark's setting for deleting a query's shuffle files when the query ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number: the CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: what follows reads files that every executor sees,
    so a lost executor costs only its running tasks. Spark deletes the shuffle files
    behind the table as soon as it is written.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    return _write_and_read(df, path)


@contextmanager
def staged_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A staged table that is deleted at the end of the ``with`` block."""
    folder = new_run_dir(df.sparkSession, label)
    try:
        yield _write_and_read(df, f"{folder}/table")
    finally:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(DELETE_SHUFFLES, None)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DELETE_SHUFFLES) if before is None else spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` for a function of this package, which workers must be able to import."""
    ship_package(df.sparkSession, "gridflow")
    return df.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches into runs of rows with at most ``chars`` characters of
    text (one row at least); null texts come out empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = total = 0
        for i, text in enumerate(texts):
            if i > start and total + len(text) > chars:
                yield batch.slice(start, i - start), texts[start:i]
                start, total = i, 0
            total += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]
