"""Files into the declared silver table, whole or not at all.

The table requires an instant and the three system totals. Each file is checked before
anything of it is written; one that misses a required value in any row stays out, and
the others load in one insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.declared import DECLARED_COLUMNS, REQUIRED_COLUMNS, declared_table_ddl, insert_declared, strict_usable_lines
from gridflow.plans.lakehouse import Lakehouse
from gridflow.sources.tables import GridTables

DECLARED_TABLE = ("silver", "readings_declared")


def check_files(rows: DataFrame) -> DataFrame:
    """``file_name, n_rows, n_bad_rows``: a bad row misses at least one required value."""
    misses = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in REQUIRED_COLUMNS))
    return rows.groupBy("file_name").agg(F.count("*").alias("n_rows"), F.count_if(misses).alias("n_bad_rows"))


def load_declared(tables: GridTables, lake: Lakehouse) -> DataFrame:
    """Load all usable files and return ``file_name, status, n_rows, n_bad_rows, n_stored``.

    ``status`` is 'loaded' or 'rejected', ``n_stored`` the number of the file's rows in
    the table. Files that the table holds already aren't inserted again, so a run can be
    repeated, also after it was stopped.
    """
    lake.create_layers()
    table = lake.table(*DECLARED_TABLE)
    lake.spark.sql(declared_table_ddl(table))
    rows = strict_usable_lines(tables.raw_readings, tables.landed_files).withColumn("line_no", F.col("line_no").cast("int"))
    rows = lake.stage(rows.select(*DECLARED_COLUMNS))
    checked = lake.stage(check_files(rows))
    held = lake.stage(lake.read(*DECLARED_TABLE).select("file_name").distinct())
    accepted = checked.where("n_bad_rows = 0").join(held, "file_name", "left_anti")
    insert_declared(lake.spark, table, rows.join(accepted, "file_name", "left_semi"))
    stored = lake.read(*DECLARED_TABLE).groupBy("file_name").agg(F.count("*").alias("n_stored"))
    status = F.when(F.col("n_bad_rows") == 0, "loaded").otherwise("rejected")
    return checked.join(stored, "file_name", "left").select("file_name", status.alias("status"), "n_rows", "n_bad_rows", F.coalesce("n_stored", F.lit(0)).alias("n_stored"))


def _declared_load_sql() -> str:
    from gridflow.operators.declared import _strict_lines_sql

    misses = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS)
    return f"""
SELECT file_name, CASE WHEN n_bad_rows = 0 THEN 'loaded' ELSE 'rejected' END AS status, n_rows, n_bad_rows,
  CASE WHEN n_bad_rows = 0 THEN n_rows ELSE 0 END AS n_stored
FROM (SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE {misses}) AS n_bad_rows
      FROM ({_strict_lines_sql()}) GROUP BY 1)
"""


# Reference SQL (DuckDB dialect) for the outcome of each file.
DECLARED_LOAD_SQL = _declared_load_sql()
