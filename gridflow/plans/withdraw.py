"""Taking back a file that should never have been delivered.

The file's lines leave bronze, and the readings that silver took from it are decided
anew: another file's line takes the place, or the reading goes. Only the (feed, month)
pairs with such readings are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.expressions import month_of
from gridflow.operators.series import join_on_keys
from gridflow.plans.incremental import refresh_pairs
from gridflow.plans.lakehouse import BRONZE_TABLE, Lakehouse

#: The readings that silver held of each withdrawn file, recorded before anything changes.
WITHDRAWN_TABLE = ("silver", "withdrawn_readings")


def withdraw_file(lake: Lakehouse, file_name: str) -> DataFrame:
    """Bring all layers to the state they would have without ``file_name``.

    Returns ``feed_code, datetime, action, new_source_file, new_source_line`` for each
    reading that silver held of the file: 'replaced' by another file's line, or 'removed'.
    A run that was stopped is finished by calling it again; after that, a further call
    changes nothing and returns the same.
    """
    known = lake.has_table(*WITHDRAWN_TABLE) and not lake.read(*WITHDRAWN_TABLE).where(F.col("file_name") == file_name).isEmpty()
    if not known:
        held = lake.read_silver().where(F.col("source_file") == file_name).select(F.lit(file_name).alias("file_name"), "feed_code", "datetime")
        lake.append(*WITHDRAWN_TABLE, lake.stage(held)) if lake.has_table(*WITHDRAWN_TABLE) else lake.write_table(*WITHDRAWN_TABLE, held)
    readings = lake.read(*WITHDRAWN_TABLE).where(F.col("file_name") == file_name).drop("file_name")
    lake.delete_rows(*BRONZE_TABLE, F.col("file_name") == file_name, ["month", "load_batch"])
    refresh_pairs(lake, lake.read(*BRONZE_TABLE), readings.select("feed_code", month_of("datetime").alias("month")).distinct())
    now = lake.read_silver().select("feed_code", "datetime", F.col("source_file").alias("new_source_file"), F.col("source_line").alias("new_source_line"))
    action = F.when(F.col("new_source_file").isNull(), "removed").otherwise("replaced")
    return join_on_keys(readings, now, ["feed_code", "datetime"], "left").select("feed_code", "datetime", action.alias("action"), "new_source_file", "new_source_line")


def file_with_most_readings(silver: DataFrame) -> str:
    """The file that silver took most readings from (ties: the smallest name)."""
    counts = silver.groupBy("source_file").count()
    return counts.orderBy(F.desc("count"), "source_file").first()["source_file"]


def _withdraw_sql() -> str:
    from gridflow.operators.silver import SILVER_READINGS_SQL

    without = SILVER_READINGS_SQL.replace("FROM raw_readings r", "FROM (SELECT * FROM raw_readings WHERE file_name <> (SELECT source_file FROM gone)) r")
    return f"""
WITH silver AS ({SILVER_READINGS_SQL}),
gone AS (SELECT source_file FROM silver GROUP BY 1 ORDER BY count(*) DESC, source_file LIMIT 1),
rest AS ({without})
SELECT s.feed_code, s.datetime, CASE WHEN r.source_file IS NULL THEN 'removed' ELSE 'replaced' END AS action,
  r.source_file AS new_source_file, r.source_line AS new_source_line
FROM silver s
LEFT JOIN rest r ON r.feed_code IS NOT DISTINCT FROM s.feed_code AND r.datetime = s.datetime
WHERE s.source_file = (SELECT source_file FROM gone)
"""


# Reference SQL (DuckDB dialect) for withdrawing the file with most readings.
WITHDRAW_SQL = _withdraw_sql()
