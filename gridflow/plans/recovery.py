"""Recovering files whose header is not the expected one but names the expected columns.

Such files are set apart when they land, since their fields would be bound to the wrong
columns. If a header holds only expected names, in any order, the lines can be read by
column name instead. Their readings fill what silver lacks and never replace any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.expressions import month_of
from gridflow.operators.bronze import csv_entries
from gridflow.operators.series import join_on_keys
from gridflow.operators.silver import classify, file_arrivals, first_arrival, silver_from_candidates, with_month
from gridflow.plans.jobs import refresh_gold_pairs
from gridflow.plans.lakehouse import SILVER_TABLE, Lakehouse, by_month
from gridflow.schema import READING_FIELDS, SILVER_COLUMNS

#: What became of each CSV file without the expected header.
RECOVERY_TABLE = ("silver", "header_recovery")

#: Columns that a reading can't do without.
NEEDED = ["feed_code", "datetime"]


def judge_headers(landed: DataFrame) -> DataFrame:
    """``file_name, names, reason`` of each CSV file that never came with the expected header.

    ``names`` are the column names of its earliest arrival that can be read by name. Without
    any such arrival they are null, and ``reason`` says what is wrong with the earliest one.
    """
    rejected = file_arrivals(landed).where("NOT has_expected_header").select("file_name")
    names = F.split("header", ",", -1)
    entries = csv_entries(landed).join(rejected, "file_name").withColumn("names", names)
    reason = (
        F.when(F.col("header").isNull(), "no header")
        .when(F.size(F.array_except("names", F.lit(READING_FIELDS))) > 0, "unknown column")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated column")
        .when(F.size(F.array_intersect("names", F.lit(NEEDED))) < len(NEEDED), "no feed code or time")
    )
    judged = entries.withColumn("reason", reason).withColumn("unreadable", F.col("reason").isNotNull())
    first = first_arrival(judged, ["file_name"], order=["unreadable", "modified_at", "file_id"])
    return first.select("file_name", F.when(~F.col("unreadable"), F.col("names")).alias("names"), "reason")


def lines_by_name(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The raw lines of ``files`` (``file_name, names``) with each field under the column that
    its file's header gives it; columns that the header lacks are null. Lines with more or
    fewer fields than names are left out."""
    lines = raw.join(files, "file_name").where(F.col("n_fields") == F.size("names"))
    fields = F.map_from_arrays("names", F.slice(F.array(*READING_FIELDS), F.lit(1), F.size("names")))
    named = lines.select("file_name", "line_no", fields.alias("fields"))
    return named.select("file_name", "line_no", F.lit(len(READING_FIELDS)).alias("n_fields"), *[F.col("fields")[c].alias(c) for c in READING_FIELDS])


def recover_by_header(tables, lake: Lakehouse, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the readings of recoverable files to stored silver and bring gold up to date.

    Returns all of silver's readings that come from such files. Readings that silver already
    holds stay as they are. What became of each file is kept in ``silver.header_recovery``,
    with the reason if it stays out. A run that was stopped is finished by calling it again.
    Recomputing a month from bronze takes its recovered readings out; run this afterwards.
    """
    lake.write_table(*RECOVERY_TABLE, judge_headers(tables.landed_files))
    files = lake.read(*RECOVERY_TABLE).where("names IS NOT NULL").select("file_name", "names")
    arrivals = file_arrivals(tables.landed_files).withColumn("has_expected_header", F.lit(True))
    typed = classify(lines_by_name(tables.raw_readings, files).join(arrivals, "file_name"))
    found = silver_from_candidates(typed.where("reason IS NULL").drop("reason"), loaded_at)
    new = lake.stage(join_on_keys(found, lake.read_silver().select("feed_code", "datetime"), ["feed_code", "datetime"], "left_anti"))
    lake.append(*SILVER_TABLE, by_month(with_month(new)))

    silver = lake.read_silver()
    recovered = silver.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    pairs = lake.stage(recovered.select("feed_code", month_of("datetime").alias("month")).distinct())
    months = [r["month"] for r in pairs.select("month").distinct().collect()]
    if months:
        touched = lake.read(*SILVER_TABLE).where(F.col("month").isin(months))
        refresh_gold_pairs(lake, join_on_keys(touched, pairs, ["feed_code", "month"], "left_semi").select(*SILVER_COLUMNS), pairs, months)
    return recovered.select(*[c for c in SILVER_COLUMNS if c != "loaded_at"])


def _header_recovery_sql() -> str:
    from gridflow.operators.silver import SILVER_READINGS_SQL

    header = ",".join(READING_FIELDS)
    wanted = "[" + ", ".join(f"'{c}'" for c in READING_FIELDS) + "]"
    fields = "[" + ", ".join(f"r.{c}" for c in READING_FIELDS) + "]"
    named = ", ".join(f"CASE WHEN list_position(names, '{c}') IS NOT NULL THEN ({fields})[list_position(names, '{c}')] END AS {c}" for c in READING_FIELDS)
    # The same rules that make silver, over lines put in order and files taken as good ones.
    by_name = SILVER_READINGS_SQL.replace("FROM raw_readings r", "FROM by_name r").replace("WHERE a.ok AND", "WHERE")
    return f"""
WITH silver AS ({SILVER_READINGS_SQL}),
judged AS (
  SELECT *, string_split(header, ',') AS names FROM landed_files
  WHERE NOT is_dir AND file_name LIKE '%.csv' AND header IS NOT NULL
    AND file_name NOT IN (SELECT file_name FROM landed_files WHERE header = '{header}')
),
chosen AS (
  SELECT file_name, arg_min(names, (modified_at, file_id)) AS names FROM judged
  WHERE list_has_all({wanted}, names) AND len(list_distinct(names)) = len(names)
    AND list_contains(names, 'feed_code') AND list_contains(names, 'datetime') GROUP BY 1
),
by_name AS (
  SELECT r.file_name, r.line_no, 16 AS n_fields, {named}
  FROM raw_readings r JOIN chosen USING (file_name) WHERE r.n_fields = len(names)
)
SELECT n.* FROM ({by_name}) n
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.feed_code IS NOT DISTINCT FROM n.feed_code AND s.datetime = n.datetime)
"""


# Reference SQL (DuckDB dialect) for the readings recovered by column name.
HEADER_RECOVERY_SQL = _header_recovery_sql()
