"""Which CSV files fell through between landing, announcement and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.bronze import csv_entries
from gridflow.schema import EXPECTED_HEADER
from gridflow.streaming.files import parse_notice


def delivery_audit(landed: DataFrame, notices: DataFrame, raw: DataFrame) -> DataFrame:
    """One row for each CSV file that landed, was announced or has lines, with the first
    step that is missing.

    Each source is counted by itself and brings one row a file, so only those rows meet.
    """
    valid, _, name = parse_notice(F.col("value"))
    is_csv = F.col("file_name").endswith(".csv")
    good = F.coalesce(F.col("header") == F.lit(EXPECTED_HEADER), F.lit(False))
    arrived = csv_entries(landed).groupBy("file_name").agg(F.count("*").alias("n_arrivals"), F.min("modified_at").alias("first_arrival"), F.bool_or(good).alias("good"))
    announced = notices.where(valid).select(name.alias("file_name"), "published_at").where(is_csv)
    announced = announced.groupBy("file_name").agg(F.count("*").alias("n_notices"), F.min("published_at").alias("first_notice"))
    lines = raw.where(is_csv).groupBy("file_name").agg(F.countDistinct("line_no").alias("n_lines"))

    files = arrived.unionByName(announced, allowMissingColumns=True).unionByName(lines, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.max(c), F.lit(0)).alias(c)
    found = files.groupBy("file_name").agg(
        count("n_arrivals"), F.max("first_arrival").alias("first_arrival"), count("n_notices"), F.max("first_notice").alias("first_notice"), count("n_lines"), F.max("good").alias("good")
    )
    state = (
        F.when(F.col("n_arrivals") == 0, "never_landed")
        .when(F.col("n_notices") == 0, "not_announced")
        .when(~F.col("good"), "bad_header")
        .when(F.col("n_lines") == 0, "no_lines")
        .otherwise("complete")
    )
    return found.select("file_name", "n_arrivals", "first_arrival", "n_notices", "first_notice", "n_lines", state.alias("state"))


# Reference SQL (DuckDB dialect) for the delivery audit.
DELIVERY_AUDIT_SQL = f"""
WITH a AS (
  SELECT file_name, count(*) AS n, min(modified_at) AS t, bool_or(coalesce(header = '{EXPECTED_HEADER}', false)) AS good
  FROM landed_files WHERE NOT is_dir GROUP BY 1
),
n AS (
  SELECT json_extract_string(j, '$.filename') AS file_name, count(*) AS n, min(published_at) AS t
  FROM (SELECT published_at, TRY_CAST(value AS JSON) AS j FROM file_notices)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.filepath') = 'VARCHAR' AND json_type(j, '$.filename') = 'VARCHAR' GROUP BY 1
),
r AS (SELECT file_name, count(DISTINCT line_no) AS n FROM raw_readings GROUP BY 1)
SELECT file_name, coalesce(a.n, 0) AS n_arrivals, a.t AS first_arrival, coalesce(n.n, 0) AS n_notices, n.t AS first_notice, coalesce(r.n, 0) AS n_lines,
  CASE WHEN a.n IS NULL THEN 'never_landed' WHEN n.n IS NULL THEN 'not_announced' WHEN NOT a.good THEN 'bad_header'
       WHEN r.n IS NULL THEN 'no_lines' ELSE 'complete' END AS state
FROM a FULL JOIN n USING (file_name) FULL JOIN r USING (file_name)
WHERE file_name LIKE '%.csv'
"""
