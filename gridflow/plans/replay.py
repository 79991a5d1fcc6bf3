"""Ordered split of all reading lines into contiguous parts for staged replay.

Lines are ordered by their file's earliest arrival, then file name, then line
number (repeated copies are adjacent). Each line's global position is computed
without a global sort into one task: lines are grouped into blocks of at most
``block`` line numbers per file; block sizes are summed cumulatively inside
each arrival month, and month totals cumulatively over the (calendar-bounded)
month table; a line's position is its block's offset plus its rank inside the
block. Parts hold positions [0, q), [q, 2q) and [2q, N) with q = N div n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.operators.silver import file_arrivals
from gridflow.schema import READING_FIELDS

LINE_BLOCK = 100_000


def ordered_positions(raw: DataFrame, landed: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Raw lines with their 0-based position ``pos`` in arrival order."""
    arr = file_arrivals(landed).select("file_name", "arrival")
    lines = raw.join(arr, "file_name", "left").withColumn("_block", F.floor(F.col("line_no") / F.lit(block)))
    blocks = lines.groupBy("arrival", "file_name", "_block").agg(F.count("*").alias("_n"))
    blocks = blocks.withColumn("_bucket", F.trunc(F.to_date("arrival"), "month"))
    order = [F.col("arrival").asc_nulls_last(), F.col("file_name"), F.col("_block")]
    w_local = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_local", F.coalesce(F.sum("_n").over(w_local), F.lit(0)))
    buckets = blocks.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    # One row per arrival month: a window over it is bounded by the calendar.
    w_months = Window.orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_boff", F.coalesce(F.sum("_bn").over(w_months), F.lit(0)))
    offsets = blocks.join(buckets, blocks["_bucket"].eqNullSafe(buckets["_bucket"]), "inner").select(
        "file_name", "_block", (F.col("_boff") + F.col("_local")).alias("_off")
    )
    placed = lines.join(offsets, ["file_name", "_block"], "inner")
    w_line = Window.partitionBy("file_name", "_block").orderBy("line_no")
    return placed.withColumn("pos", F.col("_off") + F.row_number().over(w_line) - 1).drop("_off", "_block")


def part_labels(n_parts: int) -> list[str]:
    return [f"part_{i:02d}" for i in range(1, n_parts + 1)]


def with_parts(positioned: DataFrame, total: int, n_parts: int = 3) -> DataFrame:
    """Assign part labels: q = total div n_parts rows each, the rest to the last."""
    q = total // n_parts
    idx = F.lit(n_parts - 1) if q == 0 else F.least(F.floor(F.col("pos") / F.lit(q)), F.lit(n_parts - 1))
    return positioned.withColumn("part", F.format_string("part_%02d", idx.cast("int") + 1))


def ordered_split(
    spark: SparkSession, raw: DataFrame, landed: DataFrame, out: str, n_parts: int = 3
) -> DataFrame:
    """Write each part as CSV files with a header under ``out/part=part_NN``, in
    position order (files sorted by name concatenate to the input order), and
    return one summary row per part, empty parts included."""
    positioned = ordered_positions(raw, landed)
    total = positioned.count()
    parts = with_parts(positioned, total, n_parts)
    cols = ["file_name", "line_no", "n_fields", *READING_FIELDS]
    (
        parts.select("part", "pos", *cols)
        .repartitionByRange("pos")
        .sortWithinPartitions("pos")
        .drop("pos")
        .write.mode("errorifexists")
        .partitionBy("part")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(out)
    )
    first = F.min(F.struct("pos", "file_name", "line_no"))
    last = F.max(F.struct("pos", "file_name", "line_no"))
    summary = parts.groupBy("part").agg(F.count("*").alias("n_rows"), first.alias("_f"), last.alias("_l"))
    labels = spark.createDataFrame([(p,) for p in part_labels(n_parts)], "part string")
    j = labels.join(summary, "part", "left")
    return j.select(
        "part",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("_f.file_name").alias("first_file"),
        F.col("_f.line_no").alias("first_line"),
        F.col("_l.file_name").alias("last_file"),
        F.col("_l.line_no").alias("last_line"),
    )


# Reference SQL (DuckDB dialect) for the three-part split summary.
ORDERED_SPLIT_SQL = """
WITH ordered AS (
  SELECT r.file_name, r.line_no,
    row_number() OVER (ORDER BY a.arrival NULLS LAST, r.file_name, r.line_no) - 1 AS pos
  FROM raw_readings r
  LEFT JOIN (SELECT file_name, min(modified_at) AS arrival FROM landed_files WHERE NOT is_dir GROUP BY 1) a
    ON a.file_name = r.file_name
),
sized AS (SELECT *, (SELECT count(*) FROM ordered) // 3 AS q FROM ordered),
parted AS (
  SELECT *, 'part_0' || CAST(CASE WHEN q = 0 THEN 3 ELSE least(pos // q, 2) + 1 END AS VARCHAR) AS part FROM sized
),
labels AS (SELECT unnest(['part_01', 'part_02', 'part_03']) AS part)
SELECT l.part, CAST(coalesce(count(p.pos), 0) AS BIGINT) AS n_rows,
  arg_min(p.file_name, p.pos) AS first_file, arg_min(p.line_no, p.pos) AS first_line,
  arg_max(p.file_name, p.pos) AS last_file, arg_max(p.line_no, p.pos) AS last_line
FROM labels l LEFT JOIN parted p ON p.part = l.part
GROUP BY l.part
"""
