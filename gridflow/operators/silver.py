"""Silver: typed, cleaned, one reading per feed and instant.

A raw line is *usable* when it has 16 fields and its file name has a landed
entry whose header is the expected one. Its feed code is normalised, its
instant parsed, its measures typed and its remark cleaned. Among lines that
share a feed and instant, the first arrival wins: lines are ordered by their
file's earliest arrival time, then file name, then line number.

Scale notes: the listing side (one row per file name) is joined to the lines
without a hint, so adaptive execution broadcasts it only while it is under the
broadcast threshold and falls back to a shuffle join beyond that. The dedup
shuffles once on (feed_code, datetime); the key is an instant, so even a feed
that sends a third of all lines spreads over many partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.expressions import (
    clean_remark,
    month_of,
    normalize_feed_code,
    parse_measure,
    parse_reading_time,
    parse_whole_number,
)
from gridflow.schema import EXPECTED_HEADER, MEASURES, SILVER_COLUMNS, WHOLE_NUMBER_MEASURES

# Reasons a raw line does not reach silver, in the order they are tested.
BAD_FILE = "bad_file"
FIELD_COUNT = "field_count"
BAD_DATETIME = "bad_datetime"
DUPLICATE = "duplicate"

# Lines are taken in arrival order: the file's earliest arrival, file name,
# line number. A re-delivered file may repeat a line number with other
# values; such ties are broken by the typed values themselves (nulls last),
# so the choice never depends on how the data is partitioned.
TIE_BREAK = [*MEASURES, "remarks"]
ARRIVAL_ORDER = ["arrival", "file_name", "line_no", *TIE_BREAK]


def file_arrivals(landed: DataFrame) -> DataFrame:
    """One row per landed file name: its earliest arrival and whether any of its
    entries carries the expected header.

    Columns: file_name, arrival (timestamp_ntz), has_expected_header (boolean).
    """
    files = landed.where(~F.col("is_dir"))
    return files.groupBy("file_name").agg(
        F.min("modified_at").alias("arrival"),
        F.bool_or(F.coalesce(F.col("header") == F.lit(EXPECTED_HEADER), F.lit(False))).alias(
            "has_expected_header"
        ),
    )


def classify_lines(raw: DataFrame, landed: DataFrame, *, strict_whole_numbers: bool = False) -> DataFrame:
    """Every raw line, typed, with the reason it cannot reach silver (or null).

    Columns: file_name, line_no, n_fields, arrival, feed_code (normalised),
    raw_datetime, datetime, the 13 typed measures, remarks, reason.
    ``strict_whole_numbers`` parses the whole-number measures as the
    declared-table load does ('12.0' is null).
    """
    lines = raw.join(file_arrivals(landed), "file_name", "left")
    return classify(lines, strict_whole_numbers=strict_whole_numbers)


def classify(lines: DataFrame, *, strict_whole_numbers: bool = False) -> DataFrame:
    """Type text lines that carry ``arrival`` and ``has_expected_header``.

    Bronze rows come from accepted files only and pass a literal true flag.
    """
    ts = parse_reading_time("datetime")
    reason = (
        F.when(~F.coalesce(F.col("has_expected_header"), F.lit(False)), F.lit(BAD_FILE))
        .when(F.col("n_fields") != 16, F.lit(FIELD_COUNT))
        .when(ts.isNull(), F.lit(BAD_DATETIME))
    )

    def measure(m: str) -> Column:
        if strict_whole_numbers and m in WHOLE_NUMBER_MEASURES:
            return parse_whole_number(m).alias(m)
        return parse_measure(m).alias(m)

    return lines.select(
        "file_name",
        "line_no",
        "n_fields",
        "arrival",
        normalize_feed_code("feed_code").alias("feed_code"),
        F.col("datetime").alias("raw_datetime"),
        ts.alias("datetime"),
        *[measure(m) for m in MEASURES],
        clean_remark("remarks").alias("remarks"),
        reason.alias("reason"),
    )


def candidate_lines(raw: DataFrame, landed: DataFrame, **kwargs) -> DataFrame:
    """Usable lines with a readable instant: the rows silver chooses among."""
    return classify_lines(raw, landed, **kwargs).where(F.col("reason").isNull()).drop("reason")


def first_arrival(df: DataFrame, keys: list[str], order: list[str | Column] | None = None) -> DataFrame:
    """Keep the first row of each key group by ``order`` (default: arrival order).

    Rows are shuffled by key before anything is sorted. Otherwise Spark would also sort
    them where they are read, to ship one row per key: as few rows share a key, that
    saves little, and a task would hold a whole split of the input.
    """
    order = order or ARRIVAL_ORDER
    by = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_last() for c in by])
    return df.repartition(*keys).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def load_time_literal(loaded_at: dt.datetime | None) -> Column:
    """One load time for the whole run; defaults to the local clock at plan time."""
    if loaded_at is None:
        loaded_at = dt.datetime.now().replace(microsecond=0)
    return F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")


def to_silver_rows(candidates: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Project deduplicated candidates onto the silver columns."""
    return candidates.select(
        "feed_code",
        "datetime",
        *MEASURES,
        "remarks",
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("int").alias("source_line"),
        load_time_literal(loaded_at).alias("loaded_at"),
    )


def build_silver(raw: DataFrame, landed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Silver readings: one row per (feed_code, datetime), first arrival wins.

    Columns and order as in ``gridflow.schema.SILVER_COLUMNS``.
    """
    return silver_from_candidates(candidate_lines(raw, landed), loaded_at)


def silver_from_candidates(candidates: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Dedup typed candidate lines to one row per feed and instant."""
    winners = first_arrival(candidates, ["feed_code", "datetime"])
    return to_silver_rows(winners, loaded_at).select(*SILVER_COLUMNS)


def line_outcomes(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Every raw line with its outcome: null when it is the silver row of its
    feed and instant, else the reason it is dropped.

    Only usable lines with a readable instant enter the dedup window; the
    rest keep the reason ``classify_lines`` gave them.
    """
    classified = classify_lines(raw, landed)
    w = Window.partitionBy("feed_code", "datetime").orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    ranked = (
        classified.where(F.col("reason").isNull())
        .withColumn("reason", F.when(F.row_number().over(w) > 1, F.lit(DUPLICATE)))
    )
    return ranked.unionByName(classified.where(F.col("reason").isNotNull()))


def silver_drop_counts(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines that do not reach silver, counted by reason.

    Columns: reason, n_lines. Reasons: bad_file, field_count, bad_datetime,
    duplicate (a usable line whose feed and instant an earlier line holds).
    """
    return (
        line_outcomes(raw, landed)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("n_lines"))
    )


def with_month(df: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Add the month partition column used by the stored silver layout."""
    return df.withColumn("month", month_of(ts_col))


# Reference SQL (DuckDB dialect) for the typed candidate lines silver chooses
# among: usable lines with a readable instant, before deduplication.
SILVER_CANDIDATES_SQL = r"""
SELECT * FROM (
    SELECT
      upper(regexp_replace(r.feed_code, '^\s+|\s+$', '', 'g')) AS feed_code,
      CASE WHEN regexp_full_match(r.datetime,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
           THEN try_cast(replace(r.datetime, 'T', ' ') AS TIMESTAMP) END AS datetime,
      CASE WHEN regexp_full_match(r.generation_mw, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.generation_mw AS DOUBLE) END AS generation_mw,
      CASE WHEN regexp_full_match(r.demand_mw, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.demand_mw AS DOUBLE) END AS demand_mw,
      CASE WHEN regexp_full_match(r.load_shedding, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.load_shedding AS DOUBLE) END AS load_shedding,
      CASE WHEN regexp_full_match(r.gas, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.gas AS DOUBLE) END AS gas,
      CASE WHEN regexp_full_match(r.liquid_fuel, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.liquid_fuel AS DOUBLE) END AS liquid_fuel,
      CASE WHEN regexp_full_match(r.coal, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.coal AS DOUBLE) END AS coal,
      CASE WHEN regexp_full_match(r.hydro, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.hydro AS DOUBLE) END AS hydro,
      CASE WHEN regexp_full_match(r.solar, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.solar AS DOUBLE) END AS solar,
      CASE WHEN regexp_full_match(r.wind, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.wind AS DOUBLE) END AS wind,
      CASE WHEN regexp_full_match(r.india_bheramara_hvdc, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.india_bheramara_hvdc AS DOUBLE) END AS india_bheramara_hvdc,
      CASE WHEN regexp_full_match(r.india_tripura, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.india_tripura AS DOUBLE) END AS india_tripura,
      CASE WHEN regexp_full_match(r.india_adani, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.india_adani AS DOUBLE) END AS india_adani,
      CASE WHEN regexp_full_match(r.nepal, '-?[0-9]+(\.[0-9]+)?') THEN CAST(r.nepal AS DOUBLE) END AS nepal,
      CASE WHEN r.remarks IN ('', 'nan', 'NULL') THEN NULL ELSE r.remarks END AS remarks,
      r.file_name AS source_file,
      r.line_no AS source_line,
      a.arrival
    FROM raw_readings r
    JOIN (
      SELECT file_name, min(modified_at) AS arrival,
             bool_or(coalesce(header = 'feed_code,datetime,generation_mw,demand_mw,load_shedding,gas,liquid_fuel,coal,hydro,solar,wind,india_bheramara_hvdc,india_tripura,india_adani,nepal,remarks', false)) AS ok
      FROM landed_files WHERE NOT is_dir GROUP BY file_name
    ) a ON a.file_name = r.file_name
    WHERE a.ok AND r.n_fields = 16
) typed
WHERE datetime IS NOT NULL
"""

TIE_BREAK_SQL = ", ".join(f"{c} NULLS LAST" for c in TIE_BREAK)

# Reference SQL (DuckDB dialect) for silver without its load time, over the
# tables raw_readings and landed_files; tests compare build_silver with it.
SILVER_READINGS_SQL = f"""
SELECT feed_code, datetime, generation_mw, demand_mw, load_shedding, gas, liquid_fuel,
       coal, hydro, solar, wind, india_bheramara_hvdc, india_tripura, india_adani, nepal,
       remarks, source_file, source_line
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY feed_code, datetime
           ORDER BY arrival, source_file, source_line, {TIE_BREAK_SQL}) AS rn
  FROM ({SILVER_CANDIDATES_SQL})
) ranked
WHERE rn = 1
"""
