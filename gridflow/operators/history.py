"""How published figures came about: each state of a month's summary as files arrived, and
where the deduplicated and the declared daily totals disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.expressions import clean_remark, day_of, month_of, normalize_feed_code, parse_measure, parse_reading_time, parse_whole_number, round_half_away, safe_pct
from gridflow.functions.sql_text import r2, with_silver
from gridflow.operators.declared import SQL_PATH_DAILY_MIX_SQL
from gridflow.operators.reports import DAILY_GENERATION_MIX_SQL, DAILY_MIX_COLUMNS, daily_mix_measures
from gridflow.operators.silver import ARRIVAL_ORDER, SILVER_CANDIDATES_SQL, file_arrivals
from gridflow.schema import EXPECTED_HEADER, MEASURES, WHOLE_NUMBER_MEASURES


def monthly_summary_revisions(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Every state of each feed's monthly demand summary, one for each time at which
    readings of the month became known.

    A reading is known from its file's first arrival with the expected header. Sums, counts
    and peaks are taken once for each arrival, and then run on over the month's arrivals.
    """
    known = landed.where(F.col("header") == F.lit(EXPECTED_HEADER)).groupBy(F.col("file_name").alias("source_file")).agg(F.min("modified_at").alias("published_at"))
    averaged = ["demand_mw", "generation_mw", "load_shedding"]
    news = (
        silver.join(known, "source_file")
        .groupBy("feed_code", month_of("datetime").alias("month"), "published_at")
        .agg(
            F.count("*").alias("n_new"),
            F.max("demand_mw").alias("peak"),
            F.count_if(F.col("load_shedding") > 0).alias("outages"),
            *[F.sum(m).alias(f"sum_{m}") for m in averaged],
            *[F.count(m).alias(f"n_{m}") for m in averaged],
        )
    )
    arrivals = Window.partitionBy("feed_code", "month").orderBy("published_at")
    so_far = arrivals.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    mean = lambda m: round_half_away(F.try_divide(total(f"sum_{m}"), total(f"n_{m}")))
    return news.select(
        "feed_code",
        "month",
        "published_at",
        F.row_number().over(arrivals).alias("revision"),
        "n_new",
        total("n_new").alias("n_rows"),
        mean("demand_mw").alias("avg_demand_mw"),
        round_half_away(F.max("peak").over(so_far)).alias("peak_demand_mw"),
        mean("generation_mw").alias("avg_generation_mw"),
        mean("load_shedding").alias("avg_load_shedding_mw"),
        round_half_away(total("sum_load_shedding")).alias("total_load_shedding_mwh"),
        round_half_away(safe_pct(total("sum_load_shedding"), total("sum_demand_mw"))).alias("load_shedding_pct"),
        (total("outages") > 0).alias("had_outages"),
        F.lead("published_at").over(arrivals).isNull().alias("is_current"),
    )


# Reference SQL (DuckDB dialect) for the revisions: each one is summed up anew from all
# readings known by then.
MONTHLY_SUMMARY_REVISIONS_SQL = with_silver(
    f"""
SELECT v.feed_code, v.month, v.published_at, CAST(v.revision AS INTEGER) AS revision, v.n_new, count(*) AS n_rows,
  {r2('avg(k.demand_mw)')} AS avg_demand_mw, {r2('max(k.demand_mw)')} AS peak_demand_mw,
  {r2('avg(k.generation_mw)')} AS avg_generation_mw, {r2('avg(k.load_shedding)')} AS avg_load_shedding_mw,
  {r2('sum(k.load_shedding)')} AS total_load_shedding_mwh,
  {r2('sum(k.load_shedding) / nullif(sum(k.demand_mw), 0) * 100')} AS load_shedding_pct,
  coalesce(bool_or(k.load_shedding > 0), false) AS had_outages, v.is_current
FROM (
  SELECT feed_code, month, published_at, count(*) AS n_new,
    row_number() OVER (PARTITION BY feed_code, month ORDER BY published_at) AS revision,
    published_at = max(published_at) OVER (PARTITION BY feed_code, month) AS is_current
  FROM k GROUP BY 1, 2, 3
) v
JOIN k ON k.feed_code IS NOT DISTINCT FROM v.feed_code AND k.month = v.month AND k.published_at <= v.published_at
GROUP BY ALL
""",
    f"""k AS (
  SELECT s.*, CAST(date_trunc('month', datetime) AS DATE) AS month, a.published_at
  FROM silver s JOIN (SELECT file_name, min(modified_at) AS published_at FROM landed_files WHERE header = '{EXPECTED_HEADER}' GROUP BY 1) a
    ON a.file_name = s.source_file)""",
)

#: Sources of the daily mix that the declared table takes as whole numbers only.
STRICT_SOURCES = ["gas", "liquid_fuel", "coal", "hydro", "india_bheramara_hvdc"]


def path_differences_daily(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Days for which the daily generation mix over silver (each instant once) and the one
    over the declared table (repeats kept, '12.0' not a whole number) disagree, and why.

    Both mixes come from one pass over the lines: every line counts for the declared one,
    and the first of each feed and instant for silver's.
    """
    lines = raw.where("n_fields = 16").join(file_arrivals(landed).where("has_expected_header"), "file_name")
    strict = {f"strict_{m}": parse_whole_number(m) if m in WHOLE_NUMBER_MEASURES else parse_measure(m) for m in MEASURES}
    typed = lines.withColumns(strict | {m: parse_measure(m) for m in MEASURES} | {"datetime": parse_reading_time("datetime"), "feed_code": normalize_feed_code("feed_code"), "remarks": clean_remark("remarks")})
    order = [F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER]
    ranked = typed.where("datetime IS NOT NULL").withColumn("kept", F.row_number().over(Window.partitionBy("feed_code", "datetime").orderBy(*order)) == 1)

    mix = DAILY_MIX_COLUMNS[2:]
    lost = sum((F.when(F.col(m).isNotNull() & F.col(f"strict_{m}").isNull(), 1).otherwise(0) for m in STRICT_SOURCES), F.lit(0))
    days = ranked.groupBy("feed_code", day_of("datetime").alias("day")).agg(
        F.struct(*daily_mix_measures(lambda m: F.when(F.col("kept"), F.col(m)), F.col("kept"))).alias("kept"),
        F.struct(*daily_mix_measures(lambda m: F.col(f"strict_{m}"))).alias("all"),
        F.sum(lost).alias("n_lost_values"),
    )
    differing = F.concat_ws(",", *[F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"all.{c}")), F.lit(c)) for c in mix])
    return days.select(
        "feed_code",
        "day",
        differing.alias("differing"),
        F.col("kept.total_generation_mwh").alias("kept_generation_mwh"),
        F.col("all.total_generation_mwh").alias("all_generation_mwh"),
        (F.col("all.record_count") - F.col("kept.record_count")).alias("n_repeats"),
        "n_lost_values",
    ).where("differing <> ''")


def _path_differences_sql() -> str:
    mix = DAILY_MIX_COLUMNS[2:]
    # Of a line that silver could use, a source is lost if it is a number but no plain integer.
    lost = " + ".join(f"(regexp_full_match(r.{m}, '-?[0-9]+\\.[0-9]+') IS TRUE)::INT" for m in STRICT_SOURCES)
    usable = SILVER_CANDIDATES_SQL.replace("a.arrival\n", f"a.arrival, {lost} AS lost\n")
    return f"""
SELECT k.feed_code, k.day, concat_ws(',', {", ".join(f"CASE WHEN k.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in mix)}) AS differing,
  k.total_generation_mwh AS kept_generation_mwh, a.total_generation_mwh AS all_generation_mwh,
  a.record_count - k.record_count AS n_repeats, l.n_lost_values
FROM ({DAILY_GENERATION_MIX_SQL}) k
JOIN ({SQL_PATH_DAILY_MIX_SQL}) a ON a.feed_code IS NOT DISTINCT FROM k.feed_code AND a.day = k.day
JOIN (SELECT feed_code, CAST(datetime AS DATE) AS day, CAST(sum(lost) AS BIGINT) AS n_lost_values FROM ({usable}) GROUP BY 1, 2) l
  ON l.feed_code IS NOT DISTINCT FROM k.feed_code AND l.day = k.day
WHERE {" OR ".join(f"k.{c} IS DISTINCT FROM a.{c}" for c in mix)}
"""


# Reference SQL (DuckDB dialect) for the days on which the two daily mixes differ.
PATH_DIFFERENCES_DAILY_SQL = _path_differences_sql()
