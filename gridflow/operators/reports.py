"""Gold reports over silver: the daily generation mix, the monthly demand
summary (and its net-shedding outage variant) and each day's output against
its month's demand.

Each report is one grouped aggregation; Spark computes partial aggregates
before the shuffle, so the exchange carries one row per group and task.
Every reading counts as one hour, so MWh is a plain sum of MW readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.expressions import (
    day_of,
    month_of,
    round_half_away,
    safe_pct,
    sum_or_null,
    sum_zero_filled,
)

DAILY_MIX_COLUMNS = [
    "feed_code",
    "day",
    "total_gas_mwh",
    "total_liquid_fuel_mwh",
    "total_coal_mwh",
    "total_hydro_mwh",
    "total_solar_mwh",
    "total_wind_mwh",
    "total_import_hvdc_mwh",
    "total_generation_mwh",
    "record_count",
]

MONTHLY_SUMMARY_COLUMNS = [
    "feed_code",
    "month",
    "avg_demand_mw",
    "peak_demand_mw",
    "avg_generation_mw",
    "avg_load_shedding_mw",
    "total_load_shedding_mwh",
    "load_shedding_pct",
    "had_outages",
]

DAILY_VS_MONTHLY_COLUMNS = [
    "feed_code",
    "day",
    "total_generation_mwh",
    "total_gas_mwh",
    "total_coal_mwh",
    "total_hydro_mwh",
    "month_avg_demand_mw",
    "month_peak_demand_mw",
    "month_had_outages",
    "generation_to_monthly_demand_ratio",
]


def daily_mix_measures(value: Callable[[str], Column] = F.col, counted: Column | None = None) -> list[Column]:
    """The aggregates of the daily generation mix.

    ``value`` gives a source's value in a row (default: its column), and ``counted``
    tells which rows count as records (default: all). Gas, liquid fuel, coal, hydro and
    generation sum their non-null values (null when all are null); solar, wind and the
    HVDC import count null as 0.
    """
    return [
        round_half_away(sum_or_null(value("gas"))).alias("total_gas_mwh"),
        round_half_away(sum_or_null(value("liquid_fuel"))).alias("total_liquid_fuel_mwh"),
        round_half_away(sum_or_null(value("coal"))).alias("total_coal_mwh"),
        round_half_away(sum_or_null(value("hydro"))).alias("total_hydro_mwh"),
        round_half_away(sum_zero_filled(value("solar"))).alias("total_solar_mwh"),
        round_half_away(sum_zero_filled(value("wind"))).alias("total_wind_mwh"),
        round_half_away(sum_zero_filled(value("india_bheramara_hvdc"))).alias("total_import_hvdc_mwh"),
        round_half_away(sum_or_null(value("generation_mw"))).alias("total_generation_mwh"),
        (F.count("*") if counted is None else F.count_if(counted)).alias("record_count"),
    ]


def daily_generation_mix(silver: DataFrame) -> DataFrame:
    """Daily energy per source for each feed."""
    return silver.groupBy("feed_code", day_of("datetime").alias("day")).agg(*daily_mix_measures()).select(*DAILY_MIX_COLUMNS)


def any_positive(c: str) -> F.Column:
    """True when any value of the group is above 0; never null."""
    return F.coalesce(F.bool_or(F.col(c) > 0), F.lit(False))


def monthly_demand_summary(silver: DataFrame) -> DataFrame:
    """Monthly demand, generation and shedding per feed with an any-outage flag.

    ``load_shedding_pct`` divides the unrounded sums, each over its own
    non-null values.
    """
    return (
        silver.groupBy("feed_code", month_of("datetime").alias("month"))
        .agg(
            round_half_away(F.avg("demand_mw")).alias("avg_demand_mw"),
            round_half_away(F.max("demand_mw")).alias("peak_demand_mw"),
            round_half_away(F.avg("generation_mw")).alias("avg_generation_mw"),
            round_half_away(F.avg("load_shedding")).alias("avg_load_shedding_mw"),
            round_half_away(F.sum("load_shedding")).alias("total_load_shedding_mwh"),
            round_half_away(safe_pct(F.sum("load_shedding"), F.sum("demand_mw"))).alias(
                "load_shedding_pct"
            ),
            any_positive("load_shedding").alias("had_outages"),
        )
        .select(*MONTHLY_SUMMARY_COLUMNS)
    )


def monthly_net_outages(silver: DataFrame) -> DataFrame:
    """Monthly outage flag by net shedding: true when the month's sum is above 0,
    so negative corrections can cancel positive shedding."""
    return (
        silver.groupBy("feed_code", month_of("datetime").alias("month"))
        .agg(F.sum("load_shedding").alias("_total"))
        .select(
            "feed_code",
            "month",
            round_half_away("_total").alias("total_load_shedding_mwh"),
            F.coalesce(F.col("_total") > 0, F.lit(False)).alias("had_outages"),
        )
    )


def daily_vs_monthly(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each feed-day against its month's demand context.

    The ratio uses the rounded daily generation and monthly mean demand:
    100 x generation / (mean demand x 24), also for partial days. Every day
    matches its month, since both come from the same silver rows. The month
    side has one row per feed and month; the join is unhinted so adaptive
    execution broadcasts it only while it is small.
    """
    d = daily.select(
        "feed_code",
        "day",
        "total_generation_mwh",
        "total_gas_mwh",
        "total_coal_mwh",
        "total_hydro_mwh",
        F.trunc("day", "month").alias("_month"),
    )
    m = monthly.select(
        F.col("feed_code").alias("_m_feed"),
        F.col("month").alias("_m_month"),
        F.col("avg_demand_mw").alias("month_avg_demand_mw"),
        F.col("peak_demand_mw").alias("month_peak_demand_mw"),
        F.col("had_outages").alias("month_had_outages"),
    )
    joined = d.join(
        m,
        (d["feed_code"].eqNullSafe(m["_m_feed"])) & (d["_month"] == m["_m_month"]),
        "inner",
    )
    ratio = safe_pct(F.col("total_generation_mwh"), F.col("month_avg_demand_mw") * F.lit(24.0))
    return joined.select(
        *DAILY_VS_MONTHLY_COLUMNS[:-1],
        round_half_away(ratio).alias("generation_to_monthly_demand_ratio"),
    )


def _with_silver(body: str) -> str:
    from gridflow.operators.silver import SILVER_READINGS_SQL

    return f"WITH silver AS ({SILVER_READINGS_SQL})\n{body}"


def _r2(expr: str) -> str:
    """DuckDB form of round_half_away."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), 2) AS DOUBLE)"


# Reference SQL (DuckDB dialect) for the daily generation mix.
DAILY_GENERATION_MIX_SQL = _with_silver(
    f"""
SELECT feed_code, CAST(datetime AS DATE) AS day,
  {_r2('sum(gas)')} AS total_gas_mwh,
  {_r2('sum(liquid_fuel)')} AS total_liquid_fuel_mwh,
  {_r2('sum(coal)')} AS total_coal_mwh,
  {_r2('sum(hydro)')} AS total_hydro_mwh,
  {_r2('sum(coalesce(solar, 0))')} AS total_solar_mwh,
  {_r2('sum(coalesce(wind, 0))')} AS total_wind_mwh,
  {_r2('sum(coalesce(india_bheramara_hvdc, 0))')} AS total_import_hvdc_mwh,
  {_r2('sum(generation_mw)')} AS total_generation_mwh,
  CAST(count(*) AS BIGINT) AS record_count
FROM silver GROUP BY 1, 2
"""
)

# Reference SQL (DuckDB dialect) for the monthly demand summary.
MONTHLY_DEMAND_SUMMARY_SQL = _with_silver(
    f"""
SELECT feed_code, CAST(date_trunc('month', datetime) AS DATE) AS month,
  {_r2('avg(demand_mw)')} AS avg_demand_mw,
  {_r2('max(demand_mw)')} AS peak_demand_mw,
  {_r2('avg(generation_mw)')} AS avg_generation_mw,
  {_r2('avg(load_shedding)')} AS avg_load_shedding_mw,
  {_r2('sum(load_shedding)')} AS total_load_shedding_mwh,
  {_r2('sum(load_shedding) / nullif(sum(demand_mw), 0) * 100')} AS load_shedding_pct,
  coalesce(bool_or(load_shedding > 0), false) AS had_outages
FROM silver GROUP BY 1, 2
"""
)

# Reference SQL (DuckDB dialect) for the net-shedding outage flag.
MONTHLY_NET_OUTAGES_SQL = _with_silver(
    f"""
SELECT feed_code, CAST(date_trunc('month', datetime) AS DATE) AS month,
  {_r2('sum(load_shedding)')} AS total_load_shedding_mwh,
  coalesce(sum(load_shedding) > 0, false) AS had_outages
FROM silver GROUP BY 1, 2
"""
)

# Reference SQL (DuckDB dialect) for each day against its month.
DAILY_VS_MONTHLY_SQL = f"""
WITH d AS ({DAILY_GENERATION_MIX_SQL}),
m AS ({MONTHLY_DEMAND_SUMMARY_SQL})
SELECT d.feed_code, d.day, d.total_generation_mwh, d.total_gas_mwh, d.total_coal_mwh,
  d.total_hydro_mwh, m.avg_demand_mw AS month_avg_demand_mw,
  m.peak_demand_mw AS month_peak_demand_mw, m.had_outages AS month_had_outages,
  {_r2('d.total_generation_mwh / nullif(m.avg_demand_mw * 24, 0) * 100')} AS generation_to_monthly_demand_ratio
FROM d JOIN m ON d.feed_code IS NOT DISTINCT FROM m.feed_code
  AND CAST(date_trunc('month', d.day) AS DATE) = m.month
"""

# Spark SQL over the stored gold tables: what was generated from which sources, how
# much of the demand it covered, and how often and how much load was shed.
GRID_PERFORMANCE_SQL = """
WITH mix AS (
  SELECT feed_code, year(day) AS year,
    sum(total_generation_mwh) AS generation_mwh, sum(total_gas_mwh) AS gas, sum(total_liquid_fuel_mwh) AS liquid_fuel,
    sum(total_coal_mwh) AS coal, sum(total_hydro_mwh) AS hydro, sum(total_solar_mwh) AS solar, sum(total_wind_mwh) AS wind,
    sum(total_import_hvdc_mwh) AS import_hvdc
  FROM daily_generation_mix GROUP BY ALL
),
demand AS (
  SELECT feed_code, year(month) AS year,
    sum(avg_generation_mw) FILTER (WHERE avg_demand_mw IS NOT NULL) AS generation,
    sum(avg_demand_mw) FILTER (WHERE avg_generation_mw IS NOT NULL) AS demand,
    count(*) AS n_months, count_if(had_outages) AS n_outage_months, sum(total_load_shedding_mwh) AS load_shedding_mwh
  FROM monthly_demand_summary GROUP BY ALL
)
SELECT mix.feed_code, mix.year, generation_mwh,
  try_divide(100 * gas, generation_mwh) AS gas_pct, try_divide(100 * liquid_fuel, generation_mwh) AS liquid_fuel_pct,
  try_divide(100 * coal, generation_mwh) AS coal_pct, try_divide(100 * hydro, generation_mwh) AS hydro_pct,
  try_divide(100 * solar, generation_mwh) AS solar_pct, try_divide(100 * wind, generation_mwh) AS wind_pct,
  try_divide(100 * import_hvdc, generation_mwh) AS import_hvdc_pct, try_divide(100 * generation, demand) AS demand_coverage_pct,
  coalesce(n_months, 0) AS n_months, coalesce(n_outage_months, 0) AS n_outage_months, load_shedding_mwh
FROM mix LEFT JOIN demand ON mix.feed_code <=> demand.feed_code AND mix.year = demand.year
ORDER BY feed_code, year
"""
