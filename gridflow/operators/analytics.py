"""Operational analytics over silver readings.

Every function takes silver (and, where needed, the feed catalog) and returns
a DataFrame. Grouped reports aggregate partially before their shuffle. Reports
that follow a feed's readings in time order use the two-level helpers in
``gridflow.operators.series``, so no task ever holds a whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.expressions import (
    add_hours,
    day_of,
    month_of,
    normalize_remark,
    round_half_away,
    safe_pct,
    seconds_between,
    sum_zero_filled,
    trunc_hour,
    trunc_minute,
)
from gridflow.functions.sql_text import pct, r2, with_silver
from gridflow.operators.series import (
    join_on_keys,
    with_neighbours,
    with_next_time,
    with_running_count,
)
from gridflow.schema import ALLOWED_REMARKS, DOMESTIC_SOURCES, IMPORT_LINES

FEED_DAY = ["feed_code", "day"]
FEED_MONTH = ["feed_code", "month"]


def _by_day(silver: DataFrame):
    return silver.groupBy("feed_code", day_of("datetime").alias("day"))


def _by_month(silver: DataFrame):
    return silver.groupBy("feed_code", month_of("datetime").alias("month"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


# -- energy and shares --------------------------------------------------------


def interval_weighted_energy(silver: DataFrame) -> DataFrame:
    """Daily energy weighting each reading by the time to the feed's next
    reading, capped at one hour; the feed's last reading covers nothing.

    A reading counts wholly in its own day, even when it covers midnight.
    """
    s = with_next_time(silver)
    hours = (
        F.when(F.col("next_ts").isNull(), F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), seconds_between("datetime", "next_ts") / F.lit(3600.0)))
    )
    s = s.withColumn("duration_h", hours)
    return _by_day(s).agg(
        F.sum(F.col("generation_mw") * F.col("duration_h")).alias("generation_mwh"),
        F.sum(F.col("demand_mw") * F.col("duration_h")).alias("demand_mwh"),
        F.sum("duration_h").alias("covered_hours"),
    )


INTERVAL_WEIGHTED_ENERGY_SQL = with_silver(
    """
SELECT feed_code, CAST(datetime AS DATE) AS day,
  sum(generation_mw * dur) AS generation_mwh,
  sum(demand_mw * dur) AS demand_mwh,
  sum(dur) AS covered_hours
FROM (
  SELECT *, CASE WHEN nxt IS NULL THEN 0.0
                 ELSE least(1.0, date_diff('second', datetime, nxt) / 3600.0) END AS dur
  FROM (SELECT *, lead(datetime) OVER (PARTITION BY feed_code ORDER BY datetime) AS nxt FROM silver)
)
GROUP BY 1, 2
"""
)


def demand_supply_gap(silver: DataFrame) -> DataFrame:
    """Daily count and size of readings whose demand exceeded generation."""
    s = silver.where(F.col("demand_mw").isNotNull() & F.col("generation_mw").isNotNull()).withColumn(
        "deficit", F.col("demand_mw") - F.col("generation_mw")
    )
    return _by_day(s).agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("deficit") > 0).alias("n_deficit"),
        round_half_away(F.max("deficit")).alias("max_deficit_mw"),
        round_half_away(
            F.coalesce(F.sum(F.when(F.col("deficit") > 0, F.col("deficit"))), F.lit(0.0))
        ).alias("deficit_mwh"),
    )


DEMAND_SUPPLY_GAP_SQL = with_silver(
    f"""
SELECT feed_code, CAST(datetime AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS n_readings,
  CAST(count(*) FILTER (WHERE demand_mw - generation_mw > 0) AS BIGINT) AS n_deficit,
  {r2('max(demand_mw - generation_mw)')} AS max_deficit_mw,
  {r2('coalesce(sum(CASE WHEN demand_mw - generation_mw > 0 THEN demand_mw - generation_mw END), 0)')} AS deficit_mwh
FROM silver WHERE demand_mw IS NOT NULL AND generation_mw IS NOT NULL
GROUP BY 1, 2
"""
)


def import_share_monthly(silver: DataFrame) -> DataFrame:
    """Monthly imports over all four lines against generation, per feed."""
    imports = sum(_zero(c) for c in IMPORT_LINES)
    return _by_month(silver).agg(
        F.sum(imports).alias("_imp"), F.sum("generation_mw").alias("_gen")
    ).select(
        *FEED_MONTH,
        round_half_away("_imp").alias("total_import_mwh"),
        round_half_away("_gen").alias("total_generation_mwh"),
        round_half_away(safe_pct(F.col("_imp"), F.col("_gen"))).alias("import_share_pct"),
    )


IMPORT_SHARE_MONTHLY_SQL = with_silver(
    f"""
SELECT feed_code, month, {r2('imp')} AS total_import_mwh, {r2('gen')} AS total_generation_mwh,
  {r2(pct('imp', 'gen'))} AS import_share_pct
FROM (
  SELECT feed_code, CAST(date_trunc('month', datetime) AS DATE) AS month,
    sum(coalesce(india_bheramara_hvdc, 0) + coalesce(india_tripura, 0)
        + coalesce(india_adani, 0) + coalesce(nepal, 0)) AS imp,
    sum(generation_mw) AS gen
  FROM silver GROUP BY 1, 2
)
"""
)


def daily_import_totals(silver: DataFrame) -> DataFrame:
    """Daily totals of each import line, null counted as 0, and their sum."""
    names = ["hvdc_mwh", "tripura_mwh", "adani_mwh", "nepal_mwh"]
    agg = _by_day(silver).agg(*[sum_zero_filled(c).alias(f"_{n}") for c, n in zip(IMPORT_LINES, names)])
    total = sum(F.col(f"_{n}") for n in names)
    return agg.select(
        *FEED_DAY,
        *[round_half_away(f"_{n}").alias(n) for n in names],
        round_half_away(total).alias("all_imports_mwh"),
    )


DAILY_IMPORT_TOTALS_SQL = with_silver(
    f"""
SELECT feed_code, day, {r2('h')} AS hvdc_mwh, {r2('t')} AS tripura_mwh, {r2('a')} AS adani_mwh,
  {r2('n')} AS nepal_mwh, {r2('h + t + a + n')} AS all_imports_mwh
FROM (
  SELECT feed_code, CAST(datetime AS DATE) AS day,
    sum(coalesce(india_bheramara_hvdc, 0)) AS h, sum(coalesce(india_tripura, 0)) AS t,
    sum(coalesce(india_adani, 0)) AS a, sum(coalesce(nepal, 0)) AS n
  FROM silver GROUP BY 1, 2
)
"""
)


def renewable_share_daily(silver: DataFrame) -> DataFrame:
    """Daily solar, wind and hydro energy against generation, per feed."""
    renewable = _zero("solar") + _zero("wind") + _zero("hydro")
    return _by_day(silver).agg(F.sum(renewable).alias("_ren"), F.sum("generation_mw").alias("_gen")).select(
        *FEED_DAY,
        round_half_away("_ren").alias("renewable_mwh"),
        round_half_away("_gen").alias("generation_mwh"),
        round_half_away(safe_pct(F.col("_ren"), F.col("_gen"))).alias("renewable_pct"),
    )


RENEWABLE_SHARE_DAILY_SQL = with_silver(
    f"""
SELECT feed_code, day, {r2('ren')} AS renewable_mwh, {r2('gen')} AS generation_mwh,
  {r2(pct('ren', 'gen'))} AS renewable_pct
FROM (
  SELECT feed_code, CAST(datetime AS DATE) AS day,
    sum(coalesce(solar, 0) + coalesce(wind, 0) + coalesce(hydro, 0)) AS ren,
    sum(generation_mw) AS gen
  FROM silver GROUP BY 1, 2
)
"""
)


def fuel_mix_share_monthly(silver: DataFrame) -> DataFrame:
    """Monthly percentage split of domestic generation over the six sources."""
    agg = _by_month(silver).agg(*[sum_zero_filled(c).alias(f"_{c}") for c in DOMESTIC_SOURCES])
    total = sum(F.col(f"_{c}") for c in DOMESTIC_SOURCES)
    agg = agg.withColumn("_total", total)
    return agg.select(
        *FEED_MONTH,
        round_half_away("_total").alias("total_mwh"),
        *[round_half_away(safe_pct(F.col(f"_{c}"), F.col("_total"))).alias(f"{c}_pct") for c in DOMESTIC_SOURCES],
    )


FUEL_MIX_SHARE_MONTHLY_SQL = with_silver(
    f"""
SELECT feed_code, month, {r2('tot')} AS total_mwh,
  {r2(pct('g', 'tot'))} AS gas_pct, {r2(pct('l', 'tot'))} AS liquid_fuel_pct,
  {r2(pct('c', 'tot'))} AS coal_pct, {r2(pct('h', 'tot'))} AS hydro_pct,
  {r2(pct('s', 'tot'))} AS solar_pct, {r2(pct('w', 'tot'))} AS wind_pct
FROM (
  SELECT *, g + l + c + h + s + w AS tot FROM (
    SELECT feed_code, CAST(date_trunc('month', datetime) AS DATE) AS month,
      sum(coalesce(gas, 0)) AS g, sum(coalesce(liquid_fuel, 0)) AS l, sum(coalesce(coal, 0)) AS c,
      sum(coalesce(hydro, 0)) AS h, sum(coalesce(solar, 0)) AS s, sum(coalesce(wind, 0)) AS w
    FROM silver GROUP BY 1, 2)
)
"""
)


def capacity_factor_daily(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Daily mean generation over the catalog's installed capacity."""
    daily = _by_day(silver).agg(F.avg("generation_mw").alias("mean_generation_mw"))
    cap = feeds.select("feed_code", "installed_capacity_mw")
    joined = daily.join(cap, "feed_code", "left")
    cf = F.try_divide(F.col("mean_generation_mw"), F.nullif(F.col("installed_capacity_mw"), F.lit(0.0)))
    return joined.select(
        *FEED_DAY, "mean_generation_mw", "installed_capacity_mw", round_half_away(cf, 4).alias("capacity_factor")
    )


CAPACITY_FACTOR_DAILY_SQL = with_silver(
    f"""
SELECT d.feed_code, d.day, d.mean_generation_mw, f.installed_capacity_mw,
  {r2('d.mean_generation_mw / nullif(f.installed_capacity_mw, 0)', 4)} AS capacity_factor
FROM (SELECT feed_code, CAST(datetime AS DATE) AS day, avg(generation_mw) AS mean_generation_mw
      FROM silver GROUP BY 1, 2) d
LEFT JOIN grid_feeds f ON f.feed_code = d.feed_code
"""
)


# -- shedding -------------------------------------------------------------------


def load_shedding_events(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive readings with shedding above 0, per feed.

    A reading with null, zero or negative shedding ends a run; a gap in
    reporting does not. Each shedding reading's run is identified by how many
    run-ending readings precede it in the feed.
    """
    shedding = F.coalesce(F.col("load_shedding") > 0, F.lit(False))
    s = with_running_count(silver.select("feed_code", "datetime", "load_shedding"), ~shedding, out="_breaks")
    runs = s.where(shedding)
    return runs.groupBy("feed_code", "_breaks").agg(
        F.min("datetime").alias("event_start"),
        F.max("datetime").alias("event_end"),
        F.count("*").alias("n_readings"),
        F.max("load_shedding").alias("peak_shedding_mw"),
        round_half_away(F.sum("load_shedding")).alias("shed_mwh"),
    ).drop("_breaks")


LOAD_SHEDDING_EVENTS_SQL = with_silver(
    f"""
SELECT feed_code, min(datetime) AS event_start, max(datetime) AS event_end,
  CAST(count(*) AS BIGINT) AS n_readings, max(load_shedding) AS peak_shedding_mw,
  {r2('sum(load_shedding)')} AS shed_mwh
FROM (
  SELECT *, sum(CASE WHEN coalesce(load_shedding > 0, false) THEN 0 ELSE 1 END)
              OVER (PARTITION BY feed_code ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS brk
  FROM silver
)
WHERE coalesce(load_shedding > 0, false)
GROUP BY feed_code, brk
"""
)


def duration_bucket(seconds: Column) -> Column:
    """Histogram bucket of an event duration."""
    return (
        F.when(seconds == 0, F.lit("0"))
        .when(seconds <= 3600, F.lit("(0,60]"))
        .when(seconds <= 3 * 3600, F.lit("(60,180]"))
        .when(seconds <= 6 * 3600, F.lit("(180,360]"))
        .otherwise(F.lit(">360"))
    )


def shedding_duration_histogram(events: DataFrame) -> DataFrame:
    """Outage events per feed and duration bucket, with their energy."""
    b = duration_bucket(seconds_between("event_start", "event_end"))
    return events.groupBy("feed_code", b.alias("bucket")).agg(
        F.count("*").alias("n_events"), round_half_away(F.sum("shed_mwh")).alias("total_shed_mwh")
    )


SHEDDING_DURATION_HISTOGRAM_SQL = f"""
WITH ev AS ({LOAD_SHEDDING_EVENTS_SQL})
SELECT feed_code,
  CASE WHEN s = 0 THEN '0' WHEN s <= 3600 THEN '(0,60]' WHEN s <= 10800 THEN '(60,180]'
       WHEN s <= 21600 THEN '(180,360]' ELSE '>360' END AS bucket,
  CAST(count(*) AS BIGINT) AS n_events, {r2('sum(shed_mwh)')} AS total_shed_mwh
FROM (SELECT *, date_diff('second', event_start, event_end) AS s FROM ev)
GROUP BY 1, 2
"""


def top_shedding_days(silver: DataFrame, k: int = 5) -> DataFrame:
    """Each feed's ``k`` worst days by total shedding (ties to the earlier day)."""
    daily = _by_day(silver).agg(F.sum("load_shedding").alias("_shed"), F.count("*").alias("n_readings"))
    w = Window.partitionBy("feed_code").orderBy(F.col("_shed").desc(), F.col("day").asc())
    ranked = daily.where(F.col("_shed") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "feed_code", "rank", "day", round_half_away("_shed").alias("total_shedding_mwh"), "n_readings"
    )


TOP_SHEDDING_DAYS_SQL = with_silver(
    f"""
SELECT feed_code, CAST(rk AS INTEGER) AS rank, day, {r2('shed')} AS total_shedding_mwh, n_readings
FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_code ORDER BY shed DESC, day) AS rk FROM (
    SELECT feed_code, CAST(datetime AS DATE) AS day, sum(load_shedding) AS shed,
      CAST(count(*) AS BIGINT) AS n_readings
    FROM silver GROUP BY 1, 2) WHERE shed > 0
) WHERE rk <= 5
"""
)


# -- load shape and peaks ---------------------------------------------------------


def peak_hour_profile(silver: DataFrame) -> DataFrame:
    """Mean and peak demand by hour of day, per feed and month."""
    return silver.groupBy(
        "feed_code", month_of("datetime").alias("month"), F.hour("datetime").cast("int").alias("hour_of_day")
    ).agg(
        F.count("*").alias("n_readings"),
        round_half_away(F.avg("demand_mw")).alias("avg_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
    )


PEAK_HOUR_PROFILE_SQL = with_silver(
    f"""
SELECT feed_code, CAST(date_trunc('month', datetime) AS DATE) AS month,
  CAST(hour(datetime) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS n_readings,
  {r2('avg(demand_mw)')} AS avg_demand_mw, max(demand_mw) AS max_demand_mw
FROM silver GROUP BY 1, 2, 3
"""
)


def daily_peak_time(silver: DataFrame) -> DataFrame:
    """Each feed-day's demand peak and the earliest instant it was reached."""
    peak = F.when(
        F.col("demand_mw").isNotNull(),
        F.struct((-F.col("demand_mw")).alias("neg"), F.col("datetime").alias("at")),
    )
    return (
        _by_day(silver)
        .agg(F.min(peak).alias("_p"), F.count("*").alias("n_readings"))
        .where(F.col("_p").isNotNull())
        .select(*FEED_DAY, (-F.col("_p.neg")).alias("peak_demand_mw"), F.col("_p.at").alias("peak_at"), "n_readings")
    )


DAILY_PEAK_TIME_SQL = with_silver(
    """
SELECT s.feed_code, s.day, s.peak AS peak_demand_mw, p.peak_at, s.n_readings
FROM (
  SELECT feed_code, CAST(datetime AS DATE) AS day, max(demand_mw) AS peak,
    CAST(count(*) AS BIGINT) AS n_readings
  FROM silver GROUP BY 1, 2) s
JOIN (
  SELECT feed_code, CAST(datetime AS DATE) AS day, demand_mw, min(datetime) AS peak_at
  FROM silver WHERE demand_mw IS NOT NULL GROUP BY 1, 2, 3) p
  ON p.feed_code IS NOT DISTINCT FROM s.feed_code AND p.day = s.day AND p.demand_mw = s.peak
"""
)


def minute_bars(silver: DataFrame) -> DataFrame:
    """One-minute demand bars per feed: open, close, low, high and mean."""
    point = F.when(
        F.col("demand_mw").isNotNull(), F.struct(F.col("datetime").alias("t"), F.col("demand_mw").alias("v"))
    )
    return silver.groupBy("feed_code", trunc_minute("datetime").alias("minute")).agg(
        F.count("*").alias("n_readings"),
        F.min(point)["v"].alias("open_demand_mw"),
        F.max(point)["v"].alias("close_demand_mw"),
        F.min("demand_mw").alias("min_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
        F.avg("demand_mw").alias("avg_demand_mw"),
    )


MINUTE_BARS_SQL = with_silver(
    """
SELECT feed_code, date_trunc('minute', datetime) AS minute, CAST(count(*) AS BIGINT) AS n_readings,
  arg_min(demand_mw, datetime) FILTER (WHERE demand_mw IS NOT NULL) AS open_demand_mw,
  arg_max(demand_mw, datetime) FILTER (WHERE demand_mw IS NOT NULL) AS close_demand_mw,
  min(demand_mw) AS min_demand_mw, max(demand_mw) AS max_demand_mw, avg(demand_mw) AS avg_demand_mw
FROM silver GROUP BY 1, 2
"""
)


# -- hourly series ------------------------------------------------------------------


def hourly_means(silver: DataFrame) -> DataFrame:
    """Readings and mean demand, generation and shedding per feed and clock hour."""
    return silver.groupBy("feed_code", trunc_hour("datetime").alias("hour_start")).agg(
        F.count("*").alias("n_readings"),
        F.avg("demand_mw").alias("avg_demand_mw"),
        F.avg("generation_mw").alias("avg_generation_mw"),
        F.avg("load_shedding").alias("avg_load_shedding_mw"),
    )


def hourly_grid(silver: DataFrame) -> DataFrame:
    """Every clock hour from each feed's first to its last reading hour.

    Expanded day by day and then hour by hour, so no row carries a feed's
    whole span as one array and no task expands every feed's grid.
    """
    spans = silver.groupBy("feed_code").agg(
        trunc_hour(F.min("datetime")).alias("_first"), trunc_hour(F.max("datetime")).alias("_last")
    )
    days = spans.select(
        "feed_code", "_first", "_last",
        F.explode(F.sequence(F.to_date("_first"), F.to_date("_last"))).alias("_day"),
    )
    # The span table has one row per feed, so it sits in very few partitions;
    # spreading the (feed, day) rows first keeps the hour expansion parallel.
    days = days.repartition("feed_code", "_day")
    hours = days.select(
        "feed_code", "_first", "_last", "_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    ).withColumn("hour_start", add_hours(F.col("_day").cast("timestamp_ntz"), F.col("_h")))
    return hours.where(F.col("hour_start").between(F.col("_first"), F.col("_last"))).select(
        "feed_code", "hour_start"
    )


def hourly_resample(silver: DataFrame) -> DataFrame:
    """Each feed's readings on a complete hourly grid, empty hours included."""
    grid = hourly_grid(silver)
    # The grid outgrows by far the few rows that it is expanded from, by which Spark judges it:
    # never broadcast it.
    joined = join_on_keys(grid.hint("merge"), hourly_means(silver), ["feed_code", "hour_start"], "left")
    return joined.select(
        "feed_code",
        "hour_start",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        "avg_demand_mw",
        "avg_generation_mw",
        "avg_load_shedding_mw",
    )


HOURLY_RESAMPLE_SQL = with_silver(
    """
SELECT g.feed_code, g.hour_start, CAST(coalesce(h.n, 0) AS BIGINT) AS n_readings,
  h.d AS avg_demand_mw, h.g AS avg_generation_mw, h.s AS avg_load_shedding_mw
FROM (
  SELECT feed_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start
  FROM (SELECT feed_code, date_trunc('hour', min(datetime)) AS lo, date_trunc('hour', max(datetime)) AS hi
        FROM silver GROUP BY 1)
) g
LEFT JOIN (
  SELECT feed_code, date_trunc('hour', datetime) AS hour_start, count(*) AS n,
    avg(demand_mw) AS d, avg(generation_mw) AS g, avg(load_shedding) AS s
  FROM silver GROUP BY 1, 2
) h ON h.feed_code IS NOT DISTINCT FROM g.feed_code AND h.hour_start = g.hour_start
""",
)


def gap_interpolation(hourly: DataFrame) -> DataFrame:
    """Fill empty hours of each feed's hourly demand by linear interpolation in
    time between the nearest observed hours on either side."""
    h = with_neighbours(hourly.select("feed_code", "hour_start", "avg_demand_mw"), "avg_demand_mw")
    span = seconds_between("prev_t", "next_t").cast("double")
    frac = seconds_between("prev_t", "hour_start").cast("double") / span
    filled = F.when(
        F.col("prev_t").isNotNull() & F.col("next_t").isNotNull(),
        F.col("prev_v") + (F.col("next_v") - F.col("prev_v")) * frac,
    )
    value = F.coalesce(F.col("avg_demand_mw"), filled)
    return h.select(
        "feed_code",
        "hour_start",
        value.alias("demand_mw"),
        (F.col("avg_demand_mw").isNull() & value.isNotNull()).alias("interpolated"),
    )


GAP_INTERPOLATION_SQL = f"""
WITH h AS ({HOURLY_RESAMPLE_SQL}),
n AS (
  SELECT feed_code, hour_start, avg_demand_mw,
    last_value(CASE WHEN avg_demand_mw IS NOT NULL THEN hour_start END IGNORE NULLS)
      OVER (PARTITION BY feed_code ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(avg_demand_mw IGNORE NULLS)
      OVER (PARTITION BY feed_code ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN avg_demand_mw IS NOT NULL THEN hour_start END IGNORE NULLS)
      OVER (PARTITION BY feed_code ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(avg_demand_mw IGNORE NULLS)
      OVER (PARTITION BY feed_code ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM h
)
SELECT feed_code, hour_start,
  coalesce(avg_demand_mw, pv + (nv - pv) * date_diff('second', pt, hour_start) / date_diff('second', pt, nt)) AS demand_mw,
  avg_demand_mw IS NULL AND pt IS NOT NULL AND nt IS NOT NULL AS interpolated
FROM n
"""


# -- trends ---------------------------------------------------------------------------


def rolling_7day_generation(daily: DataFrame) -> DataFrame:
    """Trailing seven-day mean of daily generation per feed; missing days are absent.

    Each day's value is sent to the seven days it contributes to and summed
    there, so the work spreads over (feed, day) keys instead of one window
    per feed.
    """
    spread = daily.where(F.col("total_generation_mwh").isNotNull()).select(
        "feed_code",
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"),
        "total_generation_mwh",
    )
    windows = spread.groupBy("feed_code", "day").agg(
        F.avg("total_generation_mwh").alias("_avg"), F.count("*").alias("_n")
    )
    joined = join_on_keys(daily.select(*FEED_DAY, "total_generation_mwh"), windows, FEED_DAY, "left")
    return joined.select(
        *FEED_DAY,
        "total_generation_mwh",
        round_half_away("_avg").alias("avg_7d_mwh"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_days"),
    )


ROLLING_7DAY_GENERATION_SQL = """
WITH d AS (DAILY_MIX)
SELECT d.feed_code, d.day, d.total_generation_mwh,
  CAST(round(CAST(avg(o.total_generation_mwh) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_7d_mwh,
  CAST(count(o.total_generation_mwh) AS BIGINT) AS n_days
FROM d LEFT JOIN d o ON o.feed_code IS NOT DISTINCT FROM d.feed_code
  AND o.day BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2, 3
"""


def month_over_month_demand(monthly: DataFrame) -> DataFrame:
    """Change in monthly mean demand against the previous month and year."""
    base = monthly.select(*FEED_MONTH, "avg_demand_mw")
    prev_m = base.select(
        "feed_code", F.add_months("month", 1).alias("month"), F.col("avg_demand_mw").alias("prev_month_avg_mw")
    )
    prev_y = base.select(
        "feed_code", F.add_months("month", 12).alias("month"), F.col("avg_demand_mw").alias("prev_year_avg_mw")
    )
    j = join_on_keys(join_on_keys(base, prev_m, FEED_MONTH, "left"), prev_y, FEED_MONTH, "left")

    def change(prev: str) -> Column:
        return round_half_away(safe_pct(F.col("avg_demand_mw") - F.col(prev), F.col(prev)))

    return j.select(
        *FEED_MONTH,
        "avg_demand_mw",
        "prev_month_avg_mw",
        change("prev_month_avg_mw").alias("mom_change_pct"),
        "prev_year_avg_mw",
        change("prev_year_avg_mw").alias("yoy_change_pct"),
    )


MONTH_OVER_MONTH_DEMAND_SQL = f"""
WITH m AS (MONTHLY_SUMMARY)
SELECT m.feed_code, m.month, m.avg_demand_mw, p.avg_demand_mw AS prev_month_avg_mw,
  {r2(pct('m.avg_demand_mw - p.avg_demand_mw', 'p.avg_demand_mw'))} AS mom_change_pct,
  y.avg_demand_mw AS prev_year_avg_mw,
  {r2(pct('m.avg_demand_mw - y.avg_demand_mw', 'y.avg_demand_mw'))} AS yoy_change_pct
FROM m
LEFT JOIN m p ON p.feed_code IS NOT DISTINCT FROM m.feed_code AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m y ON y.feed_code IS NOT DISTINCT FROM m.feed_code AND y.month = m.month - INTERVAL 12 MONTH
"""


def yearly_summary(silver: DataFrame) -> DataFrame:
    """Annual readings, generation, demand peak and shedding per feed."""
    return silver.groupBy("feed_code", F.year("datetime").cast("int").alias("year")).agg(
        F.count("*").alias("n_readings"),
        round_half_away(F.sum("generation_mw")).alias("total_generation_mwh"),
        F.max("demand_mw").alias("peak_demand_mw"),
        F.count_if(F.col("load_shedding") > 0).alias("n_shedding_readings"),
        round_half_away(F.sum("load_shedding")).alias("total_shedding_mwh"),
    )


YEARLY_SUMMARY_SQL = with_silver(
    f"""
SELECT feed_code, CAST(year(datetime) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_readings,
  {r2('sum(generation_mw)')} AS total_generation_mwh, max(demand_mw) AS peak_demand_mw,
  CAST(count(*) FILTER (WHERE load_shedding > 0) AS BIGINT) AS n_shedding_readings,
  {r2('sum(load_shedding)')} AS total_shedding_mwh
FROM silver GROUP BY 1, 2
"""
)


def anomalous_days(silver: DataFrame, threshold: float = 2.5, min_days: int = 5) -> DataFrame:
    """Feed-days whose mean generation lies ``threshold`` sample standard
    deviations or more from the mean of their month's days."""
    days = _by_day(silver).agg(F.avg("generation_mw").alias("mean_generation_mw")).where(
        F.col("mean_generation_mw").isNotNull()
    ).withColumn("month", F.trunc("day", "month"))
    stats = days.groupBy(*FEED_MONTH).agg(
        F.avg("mean_generation_mw").alias("month_mean"),
        F.stddev_samp("mean_generation_mw").alias("month_std"),
        F.count("*").alias("_n"),
    ).where((F.col("_n") >= min_days) & (F.col("month_std") != 0))
    j = join_on_keys(days, stats, FEED_MONTH, "inner")
    z = (F.col("mean_generation_mw") - F.col("month_mean")) / F.col("month_std")
    return j.withColumn("z_score", z).where(F.abs("z_score") >= threshold).select(
        *FEED_DAY, "mean_generation_mw", "month_mean", "month_std", "z_score"
    )


ANOMALOUS_DAYS_SQL = with_silver(
    """
SELECT d.feed_code, d.day, d.v AS mean_generation_mw, m.mu AS month_mean, m.sd AS month_std,
  (d.v - m.mu) / m.sd AS z_score
FROM d JOIN m ON m.feed_code IS NOT DISTINCT FROM d.feed_code AND m.month = d.month
WHERE abs((d.v - m.mu) / m.sd) >= 2.5
""",
    extra="""
d AS (SELECT feed_code, CAST(datetime AS DATE) AS day,
        CAST(date_trunc('month', datetime) AS DATE) AS month, avg(generation_mw) AS v
      FROM silver GROUP BY 1, 2, 3 HAVING avg(generation_mw) IS NOT NULL),
m AS (SELECT feed_code, month, avg(v) AS mu, stddev_samp(v) AS sd FROM d GROUP BY 1, 2
      HAVING count(*) >= 5 AND stddev_samp(v) <> 0)
""",
)


# -- clocks, areas and catalog checks ---------------------------------------------------


def readings_in_utc(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each reading of a catalogued feed placed on UTC by the feed's clock offset."""
    f = feeds.select("feed_id", "feed_code", "utc_offset_minutes")
    j = silver.select("feed_code", "datetime").join(f, "feed_code", "inner")
    return j.select(
        "feed_id",
        "feed_code",
        "datetime",
        F.timestamp_add("MINUTE", -F.col("utc_offset_minutes"), F.col("datetime")).alias("utc_datetime"),
    )


READINGS_IN_UTC_SQL = with_silver(
    """
SELECT f.feed_id, s.feed_code, s.datetime, s.datetime - to_minutes(f.utc_offset_minutes) AS utc_datetime
FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code
"""
)


def area_hourly_rollup(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Area-wide hourly demand and generation on a common UTC clock: each feed's
    hourly mean, summed over the area's feeds."""
    f = feeds.where(F.col("area_code").isNotNull()).select("feed_code", "area_code", "utc_offset_minutes")
    j = silver.select("feed_code", "datetime", "demand_mw", "generation_mw").join(f, "feed_code", "inner")
    utc = F.timestamp_add("MINUTE", -F.col("utc_offset_minutes"), F.col("datetime"))
    per_feed = j.groupBy("area_code", "feed_code", trunc_hour(utc).alias("hour_utc")).agg(
        F.avg("demand_mw").alias("_d"), F.avg("generation_mw").alias("_g")
    )
    return per_feed.groupBy("area_code", "hour_utc").agg(
        F.count("*").alias("n_feeds"),
        F.sum("_d").alias("total_demand_mw"),
        F.sum("_g").alias("total_generation_mw"),
    )


AREA_HOURLY_ROLLUP_SQL = with_silver(
    """
SELECT area_code, hour_utc, CAST(count(*) AS BIGINT) AS n_feeds, sum(d) AS total_demand_mw,
  sum(g) AS total_generation_mw
FROM (
  SELECT f.area_code, s.feed_code,
    date_trunc('hour', s.datetime - to_minutes(f.utc_offset_minutes)) AS hour_utc,
    avg(s.demand_mw) AS d, avg(s.generation_mw) AS g
  FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code
  WHERE f.area_code IS NOT NULL
  GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""
)


def readings_outside_service(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per catalogued feed, readings dated before commissioning or after retirement."""
    f = feeds.select("feed_code", "commissioned_on", "retired_on")
    j = silver.select("feed_code", "datetime").join(f, "feed_code", "inner")
    d = F.to_date("datetime")
    return j.groupBy("feed_code").agg(
        F.count("*").alias("n_rows"),
        F.count_if(d < F.col("commissioned_on")).alias("n_before"),
        F.count_if(F.col("retired_on").isNotNull() & (d > F.col("retired_on"))).alias("n_after"),
    )


READINGS_OUTSIDE_SERVICE_SQL = with_silver(
    """
SELECT s.feed_code, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE CAST(s.datetime AS DATE) < f.commissioned_on) AS BIGINT) AS n_before,
  CAST(count(*) FILTER (WHERE f.retired_on IS NOT NULL AND CAST(s.datetime AS DATE) > f.retired_on) AS BIGINT) AS n_after
FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code
GROUP BY 1
"""
)


def _with_interval(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    f = feeds.where(F.col("nominal_interval_minutes").isNotNull()).select("feed_code", "nominal_interval_minutes")
    return silver.join(f, "feed_code", "inner")


def reading_gaps(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Stretches where a feed went silent for more than twice its nominal interval."""
    s = with_next_time(_with_interval(silver.select("feed_code", "datetime"), feeds))
    minutes = seconds_between("datetime", "next_ts").cast("double") / F.lit(60.0)
    interval = F.col("nominal_interval_minutes")
    return s.where(F.col("next_ts").isNotNull() & (minutes > 2 * interval)).select(
        "feed_code",
        F.col("datetime").alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        F.floor(minutes / interval - 1).cast("long").alias("missing_slots"),
    )


READING_GAPS_SQL = with_silver(
    """
SELECT feed_code, datetime AS gap_start, nxt AS gap_end,
  CAST(floor(date_diff('second', datetime, nxt) / 60.0 / iv - 1) AS BIGINT) AS missing_slots
FROM (
  SELECT s.feed_code, s.datetime, f.nominal_interval_minutes AS iv,
    lead(s.datetime) OVER (PARTITION BY s.feed_code ORDER BY s.datetime) AS nxt
  FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code
  WHERE f.nominal_interval_minutes IS NOT NULL
)
WHERE nxt IS NOT NULL AND date_diff('second', datetime, nxt) / 60.0 > 2 * iv
"""
)


def feed_daily_completeness(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Share of each day's expected reporting slots a feed filled."""
    s = _with_interval(silver.select("feed_code", "datetime"), feeds)
    minutes = F.hour("datetime") * 60 + F.minute("datetime")
    slot = F.floor(minutes / F.col("nominal_interval_minutes"))
    agg = s.groupBy("feed_code", day_of("datetime").alias("day"), "nominal_interval_minutes").agg(
        F.count("*").alias("n_rows"), F.countDistinct(slot).alias("filled_slots")
    )
    expected = (F.lit(1440) / F.col("nominal_interval_minutes")).cast("long")
    return agg.select(
        *FEED_DAY,
        "n_rows",
        "filled_slots",
        expected.alias("expected_slots"),
        F.least(F.lit(1.0), F.col("filled_slots") / expected).alias("completeness"),
    )


FEED_DAILY_COMPLETENESS_SQL = with_silver(
    """
SELECT feed_code, day, n_rows, filled_slots, expected_slots,
  least(1.0, filled_slots / expected_slots) AS completeness
FROM (
  SELECT s.feed_code, CAST(s.datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(DISTINCT floor((hour(s.datetime) * 60 + minute(s.datetime)) / f.nominal_interval_minutes)) AS BIGINT) AS filled_slots,
    CAST(1440 // f.nominal_interval_minutes AS BIGINT) AS expected_slots
  FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code
  WHERE f.nominal_interval_minutes IS NOT NULL
  GROUP BY 1, 2, f.nominal_interval_minutes
)
"""
)


def remarks_profile(silver: DataFrame) -> DataFrame:
    """Normalised remarks with their row counts and distinct raw spellings."""
    s = silver.where(F.col("remarks").isNotNull()).withColumn("remark_norm", normalize_remark("remarks"))
    return s.groupBy("remark_norm").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("remarks").alias("n_spellings"),
    ).withColumn("allowed", F.col("remark_norm").isin(*ALLOWED_REMARKS))


REMARKS_PROFILE_SQL = with_silver(
    r"""
SELECT remark_norm, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT remarks) AS BIGINT) AS n_spellings,
  remark_norm IN ('evening peak', 'day peak') AS allowed
FROM (
  SELECT remarks, regexp_replace(regexp_replace(replace(lower(remarks), '_', ' '), '[\t\n\x0B\f\r ]+', ' ', 'g'),
                                 '^ +| +$', '', 'g') AS remark_norm
  FROM silver WHERE remarks IS NOT NULL
) GROUP BY 1
"""
)


def generation_balance_check(silver: DataFrame, rel_tol: float = 0.02, abs_tol: float = 1.0) -> DataFrame:
    """Readings whose total generation disagrees with the sum of their sources
    and imports by more than ``abs_tol`` MW and ``rel_tol`` of generation."""
    parts = DOMESTIC_SOURCES + IMPORT_LINES
    present = F.col("generation_mw").isNotNull()
    for c in parts:
        present = present & F.col(c).isNotNull()
    complete = silver.where(present)
    sources = sum(F.col(c) for c in parts)
    out = complete.select(
        "feed_code", "datetime", "generation_mw", sources.alias("sources_mw")
    ).withColumn("imbalance_mw", F.col("generation_mw") - F.col("sources_mw"))
    big = (F.abs("imbalance_mw") > abs_tol) & (F.abs("imbalance_mw") > rel_tol * F.abs("generation_mw"))
    return out.where(big)


GENERATION_BALANCE_CHECK_SQL = with_silver(
    """
SELECT feed_code, datetime, generation_mw, src AS sources_mw, generation_mw - src AS imbalance_mw
FROM (
  SELECT *, gas + liquid_fuel + coal + hydro + solar + wind + india_bheramara_hvdc + india_tripura
            + india_adani + nepal AS src
  FROM silver
  WHERE generation_mw IS NOT NULL AND gas IS NOT NULL AND liquid_fuel IS NOT NULL AND coal IS NOT NULL
    AND hydro IS NOT NULL AND solar IS NOT NULL AND wind IS NOT NULL AND india_bheramara_hvdc IS NOT NULL
    AND india_tripura IS NOT NULL AND india_adani IS NOT NULL AND nepal IS NOT NULL
)
WHERE abs(generation_mw - src) > 1 AND abs(generation_mw - src) > 0.02 * abs(generation_mw)
"""
)


def _gold_sql(template: str) -> str:
    from gridflow.operators.reports import DAILY_GENERATION_MIX_SQL, MONTHLY_DEMAND_SUMMARY_SQL

    return template.replace("DAILY_MIX", DAILY_GENERATION_MIX_SQL).replace(
        "MONTHLY_SUMMARY", MONTHLY_DEMAND_SUMMARY_SQL
    )


ROLLING_7DAY_GENERATION_SQL = _gold_sql(ROLLING_7DAY_GENERATION_SQL)
MONTH_OVER_MONTH_DEMAND_SQL = _gold_sql(MONTH_OVER_MONTH_DEMAND_SQL)
