"""Reports that look across feeds: the whole grid month by month, and outages that hit
several feeds of an area at once. Feeds keep their own clocks, so both work on UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.expressions import add_hours, add_minutes, month_of, round_half_away, safe_pct, trunc_hour
from gridflow.functions.sql_text import r2, with_silver
from gridflow.operators.analytics import LOAD_SHEDDING_EVENTS_SQL
from gridflow.operators.series import with_next_time, with_running_count, with_running_sums
from gridflow.schema import DOMESTIC_SOURCES, IMPORT_LINES

#: Measures of the monthly report.
REPORTED = ["generation_mw", "demand_mw", "load_shedding", *DOMESTIC_SOURCES, *IMPORT_LINES]


def to_utc(local: str) -> Column:
    """A feed's local time as UTC, by the catalog's clock offset."""
    return add_minutes(local, -F.col("utc_offset_minutes"))


def national_monthly_report(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Generation mix, demand coverage and load shedding of all catalogued feeds, by month.

    A feed's mean over a clock hour counts as that hour's energy, so a feed that reports
    every few seconds weighs no more than an hourly one. Demand coverage compares only
    hours in which a feed reported both generation and demand.
    """
    readings = silver.join(feeds.select("feed_code", "utc_offset_minutes"), "feed_code")
    hours = readings.groupBy("feed_code", trunc_hour(to_utc("datetime")).alias("hour")).agg(*[F.avg(m).alias(m) for m in REPORTED])
    both = F.col("generation_mw").isNotNull() & F.col("demand_mw").isNotNull()
    hours = hours.withColumns({"month": month_of("hour"), "covered": F.when(both, F.col("generation_mw")), "needed": F.when(both, F.col("demand_mw"))})
    summed = [*REPORTED, "covered", "needed"]

    # One pass gives two kinds of rows: the whole grid in an hour, and a feed in a month.
    parts = hours.groupingSets([["month", "hour"], ["month", "feed_code"]], "month", "hour", "feed_code").agg(*[F.sum(c).alias(c) for c in summed])
    of_grid = F.col("hour").isNotNull()
    # The order of summing changes a double's last digits; that must not decide between hours.
    shed = F.round("load_shedding", 9)
    worst = F.struct((-shed).alias("rank"), "hour", "load_shedding")
    totals = parts.groupBy("month").agg(
        F.count("feed_code").alias("n_feeds"),
        *[F.sum(F.when(of_grid, F.col(c))).alias(c) for c in summed],
        F.count_if(of_grid & (shed > 0)).alias("shed_hours"),
        F.min(F.when(of_grid & (shed > 0), worst)).alias("worst"),
    )
    generation = F.col("generation_mw")
    has_imports = F.coalesce(*IMPORT_LINES).isNotNull()
    imports = F.when(has_imports, sum((F.coalesce(c, F.lit(0.0)) for c in IMPORT_LINES), F.lit(0.0)))
    return totals.select(
        "month",
        "n_feeds",
        generation.alias("generation_mwh"),
        F.col("demand_mw").alias("demand_mwh"),
        F.col("load_shedding").alias("shed_mwh"),
        *[safe_pct(F.col(source), generation).alias(f"{source}_pct") for source in DOMESTIC_SOURCES],
        safe_pct(imports, generation).alias("import_pct"),
        safe_pct(F.col("covered"), F.col("needed")).alias("demand_coverage_pct"),
        "shed_hours",
        F.col("worst.hour").alias("worst_hour"),
        F.col("worst.load_shedding").alias("worst_hour_shed_mw"),
    ).orderBy("month")


# Reference SQL (DuckDB dialect) for the monthly report of the whole grid.
NATIONAL_MONTHLY_REPORT_SQL = with_silver(
    f"""
SELECT m.month, m.n_feeds, generation_mwh, demand_mwh, shed_mwh,
  {", ".join(f"100 * {s} / nullif(generation_mwh, 0) AS {s}_pct" for s in DOMESTIC_SOURCES)},
  100 * imports / nullif(generation_mwh, 0) AS import_pct,
  100 * covered / nullif(needed, 0) AS demand_coverage_pct,
  coalesce(w.shed_hours, 0) AS shed_hours, w.worst_hour, w.worst_hour_shed_mw
FROM (
  SELECT month, count(DISTINCT feed_code) AS n_feeds, sum(generation_mw) AS generation_mwh, sum(demand_mw) AS demand_mwh,
    sum(load_shedding) AS shed_mwh, {", ".join(f"sum({s}) AS {s}" for s in DOMESTIC_SOURCES)},
    sum(CASE WHEN coalesce({", ".join(IMPORT_LINES)}) IS NOT NULL THEN {" + ".join(f"coalesce({c}, 0)" for c in IMPORT_LINES)} END) AS imports,
    sum(generation_mw) FILTER (WHERE demand_mw IS NOT NULL) AS covered, sum(demand_mw) FILTER (WHERE generation_mw IS NOT NULL) AS needed
  FROM h GROUP BY 1
) m
LEFT JOIN (
  SELECT month, count(*) AS shed_hours, arg_min(hour, (-round(shed, 9), hour)) AS worst_hour, arg_min(shed, (-round(shed, 9), hour)) AS worst_hour_shed_mw
  FROM (SELECT month, hour, sum(load_shedding) AS shed FROM h GROUP BY 1, 2) WHERE round(shed, 9) > 0 GROUP BY 1
) w ON w.month = m.month
""",
    f"""h AS (
  SELECT feed_code, hour, CAST(date_trunc('month', hour) AS DATE) AS month, {", ".join(f"avg({m}) AS {m}" for m in REPORTED)}
  FROM (SELECT s.*, date_trunc('hour', datetime - to_minutes(utc_offset_minutes)) AS hour FROM silver s JOIN grid_feeds f ON f.feed_code = s.feed_code)
  GROUP BY 1, 2)""",
)


def area_outage_incidents(events: DataFrame, feeds: DataFrame) -> DataFrame:
    """Outage events of an area's feeds, merged into incidents while they overlap.

    An event lasts until one hour after its last reading. It opens at its start and closes
    at its end; an incident begins where an event opens while none is open. The number of
    open events follows from running sums over each area's instants, kept by day, so no task
    holds a whole area. ``events`` is read three times and should be a stored table.
    """
    areas = feeds.where("area_code IS NOT NULL").select("feed_code", "area_code", "utc_offset_minutes")
    known = events.join(areas, "feed_code").select(
        "area_code",
        "feed_code",
        to_utc("event_start").alias("start"),
        add_hours(to_utc("event_end"), F.lit(1)).alias("end"),
        "shed_mwh",
    )
    # Events of one feed may overlap by the added hour; the feed is then still one feed.
    known = with_next_time(known, ts="start", out="next_start").withColumn("feed_end", F.least("end", "next_start"))
    point = lambda at, opened, closed, feeds: F.struct(F.col(at).alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), F.lit(feeds).alias("feeds"))
    points = known.select("area_code", F.inline(F.array(point("start", 1, 0, 1), point("end", 0, 1, 0), point("feed_end", 0, 0, -1))))
    points = points.groupBy("area_code", "at").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "feeds")])
    points = with_running_sums(points, {"open_events": F.col("opened") - F.col("closed"), "open_feeds": F.col("feeds")}, "area_code", "at")
    begins = (F.col("opened") > 0) & (F.col("open_events") == F.col("opened"))
    points = with_running_count(points.select("area_code", "at", "open_events", "opened", "open_feeds"), begins, "area_code", "at", "incident")
    opening = known.select(F.col("area_code").alias("area"), "start", "end", "feed_code", "shed_mwh")
    merged = points.join(opening, (F.col("area_code") == F.col("area")) & (F.col("at") == F.col("start")), "left")
    return merged.groupBy("area_code", "incident").agg(
        F.min("start").alias("incident_start"),
        F.max("end").alias("incident_end"),
        F.count("start").alias("n_events"),
        F.countDistinct("feed_code").alias("n_feeds"),
        F.max("open_feeds").alias("max_feeds_at_once"),
        round_half_away(F.sum("shed_mwh")).alias("shed_mwh"),
    ).drop("incident")


# Reference SQL (DuckDB dialect) for the incidents: the largest number of feeds at once is
# reached where some event begins, so it is counted there by comparing events directly.
AREA_OUTAGE_INCIDENTS_SQL = f"""
WITH e AS (
  SELECT f.area_code, v.feed_code, v.event_start - to_minutes(f.utc_offset_minutes) AS b,
    v.event_end - to_minutes(f.utc_offset_minutes) + INTERVAL 1 HOUR AS e, v.shed_mwh
  FROM ({LOAD_SHEDDING_EVENTS_SQL}) v JOIN grid_feeds f ON f.feed_code = v.feed_code WHERE f.area_code IS NOT NULL
),
at_once AS (
  SELECT x.area_code, x.b, count(DISTINCT y.feed_code) AS n
  FROM (SELECT DISTINCT area_code, b FROM e) x JOIN e y ON y.area_code = x.area_code AND y.b <= x.b AND x.b < y.e GROUP BY 1, 2
),
marked AS (
  SELECT *, coalesce(b >= max(e) OVER (PARTITION BY area_code ORDER BY b, e, feed_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM e
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY area_code ORDER BY b, e, feed_code ROWS UNBOUNDED PRECEDING) AS incident FROM marked
)
SELECT n.area_code, min(n.b) AS incident_start, max(n.e) AS incident_end, count(*) AS n_events, count(DISTINCT n.feed_code) AS n_feeds,
  max(a.n) AS max_feeds_at_once, {r2('sum(n.shed_mwh)')} AS shed_mwh
FROM numbered n JOIN at_once a ON a.area_code = n.area_code AND a.b = n.b
GROUP BY n.area_code, n.incident
"""
