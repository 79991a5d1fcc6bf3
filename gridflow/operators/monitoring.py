"""Reports that watch the data itself: drift between totals and parts, remarks
outside the allowed values, and what later corrections would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.expressions import day_of, month_of, normalize_remark, round_half_away, safe_pct
from gridflow.operators.silver import ARRIVAL_ORDER, candidate_lines
from gridflow.schema import ALLOWED_REMARKS, IMPORT_LINES

#: Parts of the total that every reading must state; the others count as 0 when missing.
STATED_SOURCES = ["gas", "liquid_fuel", "coal", "hydro"]


def energy_balance_monthly(silver: DataFrame) -> DataFrame:
    """Per feed and month: generation less sources and imports.

    Only readings that state the total and the four main sources count; a month
    without any has ``n_rows`` 0 and null sums.
    """
    counted = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in ["generation_mw", *STATED_SOURCES]))
    part = lambda columns: sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0))
    of = lambda value, name: F.sum(F.when(counted, value)).alias(name)
    sums = silver.groupBy("feed_code", month_of("datetime").alias("month")).agg(
        F.count(F.when(counted, 1)).alias("n_rows"),
        of(F.col("generation_mw"), "generation"),
        of(part([*STATED_SOURCES, "solar", "wind"]), "sources"),
        of(part(IMPORT_LINES), "imports"),
    )
    balance = F.col("generation") - F.col("sources") - F.col("imports")
    return sums.select(
        "feed_code",
        "month",
        "n_rows",
        round_half_away("generation").alias("generation_mwh"),
        round_half_away("sources").alias("sources_mwh"),
        round_half_away("imports").alias("imports_mwh"),
        round_half_away(balance).alias("balance_mwh"),
        round_half_away(safe_pct(balance, F.col("generation"))).alias("balance_pct"),
    )


def remarks_outside_allowed(silver: DataFrame) -> DataFrame:
    """Per feed and month with remarks: how many are none of the allowed ones."""
    outside = F.count(F.when(~normalize_remark("remarks").isin(ALLOWED_REMARKS), 1))
    counts = silver.where("remarks IS NOT NULL").groupBy("feed_code", month_of("datetime").alias("month"))
    return counts.agg(F.count("*").alias("n_remarks"), outside.alias("n_outside")).withColumn("outside_share", F.col("n_outside") / F.col("n_remarks"))


def correction_impact_daily(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Days whose generation would differ if each instant's last report counted
    and not its first one."""
    at = Window.partitionBy("feed_code", "datetime").orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    whole = at.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lines = candidate_lines(raw, landed).select(
        "feed_code",
        "datetime",
        F.row_number().over(at).alias("place"),
        F.col("generation_mw").alias("published"),
        F.last("generation_mw", ignorenulls=True).over(whole).alias("corrected"),
    )
    days = (
        lines.where("place = 1")
        .groupBy("feed_code", day_of("datetime").alias("day"))
        .agg(
            F.count(F.when(~F.col("published").eqNullSafe(F.col("corrected")), 1)).alias("n_changed"),
            F.sum("published").alias("published"),
            F.sum("corrected").alias("corrected"),
        )
    )
    change = F.coalesce("corrected", F.lit(0.0)) - F.coalesce("published", F.lit(0.0))
    return days.where("n_changed > 0").select(
        "feed_code",
        "day",
        "n_changed",
        round_half_away("published").alias("published_mwh"),
        round_half_away("corrected").alias("corrected_mwh"),
        round_half_away(change).alias("change_mwh"),
    )
