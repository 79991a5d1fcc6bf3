"""Ordered-series helpers that never hold a whole feed in one task.

A window partitioned by feed alone would send every reading of a feed to one
task, and one feed may send a third of all lines. These helpers work in two
levels instead: an ordered window inside each (feed, day), plus a small
per-(feed, day) table whose window over a feed's days stitches the day
boundaries. That table has at most one row per feed and calendar day, so its
size is bounded by the time span, not by the reading volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null; keeps one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# Stand-in for a missing feed code inside these helpers. A plain equi-join on
# the same (key, day) columns as the windows lets Spark reuse the windows'
# partitioning, so only the small per-day table is shuffled for the join.
# Normalised codes are trimmed text and never hold a NUL character.
MISSING_KEY = "\u0000"


def _with_day(df: DataFrame, ts: str, key: str = "feed_code") -> DataFrame:
    return df.withColumn("_day", F.to_date(ts)).withColumn("_k", F.coalesce(F.col(key), F.lit(MISSING_KEY)))


def with_next_time(df: DataFrame, key: str = "feed_code", ts: str = "datetime", out: str = "next_ts") -> DataFrame:
    """Add the instant of the same feed's next row (null for its last row)."""
    d = _with_day(df, ts, key)
    local = d.withColumn("_lead", F.lead(ts).over(Window.partitionBy("_k", "_day").orderBy(ts)))
    days = d.groupBy("_k", "_day").agg(F.min(ts).alias("_first"))
    days = days.select("_k", "_day", F.lead("_first").over(Window.partitionBy("_k").orderBy("_day")).alias("_next_first"))
    joined = local.join(days, ["_k", "_day"], "left")
    return joined.withColumn(out, F.coalesce("_lead", "_next_first")).drop("_k", "_day", "_lead", "_next_first")


def with_prev_time(df: DataFrame, key: str = "feed_code", ts: str = "datetime", out: str = "prev_ts") -> DataFrame:
    """Add the instant of the same feed's previous row (null for its first row)."""
    d = _with_day(df, ts, key)
    local = d.withColumn("_lag", F.lag(ts).over(Window.partitionBy("_k", "_day").orderBy(ts)))
    days = d.groupBy("_k", "_day").agg(F.max(ts).alias("_last"))
    days = days.select("_k", "_day", F.lag("_last").over(Window.partitionBy("_k").orderBy("_day")).alias("_prev_last"))
    joined = local.join(days, ["_k", "_day"], "left")
    return joined.withColumn(out, F.coalesce("_lag", "_prev_last")).drop("_k", "_day", "_lag", "_prev_last")


def with_running_sums(df: DataFrame, values: dict[str, Column], key: str = "feed_code", ts: str = "datetime") -> DataFrame:
    """Add, per row, the sum of each value over the same feed's rows up to and
    including it, in ``ts`` order. Values are never null."""
    d = _with_day(df, ts, key).withColumns({f"_v_{name}": value for name, value in values.items()})
    w = Window.partitionBy("_k", "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumns({f"_local_{name}": F.sum(f"_v_{name}").over(w) for name in values})
    days = d.groupBy("_k", "_day").agg(*[F.sum(f"_v_{name}").alias(f"_n_{name}") for name in values])
    wd = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(f"_n_{name}").over(wd), F.lit(0)).alias(f"_before_{name}") for name in values]
    joined = local.join(days.select("_k", "_day", *before), ["_k", "_day"], "left")
    sums = {name: F.col(f"_before_{name}") + F.col(f"_local_{name}") for name in values}
    return joined.withColumns(sums).drop("_k", "_day", *[f"{part}{name}" for name in values for part in ("_v_", "_local_", "_before_")])


def with_running_count(
    df: DataFrame, flag: Column, key: str = "feed_code", ts: str = "datetime", out: str = "running"
) -> DataFrame:
    """Add, per row, how many rows of the same feed up to and including it have
    ``flag`` true, in ``ts`` order."""
    return with_running_sums(df, {out: F.when(flag, 1).otherwise(0)}, key, ts)


def with_neighbours(
    df: DataFrame, value: str, key: str = "feed_code", ts: str = "hour_start"
) -> DataFrame:
    """Add the nearest earlier and later non-null ``value`` of the same feed,
    with their instants: prev_t, prev_v, next_t, next_v (at or beside the row)."""
    d = _with_day(df, ts, key)
    pt = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))
    w = Window.partitionBy("_k", "_day").orderBy(ts)
    local = d.withColumn(
        "_p", F.last(pt, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_n", F.first(pt, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))
    per_day = d.groupBy("_k", "_day").agg(F.max(pt).alias("_day_last"), F.min(pt).alias("_day_first"))
    wd = Window.partitionBy("_k").orderBy("_day")
    per_day = per_day.select(
        "_k",
        "_day",
        F.last("_day_last", ignorenulls=True).over(wd.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_day_first", ignorenulls=True).over(wd.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    joined = local.join(per_day, ["_k", "_day"], "left")
    prev = F.coalesce("_p", "_before")
    nxt = F.coalesce("_n", "_after")
    return joined.select(
        *[c for c in df.columns],
        prev["t"].alias("prev_t"),
        prev["v"].alias("prev_v"),
        nxt["t"].alias("next_t"),
        nxt["v"].alias("next_v"),
    )
