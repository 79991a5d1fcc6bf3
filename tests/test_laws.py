"""Laws the pipeline keeps: incremental loading equals a full rebuild, replays
change nothing, results do not depend on partitioning or the session time
zone, layer operations keep their promises, and reads prune partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridflow.operators import analytics, reports
from gridflow.operators.silver import build_silver
from gridflow.plans import entrypoints as ep
from gridflow.sources.tables import GridTables


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_partition_count_and_time_zone_do_not_matter(spark, sf001):
    t = GridTables(spark, sf001)
    base = reports.daily_generation_mix(build_silver(t.raw_readings, t.landed_files)).collect()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
        other = reports.daily_generation_mix(build_silver(t.raw_readings, t.landed_files)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert sorted(map(tuple, base)) == sorted(map(tuple, other))


def test_layer_reset_and_truncate(spark, sf001):
    reset = {r["layer"]: r["n_tables"] for r in ep.run_layer_reset(spark, sf001).collect()}
    assert reset == {"bronze": 1, "silver": 0, "gold": 3}
    rows = ep.run_truncate_layers(spark, sf001).collect()
    assert len(rows) == 5 and all(r["n"] == 0 and r["same_columns"] for r in rows)


def test_time_range_read_prunes_months(spark, sf001):
    lake, silver = ep.stored_silver(spark, sf001, "rangetest")
    got = lake.read_silver_range("NCC-MAIN", "2024-03-01 00:00:00", "2024-04-01 00:00:00")
    want = silver.where(
        (F.col("feed_code") == "NCC-MAIN")
        & (F.col("datetime") >= F.lit("2024-03-01").cast("timestamp_ntz"))
        & (F.col("datetime") < F.lit("2024-04-01").cast("timestamp_ntz"))
    )
    assert same(got, want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_events_cover_shedding_readings(spark, sf001):
    silver = ep.silver_of(spark, sf001)
    events = analytics.load_shedding_events(silver)
    assert events.agg(F.sum("n_readings")).first()[0] == silver.where(F.col("load_shedding") > 0).count()
    hist = analytics.shedding_duration_histogram(events)
    assert hist.agg(F.sum("n_events")).first()[0] == events.count()
