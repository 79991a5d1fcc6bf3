"""Incidents across feeds, revisions of a month and files read by column name, on rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F
from tests.helpers import landed_entries, raw_lines, same_rows

from gridflow.operators import history, national, reports
from gridflow.plans import entrypoints as ep
from gridflow.plans import jobs, recovery
from gridflow.schema import EXPECTED_HEADER, READING_FIELDS

FEEDS = "feed_code string, area_code string, utc_offset_minutes int"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def test_events_merge_into_incidents_only_while_they_overlap(spark):
    feeds = spark.createDataFrame([("A", "X", 0), ("B", "X", 60), ("C", None, 0), ("D", "Y", 0)], FEEDS)
    events = [
        ("A", at(1, 22), at(1, 23), 5.0),  # until midnight; B's next event begins just then
        ("B", at(2, 1), at(4, 1), 1.005),  # from midnight by UTC, over three days
        ("A", at(3, 10), at(3, 10), 2.0),
        ("A", at(3, 10, 30), at(3, 10, 30), 2.0),  # overlaps the one before by half an hour
        ("A", at(4, 0, 59), at(4, 2), 1.0),  # begins in the last minute that B covers
        ("C", at(1, 22), at(5, 0), 9.0),
        ("D", at(1, 22), at(1, 22), 3.0),
        (None, at(1, 22), at(1, 22), 3.0),
    ]
    events = spark.createDataFrame(events, "feed_code string, event_start timestamp_ntz, event_end timestamp_ntz, shed_mwh double")
    got = sorted(map(tuple, national.area_outage_incidents(events, feeds).collect()))
    assert got == [
        ("X", at(1, 22), at(2, 0), 1, 1, 1, 5.0),
        ("X", at(2, 0), at(4, 3), 4, 2, 2, 6.01),
        ("Y", at(1, 22), at(1, 23), 1, 1, 1, 3.0),
    ]
    assert national.area_outage_incidents(events.limit(0), feeds).count() == 0


def test_the_last_revision_of_a_month_is_its_summary(spark, sf001):
    silver, t = ep.silver_of(spark, sf001), ep.grid_tables(spark, sf001)
    revisions = history.monthly_summary_revisions(silver, t.landed_files)
    assert same_rows(revisions.where("is_current").select(reports.MONTHLY_SUMMARY_COLUMNS), reports.monthly_demand_summary(silver))
    assert revisions.agg(F.sum("n_new")).first()[0] == silver.count()


def test_files_with_other_headers_are_read_by_name(spark):
    swapped = ",".join(["datetime", "feed_code", *READING_FIELDS[2:]])
    short = ",".join(READING_FIELDS[:3])
    lines = [
        ("good.csv", 1, "A", "2024-01-01 00:00", "5"),
        ("swapped.csv", 1, "2024-01-01 00:00", "A", "99"),  # silver has this instant
        ("swapped.csv", 2, "2024-01-01 01:00", " a ", "6"),
        ("swapped.csv", 3, "no time", "A", "6"),
        ("short.csv", 1, None, "2024-02-01 00:00", "7", 3),
        ("short.csv", 2, "A", "2024-02-01 01:00", "7", 4),
        ("other.csv", 1, "A", "2024-01-01 05:00", "7"),
        ("mended.csv", 1, "A", "2024-01-01 06:00", "8"),
    ]
    files = [("good.csv", 1), ("swapped.csv", 2, "x"), ("swapped.csv", 3, swapped), ("short.csv", 2, short), ("other.csv", 2, EXPECTED_HEADER.replace("gas", "Gas"))]
    files += [("twice.csv", 2, "feed_code,datetime,gas,gas"), ("bare.csv", 2, "gas"), ("none.csv", 2, None), ("mended.csv", 2, swapped), ("mended.csv", 4)]
    tables = SimpleNamespace(raw_readings=raw_lines(spark, lines), landed_files=landed_entries(spark, files))
    lake = ep.fresh_lakehouse(spark, "recoverytest")
    jobs.full_rebuild(tables, lake)
    before = lake.read_silver().collect()
    for _ in range(2):
        got = recovery.recover_by_header(tables, lake).select("feed_code", "datetime", "generation_mw", "gas", "source_file", "source_line")
        rows = sorted(map(tuple, got.collect()), key=str)
        assert rows == [("A", at(1, 1), 6.0, 1.0, "swapped.csv", 2), (None, dt.datetime(2024, 2, 1), 7.0, None, "short.csv", 1)]
        assert lake.read_silver().count() == len(before) + 2 and set(before) <= set(lake.read_silver().collect())
        assert same_rows(lake.read_gold("daily_generation_mix"), reports.daily_generation_mix(lake.read_silver()))
        assert same_rows(lake.read_gold("monthly_demand_summary"), reports.monthly_demand_summary(lake.read_silver()))
    reasons = {r["file_name"]: r["reason"] for r in lake.read(*recovery.RECOVERY_TABLE).collect()}
    assert reasons == {
        "swapped.csv": None, "short.csv": None, "other.csv": "unknown column", "twice.csv": "repeated column", "bare.csv": "no feed code or time", "none.csv": "no header",
    }


def test_both_daily_mixes_are_compared_value_by_value(spark):
    lines = [("a.csv", 1, "A", "2024-01-01 00:00", "5"), ("a.csv", 2, "A", "2024-01-01T00:00", "5"), ("a.csv", 3, "B", "2024-01-01 00:00", "5"), ("a.csv", 4, "C", "2024-01-01 00:00", "5")]
    raw = raw_lines(spark, lines).withColumn("gas", F.when(F.col("feed_code") == "C", "1.0").otherwise(F.col("gas")))
    landed = landed_entries(spark, [("a.csv", 1)])
    got = sorted(map(tuple, history.path_differences_daily(raw, landed).collect()))
    repeated = ",".join(reports.DAILY_MIX_COLUMNS[2:])
    assert got == [("A", dt.date(2024, 1, 1), repeated, 5.0, 10.0, 1, 0), ("C", dt.date(2024, 1, 1), "total_gas_mwh", 5.0, 5.0, 0, 1)]
