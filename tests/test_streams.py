"""Streams on made-up lines, records and files: late data, repeated batches, restarts,
and files that can't be read."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tests.helpers import landed_entries, raw_lines, same_rows
from tests.test_archive_and_monitoring import drop, line

from gridflow.operators.reports import daily_generation_mix
from gridflow.operators.silver import build_silver
from gridflow.plans import entrypoints as ep
from gridflow.schema import EXPECTED_HEADER
from gridflow.session import new_run_dir
from gridflow.streaming.folder import WatchedFolder, folder_stream
from gridflow.streaming.readings import ReadingStreamJob, combine_freshness, freshness_parts, hourly_windows
from gridflow.streaming.topic import NoticeIntake


def test_a_late_line_rewrites_one_feed_day(spark):
    batches = [
        [("a.csv", 1, "A", "2024-01-01 00:00:00", "5"), ("a.csv", 2, "A", "2024-01-02 00:00:00", "7"), ("a.csv", 3, "A", "never", "1"), ("a.csv", 3, "A", "2024-01-05 00:00", "1", 15)],
        [("b.csv", 1, "B", "2024-01-01 00:30:00", "9"), ("b.csv", 2, "A", "2024-01-01T00:00", "99")],
        [("c.csv", 1, "a ", "2024-01-01 01:00:00", "3"), ("x.csv", 1, "A", "2024-01-01 02:00", "4"), ("c.csv", 2, None, "2024-01-01 00:00", "2")],
    ]
    landed = landed_entries(spark, [("a.csv", 1), ("b.csv", 2), ("c.csv", 3), ("x.csv", 4, "other")])
    job = ReadingStreamJob(SimpleNamespace(landed_files=landed), ep.fresh_lakehouse(spark, "latetest"))
    for number, lines in enumerate(batches):
        job.process(raw_lines(spark, lines), number)
    job.process(raw_lines(spark, batches[-1]), 2)  # the last batch runs again

    rewritten = job.daily_log.read().where("batch_id = 2").select("feed_code", "day", "total_generation_mwh")
    assert sorted(map(tuple, rewritten.collect()), key=str) == [("A", dt.date(2024, 1, 1), 8.0), (None, dt.date(2024, 1, 1), 2.0)]
    silver = build_silver(raw_lines(spark, sum(batches, [])), landed)
    assert same_rows(job.silver().drop("loaded_at"), silver.drop("loaded_at"))
    assert same_rows(job.daily_mix(), daily_generation_mix(silver))
    assert same_rows(job.hourly_demand(), hourly_windows(silver))
    assert same_rows(job.freshness(), combine_freshness(freshness_parts(silver, landed)))
    dropped = {(r["file_name"], r["line_no"]): (r["reason"], r["occurrences"]) for r in job.quarantine().collect()}
    assert dropped == {("a.csv", 3): ("field_count", 2), ("b.csv", 2): ("duplicate", 1), ("x.csv", 1): ("bad_file", 1)}


def test_topic_records_are_kept_once(spark):
    """Records as a topic delivers them, some delivered again in a later batch."""
    at = lambda second: dt.datetime(2024, 1, 1, 0, 0, second)
    said = lambda name: f'{{"filename": "{name}", "filepath": "in/{name}"}}'.encode()
    batches = [
        [(0, 5, at(3), said("a")), (0, 6, at(4), b"not json"), (1, 5, at(1), said("a"))],
        [(0, 5, at(3), said("a")), (0, 7, at(9), None), (1, 6, at(2), said("b")), (1, 6, at(2), said("c")), (1, 5, at(8), said("z"))],
    ]
    job = NoticeIntake(ep.fresh_lakehouse(spark, "topictest"))
    for number, records in enumerate([*batches, batches[1]]):
        job.process(spark.createDataFrame(records, "partition int, offset long, timestamp timestamp, value binary"), min(number, 1))
    rows = [(r["topic_partition"], r["partition_offset"], r["filename"], r["valid"], r["first_notice"]) for r in job.notices().collect()]
    assert sorted(rows) == [(0, 5, "a", True, False), (0, 6, None, False, False), (0, 7, None, False, False), (1, 5, "a", True, True), (1, 6, "b", True, True)]


@pytest.fixture
def watched(spark, tmp_path):
    job = WatchedFolder(ep.fresh_lakehouse(spark, "watchtest"), str(tmp_path))
    checkpoint = new_run_dir(spark, "watchtest")

    def run() -> dict:
        job.start(folder_stream(spark, str(tmp_path)), checkpoint).awaitTermination()
        return {r["file_name"]: (r["status"], r["reason"], r["n_new_readings"], r["archived"]) for r in job.statuses().collect()}

    return job, str(tmp_path), run


def test_files_dropped_into_a_folder_load_once(spark, watched):
    job, folder, run = watched
    first = "\n".join([EXPECTED_HEADER, line("A", "2024-01-01 00:00"), line("A", "2024-01-01 01:00")])
    drop(folder, "one.csv", first, 0)
    drop(folder, "bad[1].csv", "x,y\n1,2\n", 1)
    drop(folder, "empty.csv", "", 1)
    drop(folder, "notes.txt", "x", 1)
    before = run()
    assert before == {"one.csv": ("loaded", None, 2, True), "bad[1].csv": ("failed", "unexpected header", 0, False), "empty.csv": ("failed", "empty", 0, False)}
    assert {f for f in os.listdir(folder) if not f.startswith(".")} == {"bad[1].csv", "empty.csv", "notes.txt", "processed"}

    drop(folder, "one.csv", first.replace("A,", "B,"), 2)  # the name again
    drop(folder, "two.csv", "\n".join([EXPECTED_HEADER, line("A", "2024-01-01 01:00", "99"), line("A", "2024-02-01 00:00")]), 3)
    after = run()
    assert after == before | {"two.csv": ("loaded", None, 1, True)}
    assert job.lake.read_silver().count() == sum(s[2] for s in after.values())

    # A batch that runs again after its files were moved reads none of them.
    batch = job.log.read().agg(F.max("batch_id")).first()[0]
    job.process(None, batch)
    assert {r["file_name"] for r in job.statuses().where("archived").collect()} == {"one.csv", "two.csv"}


def test_one_unreadable_file_fails_alone(spark, watched):
    job, folder, _ = watched
    names = [f"f{i}.csv" for i in range(3)]
    for i, name in enumerate(names):
        drop(folder, name, "\n".join([EXPECTED_HEADER, line("A", f"2024-01-01 0{i}:00")]), i)
    paths = [f"file:{folder}/{name}" for name in [*names, "gone.csv"]]
    job.process(spark.createDataFrame([(p,) for p in paths], "path string"), 0)
    statuses = {r["file_name"]: r["status"] for r in job.statuses().collect()}
    assert statuses == dict.fromkeys(names, "loaded") | {"gone.csv": "failed"}
