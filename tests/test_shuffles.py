"""What large tables are shuffled as: rows go to their groups before they are sorted or widened."""

from __future__ import annotations

from pyspark.sql import functions as F
from gridflow.operators.silver import first_arrival
from tests.helpers import landed_entries, raw_lines


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_arrival_sorts_only_behind_the_shuffle(spark):
    rows = spark.range(10).select((F.col("id") % 3).alias("key"), "id")
    first = first_arrival(rows, ["key"], [-F.col("id")])
    read = physical(first).split("Exchange hashpartitioning(key")
    assert len(read) == 2 and "Sort" not in read[1]
    assert sorted(map(tuple, first.collect())) == [(0, 9), (1, 7), (2, 8)]


def two_files(spark):
    """Made-up readings: the second file repeats the first, the third has another value."""
    lines = [(f, n, "A-1", f"2024-01-01 0{n}:00:00", "5" if f != "c.csv" else "6") for f in ("a.csv", "b.csv", "c.csv") for n in (1, 2)]
    return raw_lines(spark, lines), landed_entries(spark, [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)])
