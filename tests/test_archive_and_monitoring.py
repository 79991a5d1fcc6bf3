"""Real CSV files through all layers, and reports that watch the data, on rows
written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridflow.functions.expressions import round_half_away
from gridflow.plans.archive import load_csv_files
from gridflow.schema import EXPECTED_HEADER, LANDED_FILES_SCHEMA, MEASURES


def line(feed: str, at: str, generation: str = "10", remarks: str = "nan") -> str:
    return ",".join([feed, at, generation, *["1"] * 12, remarks])


def drop(folder: str, name: str, content: str | bytes, hour: int) -> None:
    """Put a file into the landing folder, as if it had come at that hour."""
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(content if isinstance(content, bytes) else content.encode())
    os.utime(path, (1_700_000_000 + 3600 * hour,) * 2)


@pytest.fixture
def reported_twice(spark):
    """Made-up lines: one instant reported alike twice, one corrected later, one corrected to nothing."""
    fields = ["feed_code", "datetime", *MEASURES, "remarks"]
    reports = [("f1.csv", 1, "00:00", "5"), ("f1.csv", 2, "01:00", "6"), ("f1.csv", 3, "02:00", "7"), ("f2.csv", 1, "00:00", "5"), ("f2.csv", 2, "01:00", "8"), ("f2.csv", 3, "02:00", "nan")]
    rows = [(f, n, 16, "A", f"2024-01-01 {t}", g, *["1"] * 12, "nan") for f, n, t, g in reports]
    raw = spark.createDataFrame(rows, "file_name string, line_no int, n_fields int, " + ", ".join(f"{c} string" for c in fields))
    landed = [(i, f"incoming/{f}", f, False, 1, dt.datetime(2024, 2, i), EXPECTED_HEADER) for i, f in ((1, "f1.csv"), (2, "f2.csv"))]
    return raw, spark.createDataFrame(landed, LANDED_FILES_SCHEMA)


def test_halves_round_away_from_zero_once(spark):
    values = [(0.59604969, 0.596), (1.005, 1.005), (-0.00005, -0.0001), (0.1 + 0.2, 0.3)]
    rows = spark.createDataFrame(values, "x double, want double").select(round_half_away("x", 4).alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in rows)
