"""Hand-checked golden rows: sentinels, duplicates, null groups, zero divisors,
a rounding tie and both outage flags, through silver and the three gold
reports. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.operators import reports
from gridflow.operators.declared import RequiredColumnsViolation, check_required, required_violations
from gridflow.operators.silver import build_silver, silver_drop_counts
from gridflow.schema import EXPECTED_HEADER, LANDED_FILES_SCHEMA, RAW_READINGS_SCHEMA

# Invented readings of one feed: (datetime, 13 measures, remark) per line.
LINES = [
    ("2024-01-31 18:00:00", "1000", "1100", "100", "600", "200", "100", "50", "nan", "nan", "50", "0", "nan", "nan", "nan"),
    ("2024-01-31 18:30:00", "1200", "1200", "0", "700", "200", "150", "50", "10.5", "NULL", "NULL", "20", "NULL", "NULL", "Evening_Peak"),
    ("2024-01-31 19:00:00", "1100", "1300", "200", "650", "200", "150", "50", "0", "1.005", "40", "10", "5.5", "", "evening_peak"),
    ("2024-01-31 19:00:00", "9999", "9999", "0", "9999", "0", "0", "0", "0", "0", "0", "0", "0", "0", "NULL"),
    ("2024-01-31T18:00:00", "8888", "8888", "0", "8888", "0", "0", "0", "0", "0", "0", "0", "0", "0", "NULL"),
    ("2024-02-01 00:00:00", "900", "1000", "50", "NULL", "100", "100", "40", "nan", "nan", "nan", "0", "nan", "nan", "NULL"),
    ("2024-02-29 23:00:00", "800", "1000", "-50", "500", "100", "100", "40", "0", "0", "60", "0", "0", "0", "NULL"),
    ("2024-03-01 00:00:00", "500", "0", "0", "500", "0", "0", "0", "0", "0", "0", "0", "0", "0", "NULL"),
    ("2024-04-01 00:00:00", "700", "nan", "nan", "700", "0", "0", "0", "0", "0", "0", "0", "0", "0", "NULL"),
    ("not-a-date", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "NULL"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("T_202401_000001.csv", i + 1, 16, " tst-0001 ", *line) for i, line in enumerate(LINES)]
    # A header-only copy of another name and an unusable file keep silver unchanged.
    rows.append(("BAD_202401_000002.csv", 1, 16, "TST-0001", "2024-01-31 18:00:00", *["1"] * 13, "x"))
    raw = spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
    at = dt.datetime(2024, 2, 1, 8, 0)
    landed = spark.createDataFrame(
        [
            (1, "incoming/T_202401_000001.csv", "T_202401_000001.csv", False, 900, at, EXPECTED_HEADER),
            (2, "incoming/BAD_202401_000002.csv", "BAD_202401_000002.csv", False, 90, at, "a,b,c"),
        ],
        LANDED_FILES_SCHEMA,
    )
    silver = build_silver(raw, landed).cache()
    return raw, landed, silver


def test_silver_rows_and_drops(golden):
    raw, landed, silver = golden
    assert silver.count() == 7
    assert {r["feed_code"] for r in silver.collect()} == {"TST-0001"}
    first = silver.where(F.col("datetime") == dt.datetime(2024, 1, 31, 18, 0)).first()
    assert first["generation_mw"] == 1000.0 and first["source_line"] == 1
    kept_19 = silver.where(F.col("datetime") == dt.datetime(2024, 1, 31, 19, 0)).first()
    assert kept_19["generation_mw"] == 1100.0 and kept_19["remarks"] == "evening_peak"
    drops = {r["reason"]: r["n_lines"] for r in silver_drop_counts(raw, landed).collect()}
    assert drops == {"bad_file": 1, "bad_datetime": 1, "duplicate": 2}


def test_daily_mix(golden):
    _, _, silver = golden
    d = {r["day"]: r for r in reports.daily_generation_mix(silver).collect()}
    jan = d[dt.date(2024, 1, 31)]
    assert (jan["total_gas_mwh"], jan["total_solar_mwh"], jan["total_wind_mwh"]) == (1950.0, 10.5, 1.01)
    assert (jan["total_import_hvdc_mwh"], jan["total_generation_mwh"], jan["record_count"]) == (90.0, 3300.0, 3)
    feb1 = d[dt.date(2024, 2, 1)]
    assert feb1["total_gas_mwh"] is None and feb1["total_solar_mwh"] == 0.0
    assert sum(r["record_count"] for r in d.values()) == silver.count()


def test_monthly_summary_and_flags(golden):
    _, _, silver = golden
    m = {r["month"]: r for r in reports.monthly_demand_summary(silver).collect()}
    jan = m[dt.date(2024, 1, 1)]
    assert (jan["avg_demand_mw"], jan["peak_demand_mw"], jan["load_shedding_pct"]) == (1200.0, 1300.0, 8.33)
    assert m[dt.date(2024, 2, 1)]["had_outages"] is True
    assert m[dt.date(2024, 3, 1)]["load_shedding_pct"] is None
    apr = m[dt.date(2024, 4, 1)]
    assert apr["avg_demand_mw"] is None and apr["had_outages"] is False
    net = {r["month"]: r["had_outages"] for r in reports.monthly_net_outages(silver).collect()}
    assert net[dt.date(2024, 1, 1)] is True and net[dt.date(2024, 2, 1)] is False


def test_daily_vs_monthly(golden):
    _, _, silver = golden
    daily = reports.daily_generation_mix(silver)
    monthly = reports.monthly_demand_summary(silver)
    v = {r["day"]: r for r in reports.daily_vs_monthly(daily, monthly).collect()}
    assert len(v) == daily.count() == 5
    assert v[dt.date(2024, 1, 31)]["generation_to_monthly_demand_ratio"] == 11.46
    assert v[dt.date(2024, 2, 29)]["generation_to_monthly_demand_ratio"] == 3.33
    assert v[dt.date(2024, 3, 1)]["generation_to_monthly_demand_ratio"] is None


def test_required_columns_reject_the_load(golden):
    raw, landed, _ = golden
    counts = {r["column_name"]: r["n_null"] for r in required_violations(raw, landed).collect()}
    assert counts == {"datetime": 1, "generation_mw": 0, "demand_mw": 1, "load_shedding": 1}
    with pytest.raises(RequiredColumnsViolation):
        check_required(required_violations(raw, landed))
