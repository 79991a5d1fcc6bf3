"""Layers kept in a database, files taken back or rejected, workbooks loaded through CSV
files, and the rules for which line of a file counts; all on made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import uuid
import zipfile
from decimal import Decimal
from types import SimpleNamespace
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F
from tests.helpers import landed_entries, raw_lines, same_rows
from gridflow.plans import  jobs
from gridflow.plans import entrypoints as ep
from gridflow.plans.backfill import backfill_workbooks
from gridflow.plans.declared_load import load_declared
from gridflow.plans.withdraw import withdraw_file
from gridflow.schema import READING_FIELDS

GOLD = ("daily_generation_mix", "monthly_demand_summary", "daily_vs_monthly")


@pytest.fixture(scope="module")
def tables(spark):
    lines = [
        ("a.csv", 1, "A", "2024-01-01 00:00:00", "5", 15),  # a whole line with the same feed and instant follows
        ("a.csv", 2, "A", "2024-01-01 00:00:00", "6"),
        ("a.csv", 3, "A", "2024-03-01 00:00:00", "7"),
        ("a.csv", 4, "A", "unreadable", "7"),
        ("b.csv", 1, "A", "2024-01-01T00:00", "8"),
        ("b.csv", 2, None, "2024-01-02 00:00", "9", 16, "Ünï \t two  spaces "),
        ("c.csv", 1, "B", "2024-01-31 23:59:59", "1"),
        ("c.csv", 2, "B", "2024-01-31 00:00", "nan"),
    ]
    landed = landed_entries(spark, [("a.csv", 2), ("b.csv", 3), ("c.csv", 4), ("late.csv", 1, "another header"), ("late.csv", 9)])
    return SimpleNamespace(raw_readings=raw_lines(spark, lines), landed_files=landed)


def test_a_withdrawn_file_leaves_no_trace(spark, tables):
    lake = ep.fresh_lakehouse(spark, "withdrawtest")
    jobs.full_rebuild(tables, lake)
    rest = SimpleNamespace(raw_readings=tables.raw_readings.where("file_name <> 'a.csv'"), landed_files=tables.landed_files)
    want = ep.fresh_lakehouse(spark, "withdrawwant")
    jobs.full_rebuild(rest, want)
    for _ in range(2):
        changes = sorted(map(tuple, withdraw_file(lake, "a.csv").collect()))
        assert changes == [("A", dt.datetime(2024, 1, 1), "replaced", "b.csv", 1), ("A", dt.datetime(2024, 3, 1), "removed", None, None)]
        assert same_rows(lake.read("bronze", "readings_raw"), want.read("bronze", "readings_raw"))
        assert same_rows(lake.read_silver().drop("loaded_at"), want.read_silver().drop("loaded_at"))
        assert all(same_rows(lake.read_gold(name), want.read_gold(name)) for name in GOLD)


def test_a_file_without_a_required_value_is_rejected_whole(spark, tables):
    lake = ep.fresh_lakehouse(spark, "rejecttest")
    for _ in range(2):
        outcome = {r["file_name"]: tuple(r)[1:] for r in load_declared(tables, lake).collect()}
        assert outcome == {"a.csv": ("rejected", 3, 1, 0), "b.csv": ("loaded", 2, 0, 2), "c.csv": ("rejected", 2, 1, 0)}
        stored = lake.read("silver", "readings_declared")
        assert stored.count() == 2 and stored.where("loaded_at IS NULL").isEmpty()


def test_a_range_read_touches_only_its_months(spark, tables):
    lake = ep.fresh_lakehouse(spark, "monthtest")
    jobs.write_silver_from_tables(tables, lake)
    found = lake.read_silver_range("B", "2024-01-01 00:00:00", "2024-03-01 00:00:00")
    assert found.count() == 2
    assert all("month=2024-01-01" in f for f in found.inputFiles())  # March is stored too


def workbook(rows: list[list], sheet: str = "Sheet1") -> bytes:
    """A made-up workbook whose readings stand in its second sheet."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    place = lambda r, c: f'{chr(65 + c)}{r}'
    cell = lambda r, c, v: f'<c r="{place(r, c)}"><v>{v}</v></c>' if isinstance(v, float) else f'<c r="{place(r, c)}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
    body = "".join(f'<row r="{r}">{"".join(cell(r, c, v) for c, v in enumerate(row) if v is not None)}</row>' for r, row in enumerate(rows, 1))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{relations}"><sheets><sheet name="Notes" r:id="r1"/><sheet name="{sheet}" r:id="r2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/a.xml"/><Relationship Id="r2" Target="worksheets/b.xml"/></Relationships>',
        "xl/worksheets/a.xml": f'<worksheet xmlns="{main}"/>',
        "xl/worksheets/b.xml": f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_workbooks_reach_silver_through_csv_files(spark):
    row = lambda at, generation, remark=None: ["a", at, generation, *[1.0] * 12, remark]
    good = workbook([READING_FIELDS, row(45292.0, 1e-05, 'two\nlines, "quoted"'), row("2024-01-01 00:00:00", 9.0), row(45292.041666666664, 12.5), row("later", 1.0)])
    books = [
        (1, "good.xlsx", 3, good),
        (2, "good.xlsx", 5, workbook([READING_FIELDS, row("2024-01-09 00:00", 1.0)])),
        (3, "cut.xlsx", 1, good[: len(good) // 2]),
        (4, "none.xlsx", 1, None),
        (5, "name.xlsx", 1, workbook([READING_FIELDS], "Data")),
        (6, "header.xlsx", 1, workbook([READING_FIELDS[::-1], row("2024-01-01 00:00", 1.0)])),
    ]
    files = spark.createDataFrame([(i, n, dt.datetime(2024, 2, d), c) for i, n, d, c in books], "file_id long, file_name string, modified_at timestamp_ntz, content binary")
    lake = ep.fresh_lakehouse(spark, "booktest")
    for _ in range(2):
        report = {r["file_id"]: (r["status"], r["n_rows"], r["n_columns"]) for r in backfill_workbooks(lake, files).collect()}
        assert report == {1: ("loaded", 4, 16), 2: ("repeat", 1, 16), 3: ("failed", 0, 0), 4: ("failed", 0, 0), 5: ("failed", 0, 0), 6: ("failed", 0, 16)}
        silver = lake.read_silver().orderBy("datetime").select("feed_code", "datetime", "generation_mw", "remarks", "source_file").collect()
        assert list(map(tuple, silver)) == [
            ("A", dt.datetime(2024, 1, 1), 1e-05, 'two\nlines, "quoted"', "good.xlsx"),
            ("A", dt.datetime(2024, 1, 1, 1), 12.5, None, "good.xlsx"),
        ]
    assert lake.read_gold("daily_generation_mix").agg(F.sum("record_count")).first()[0] == 2
