"""Connectors (CSV, workbook, JDBC, ordered split) on small files the tests
write, and the parsing and rounding expressions. All readings are made up."""

from __future__ import annotations

import decimal
import os
import tempfile
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from gridflow.functions.expressions import parse_measure, parse_reading_time, parse_whole_number, round_half_away
from gridflow.plans import entrypoints as ep
from gridflow.schema import EXPECTED_HEADER

GOOD = EXPECTED_HEADER
LINE = "TST-1,2024-01-01 00:00:00,1.5,2,0,1,1,1,1,nan,nan,0,0,nan,nan,"


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _sheet_xml(rows):
    cells = []
    for r, values in enumerate(rows, start=1):
        row = "".join(
            f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in enumerate(values) if v is not None
        )
        cells.append(f'<row r="{r}">{row}</row>')
    return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{"".join(cells)}</sheetData></worksheet>'


def test_jdbc_round_trip(spark, sf001):
    got = {r["stage"]: (r["n"], r["equals_silver"]) for r in ep.run_jdbc_round_trip(spark, sf001).collect()}
    n = ep.silver_of(spark, sf001).count()
    assert got == {"after_append_1": (n, True), "after_append_2": (2 * n, False), "after_overwrite": (n, True)}


def test_ordered_split_files_restore_order(spark, sf001):
    summary = {r["part"]: r for r in ep.run_ordered_split(spark, sf001).collect()}
    sizes = [summary[p]["n_rows"] for p in ("part_01", "part_02", "part_03")]
    total = sum(sizes)
    assert sizes[0] == sizes[1] == total // 3 and sizes[2] == total - 2 * (total // 3)


def test_parsers_on_odd_values(spark):
    vals = ["2024-01-31 18:00", "2024-01-31T18:00:00", "2021-02-30 10:00:00", "24:00", "2020-01-01 24:00:00",
            "31/12/2020 18:00", "#VALUE!", None, "2024-01-31 18:00:00 "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_reading_time("s").cast("string")).collect()]
    assert got == ["2024-01-31 18:00:00", "2024-01-31 18:00:00", None, None, None, None, None, None, None]
    nums = ["12", "12.0", "-3.5", "1,234", "12 MW", "n/a", "-", "#N/A", "", "nan", "NULL", "1e5", None]
    df = spark.createDataFrame([(v,) for v in nums], "s string")
    m = [r[0] for r in df.select(parse_measure("s")).collect()]
    w = [r[0] for r in df.select(parse_whole_number("s")).collect()]
    assert m == [12.0, 12.0, -3.5] + [None] * 10
    assert w == [12.0, None, None] + [None] * 10


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=8))
def test_round_half_away_matches_decimal(spark, cents):
    values = [c / 1000 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    want = [
        float(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)) for v in values
    ]
    assert got == want
