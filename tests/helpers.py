"""Comparison helpers: run reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from gridflow.schema import EXPECTED_HEADER, LANDED_FILES_SCHEMA, READING_FIELDS

TABLES = ["grid_feeds", "landed_files", "raw_readings", "file_notices"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))
    return a == b


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the SQL result hold the same columns and rows."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]


RAW_SCHEMA = "file_name string, line_no int, n_fields int, " + ", ".join(f"{c} string" for c in READING_FIELDS)


def raw_lines(spark, lines: list[tuple]):
    """Made-up raw readings from ``(file, line number, feed, instant, generation)`` and, if
    given, the number of fields and the remark."""
    rows = []
    for file, number, feed, at, generation, *more in lines:
        n_fields, remark = (*more, *(16, "nan")[len(more) :])
        rows.append((file, number, n_fields, feed, at, generation, *["1"] * 12, remark))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def landed_entries(spark, files: list[tuple]):
    """Made-up listing entries from ``(file, day of February 2024)`` and, if given, the header."""
    rows = [(i, f"incoming/{f}", f, False, 1, dt.datetime(2024, 2, day), *(header or [EXPECTED_HEADER])) for i, (f, day, *header) in enumerate(files, 1)]
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


def same_rows(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
