"""Every report with reference SQL returns what DuckDB computes from the same
tables, on the regular tables and on the odd ones (nulls, repeats, ties)."""

from __future__ import annotations

import pytest

from gridflow.operators import declared
from gridflow.plans import entrypoints as ep
from gridflow.operators.declared import DECLARED_COLUMNS
from gridflow.operators.silver import SILVER_READINGS_SQL
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_silver_matches_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(ep.run_build_silver(spark, folder).drop("loaded_at"), duck(folder), SILVER_READINGS_SQL)


def test_declared_rows_match_reference_sql(spark, sf001):
    rows = ep.run_sql_path_silver(spark, sf001)
    assert rows.where("loaded_at IS NULL").count() == 0
    assert rows.select("loaded_at").distinct().count() == 1
    sql = "SELECT " + ", ".join(DECLARED_COLUMNS) + " FROM (" + declared._strict_lines_sql() + ") WHERE datetime IS NOT NULL"
    assert_same_rows(rows.drop("loaded_at"), duck(sf001), sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_silver_drop_counts_match_reference_sql(spark, data_root, tables):
    from gridflow.operators.silver import SILVER_CANDIDATES_SQL, silver_drop_counts
    from gridflow.schema import EXPECTED_HEADER
    from gridflow.sources.tables import GridTables

    folder = f"{data_root}/{tables}"
    t = GridTables(spark, folder)
    got = {r["reason"]: r["n_lines"] for r in silver_drop_counts(t.raw_readings, t.landed_files).collect()}
    con = duck(folder)
    ok = con.execute(
        f"""SELECT count(*) FILTER (WHERE NOT coalesce(a.ok, false)),
                   count(*) FILTER (WHERE coalesce(a.ok, false) AND r.n_fields <> 16)
            FROM raw_readings r LEFT JOIN (
              SELECT file_name, bool_or(coalesce(header = '{EXPECTED_HEADER}', false)) AS ok
              FROM landed_files WHERE NOT is_dir GROUP BY 1) a ON a.file_name = r.file_name"""
    ).fetchall()[0]
    usable = con.execute(
        f"""SELECT count(*) FROM raw_readings r JOIN (
              SELECT file_name FROM landed_files WHERE NOT is_dir GROUP BY 1
              HAVING bool_or(coalesce(header = '{EXPECTED_HEADER}', false))) a ON a.file_name = r.file_name
            WHERE r.n_fields = 16"""
    ).fetchall()[0][0]
    candidates = con.execute(f"SELECT count(*) FROM ({SILVER_CANDIDATES_SQL})").fetchall()[0][0]
    kept = con.execute(f"SELECT count(*) FROM ({SILVER_READINGS_SQL})").fetchall()[0][0]
    want = {"bad_file": ok[0], "field_count": ok[1], "bad_datetime": usable - candidates, "duplicate": candidates - kept}
    assert got == {k: v for k, v in want.items() if v > 0}
