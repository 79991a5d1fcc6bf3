"""The declared-table load: silver as a fixed-DDL insert builds it.

Whole-number measures must be written as plain integers ('12.0' is null),
nothing is deduplicated, and the table's ``loaded_at`` column takes its
default when the insert omits it. The daily mix over these rows therefore
counts repeated and corrected readings more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.expressions import EDGE_SPACE_PATTERN
from gridflow.functions.sql_text import r2
from gridflow.operators.silver import classify_lines
from gridflow.schema import MEASURES, WHOLE_NUMBER_MEASURES

DECLARED_COLUMNS = ["file_name", "line_no", "feed_code", "datetime", *MEASURES, "remarks"]

# The required (NOT NULL) columns of the declared silver table.
REQUIRED_COLUMNS = ["datetime", "generation_mw", "demand_mw", "load_shedding"]


class RequiredColumnsViolation(ValueError):
    """Raised when a load would put nulls into required columns."""


def strict_usable_lines(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Usable lines (repeats included), typed with strict whole numbers; the
    instant may still be null."""
    c = classify_lines(raw, landed, strict_whole_numbers=True)
    return c.where(F.col("reason").isNull() | (F.col("reason") == "bad_datetime"))


def declared_silver_rows(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows the declared load inserts: every usable line with a readable instant."""
    return strict_usable_lines(raw, landed).where(F.col("datetime").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *DECLARED_COLUMNS[2:]
    )


def required_violations(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Nulls per required column over the typed usable lines: (column_name, n_null)."""
    lines = strict_usable_lines(raw, landed)
    wide = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in REQUIRED_COLUMNS])
    return wide.select(F.inline(rows))


def check_required(violations: DataFrame) -> None:
    """Fail before writing when any required column would receive a null."""
    bad = violations.where(F.col("n_null") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column_name']}={r['n_null']}" for r in bad)
        raise RequiredColumnsViolation(f"required columns would receive nulls: {detail}")


def declared_table_ddl(table: str) -> str:
    """DDL of the declared silver table; ``loaded_at`` defaults to the load time."""
    cols = ", ".join(
        ["file_name STRING", "line_no INT", "feed_code STRING", "datetime TIMESTAMP_NTZ"]
        + [f"{m} DOUBLE" for m in MEASURES]
        + ["remarks STRING", "loaded_at TIMESTAMP_NTZ DEFAULT localtimestamp()"]
    )
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet"


def insert_declared(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Insert ``rows`` into the declared table, omitting ``loaded_at`` so that it
    takes its default, and return the table."""
    spark.sql(declared_table_ddl(table))
    view = f"declared_rows_{abs(hash(table))}"
    rows.select(*DECLARED_COLUMNS).createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} ({', '.join(DECLARED_COLUMNS)}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def _strict_sql(col: str) -> str:
    if col in WHOLE_NUMBER_MEASURES:
        return f"CASE WHEN regexp_full_match(r.{col}, '-?[0-9]+') THEN CAST(r.{col} AS DOUBLE) END AS {col}"
    return f"CASE WHEN regexp_full_match(r.{col}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(r.{col} AS DOUBLE) END AS {col}"


def _strict_lines_sql() -> str:
    from gridflow.schema import EXPECTED_HEADER

    measures = ",\n  ".join(_strict_sql(m) for m in MEASURES)
    return f"""
SELECT r.file_name, r.line_no,
  upper(regexp_replace(r.feed_code, '{EDGE_SPACE_PATTERN}', '', 'g')) AS feed_code,
  CASE WHEN regexp_full_match(r.datetime,
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
       THEN try_cast(replace(r.datetime, 'T', ' ') AS TIMESTAMP) END AS datetime,
  {measures},
  CASE WHEN r.remarks IN ('', 'nan', 'NULL') THEN NULL ELSE r.remarks END AS remarks
FROM raw_readings r
JOIN (SELECT file_name FROM landed_files WHERE NOT is_dir GROUP BY file_name
      HAVING bool_or(coalesce(header = '{EXPECTED_HEADER}', false))) a ON a.file_name = r.file_name
WHERE r.n_fields = 16
"""


# Reference SQL (DuckDB dialect) for the null counts of the required columns.
REQUIRED_VIOLATIONS_SQL = "WITH p AS (" + _strict_lines_sql() + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM p"
    for c in REQUIRED_COLUMNS
)

# Reference SQL (DuckDB dialect) for the declared path's daily generation mix.
SQL_PATH_DAILY_MIX_SQL = f"""
WITH p AS (SELECT * FROM ({_strict_lines_sql()}) WHERE datetime IS NOT NULL)
SELECT feed_code, CAST(datetime AS DATE) AS day,
  {r2('sum(gas)')} AS total_gas_mwh,
  {r2('sum(liquid_fuel)')} AS total_liquid_fuel_mwh,
  {r2('sum(coal)')} AS total_coal_mwh,
  {r2('sum(hydro)')} AS total_hydro_mwh,
  {r2('sum(coalesce(solar, 0))')} AS total_solar_mwh,
  {r2('sum(coalesce(wind, 0))')} AS total_wind_mwh,
  {r2('sum(coalesce(india_bheramara_hvdc, 0))')} AS total_import_hvdc_mwh,
  {r2('sum(generation_mw)')} AS total_generation_mwh,
  CAST(count(*) AS BIGINT) AS record_count
FROM p GROUP BY 1, 2
"""
