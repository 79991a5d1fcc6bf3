"""Batch jobs over the layers: build silver, build gold, full rebuild.

Each job writes its layer and reads it back before the next stage, so the
stages share data only through stored tables. Run one from the shell with::

    python -m gridflow.plans.jobs full-rebuild --tables DIR --root DIR
    python -m gridflow.plans.jobs build-silver --tables DIR --root DIR
    python -m gridflow.plans.jobs build-gold --root DIR
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.expressions import month_of, parse_reading_time
from gridflow.operators import reports
from gridflow.operators.bronze import accepted_files, bronze_lines, classify_bronze
from gridflow.operators.silver import build_silver, silver_drop_counts, silver_from_candidates
from gridflow.plans.lakehouse import BRONZE_TABLE, Lakehouse
from gridflow.sources.tables import GridTables


def write_silver_from_tables(
    tables: GridTables, lake: Lakehouse, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Build silver from the landed tables, store it and return it read back."""
    silver = build_silver(tables.raw_readings, tables.landed_files, loaded_at)
    return lake.write_silver(silver)


def build_silver_job(tables: GridTables, lake: Lakehouse, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write silver and report the lines it dropped, by reason (reason, n_lines)."""
    write_silver_from_tables(tables, lake, loaded_at)
    return silver_drop_counts(tables.raw_readings, tables.landed_files)


def build_gold(lake: Lakehouse) -> DataFrame:
    """Replace the three gold tables from stored silver; return (tbl, n) per table.

    The daily-against-monthly table joins the two stored gold tables instead
    of recomputing them from silver.
    """
    refresh_gold(lake, lake.read_silver())
    return lake.row_counts(["daily_generation_mix", "monthly_demand_summary", "daily_vs_monthly"])


def refresh_gold(lake: Lakehouse, silver: DataFrame) -> None:
    """Write the three gold tables from ``silver``."""
    daily = lake.write_gold("daily_generation_mix", reports.daily_generation_mix(silver))
    monthly = lake.write_gold("monthly_demand_summary", reports.monthly_demand_summary(silver))
    lake.write_gold("daily_vs_monthly", reports.daily_vs_monthly(daily, monthly))


def refresh_gold_pairs(lake: Lakehouse, silver: DataFrame, pairs: DataFrame, months: list) -> None:
    """Replace the gold rows of some (feed_code, month) pairs; ``silver`` holds all
    readings of those pairs and no others."""
    daily = lake.stage(reports.daily_generation_mix(silver))
    monthly = lake.stage(reports.monthly_demand_summary(silver))
    lake.replace_pairs("gold", "daily_generation_mix", daily.withColumn("_pm", F.trunc("day", "month")), pairs, months, "_pm")
    lake.replace_pairs("gold", "monthly_demand_summary", monthly.withColumn("_pm", F.col("month")), pairs, months, "_pm")
    both = reports.daily_vs_monthly(daily, monthly).withColumn("_pm", F.trunc("day", "month"))
    lake.replace_pairs("gold", "daily_vs_monthly", both, pairs, months, "_pm")


def bronze_partitioned(lines: DataFrame, batch: str) -> DataFrame:
    """Add bronze's partition columns: the month the instant names, and the batch."""
    return lines.withColumn("month", month_of(parse_reading_time("datetime"))).withColumn(
        "load_batch", F.lit(batch)
    )


def load_bronze(tables: GridTables, lake: Lakehouse, batch: str = "full") -> DataFrame:
    """Replace bronze with the lines of every accepted landed file."""
    files = accepted_files(tables.landed_files)
    lines = bronze_partitioned(bronze_lines(tables.raw_readings, files), batch)
    return lake.write_table(*BRONZE_TABLE, rebalance_by_month(lines), partition_by=["month", "load_batch"])


def rebalance_by_month(lines: DataFrame) -> DataFrame:
    """Shuffle lines by month with adaptive rebalancing: a large month is split
    over several tasks and small months are packed together, and every task
    writes into one month folder. Unlike range partitioning it needs no
    sampling pass over the input."""
    return lines.hint("rebalance", "month")


def silver_from_bronze(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    candidates = classify_bronze(bronze).where(F.col("reason").isNull()).drop("reason")
    return silver_from_candidates(candidates, loaded_at)


def full_rebuild(tables: GridTables, lake: Lakehouse, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Reset every layer, then rebuild bronze, silver and gold from all landed files.

    Returns the row-count audit for bronze, silver and the first two gold
    tables; running it twice gives the same tables.
    """
    lake.reset_all()
    bronze = load_bronze(tables, lake)
    lake.write_silver(silver_from_bronze(bronze, loaded_at))
    build_gold(lake)
    audit = lake.row_counts(["bronze", "silver", "daily_generation_mix", "monthly_demand_summary"])
    return audit


def layer_reset(lake: Lakehouse, layer: str = "silver") -> DataFrame:
    """Create missing layer namespaces, then drop ``layer`` with all its tables
    and recreate it empty; returns (layer, n_tables) per namespace."""
    lake.create_layers()
    lake.reset_layer(layer)
    rows = [(name, lake.table_count(name)) for name in ("bronze", "silver", "gold")]
    return lake.spark.createDataFrame(rows, "layer string, n_tables bigint")


def truncate_layers(lake: Lakehouse) -> DataFrame:
    """Empty every layer table, keeping its definition; returns (tbl, n,
    same_columns) per table."""
    before = {}
    for label, layer, name in lake.layer_tables():
        before[label] = [(f.name, f.dataType.simpleString()) for f in lake.read(layer, name).schema.fields]
    for _, layer, name in lake.layer_tables():
        lake.truncate(layer, name)
    parts = []
    for label, layer, name in lake.layer_tables():
        t = lake.read(layer, name)
        same = [(f.name, f.dataType.simpleString()) for f in t.schema.fields] == before[label]
        parts.append(t.agg(F.count("*").alias("n")).select(F.lit(label).alias("tbl"), "n", F.lit(same).alias("same_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> None:
    from gridflow.session import job_session
    from gridflow.sources.tables import grid_tables

    parser = argparse.ArgumentParser(prog="gridflow.plans.jobs")
    parser.add_argument("job", choices=["full-rebuild", "build-silver", "build-gold"])
    parser.add_argument("--tables", help="folder holding the landed tables")
    parser.add_argument("--root", required=True, help="shared folder for the layers")
    args = parser.parse_args(argv)
    spark: SparkSession = job_session("gridflow-" + args.job)
    lake = Lakehouse(spark, args.root)
    if args.job == "build-gold":
        lake.create_layers()
        build_gold(lake).show()
        return
    tables = grid_tables(spark, args.tables)
    if args.job == "full-rebuild":
        full_rebuild(tables, lake).show()
    else:
        lake.create_layers()
        build_silver_job(tables, lake).show()


if __name__ == "__main__":
    main()


def _counts_sql(labels: list[str]) -> str:
    from gridflow.operators.reports import DAILY_GENERATION_MIX_SQL, MONTHLY_DEMAND_SUMMARY_SQL
    from gridflow.operators.silver import SILVER_READINGS_SQL
    from gridflow.schema import EXPECTED_HEADER

    parts = {
        "bronze": f"""SELECT count(*) FROM (
            SELECT r.file_name, row_number() OVER (
              PARTITION BY r.file_name, r.feed_code, r.datetime ORDER BY r.line_no) AS rk
            FROM raw_readings r JOIN (
              SELECT DISTINCT file_name FROM landed_files
              WHERE NOT is_dir AND file_name LIKE '%.csv' AND header = '{EXPECTED_HEADER}') a
              ON a.file_name = r.file_name)
            WHERE rk = 1""",
        "silver": f"SELECT count(*) FROM ({SILVER_READINGS_SQL})",
        "daily_generation_mix": f"SELECT count(*) FROM ({DAILY_GENERATION_MIX_SQL})",
        "monthly_demand_summary": f"SELECT count(*) FROM ({MONTHLY_DEMAND_SUMMARY_SQL})",
        "daily_vs_monthly": f"SELECT count(*) FROM ({DAILY_GENERATION_MIX_SQL})",
    }
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS tbl, CAST(({parts[t]}) AS BIGINT) AS n" for t in labels)


# Reference SQL (DuckDB dialect) for the row counts a full rebuild reports.
FULL_REBUILD_SQL = _counts_sql(["bronze", "silver", "daily_generation_mix", "monthly_demand_summary"])

# Reference SQL (DuckDB dialect) for the row counts of a gold rebuild.
BUILD_GOLD_SQL = _counts_sql(["daily_generation_mix", "monthly_demand_summary", "daily_vs_monthly"])

# Reference SQL (DuckDB dialect) for the row-count audit of every layer table.
LAYER_ROW_COUNTS_SQL = _counts_sql(
    ["bronze", "silver", "daily_generation_mix", "monthly_demand_summary", "daily_vs_monthly"]
)

# Reference SQL (DuckDB dialect) for the namespaces after resetting silver: one
# bronze table, an empty silver namespace and the three gold tables.
LAYER_RESET_SQL = """
SELECT layer, CAST(n_tables AS BIGINT) AS n_tables
FROM (VALUES ('bronze', 1), ('silver', 0), ('gold', 3)) t(layer, n_tables)
"""

# Reference SQL (DuckDB dialect) for the tables after truncation: empty, same columns.
TRUNCATE_LAYERS_SQL = """
SELECT tbl, CAST(0 AS BIGINT) AS n, true AS same_columns
FROM (VALUES ('bronze'), ('silver'), ('daily_generation_mix'), ('monthly_demand_summary'),
             ('daily_vs_monthly')) t(tbl)
"""
