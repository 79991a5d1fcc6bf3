"""Runnable reports: each function takes a session and the folder holding the
landed tables, runs one job end to end and returns its result DataFrame.

Jobs that store layers write them under a fresh folder inside the shared
folder (``spark.checkpoint.dir``) and return what they read back. Reports that
only need silver compute it in the same plan from the landed tables; in a
deployment they read the stored silver table instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import analytics, approx, audits, declared, history, models, monitoring, national, reports
from gridflow.operators.silver import build_silver
from gridflow.plans import archive, backfill, database, declared_load, delivery, incremental, jobs, recovery, replay, withdraw
from gridflow.plans.lakehouse import Lakehouse
from gridflow.session import new_run_dir
from gridflow.sources import jdbc
from gridflow.sources.tables import GridTables, grid_tables, read_table


def fresh_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """Layers under a new run folder, with catalog names private to this run."""
    tag = uuid.uuid4().hex[:8]
    return Lakehouse(spark, new_run_dir(spark, label), prefix=f"{label}_{tag}_")


def silver_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver computed from the landed tables of ``folder``."""
    t = grid_tables(spark, folder)
    return build_silver(t.raw_readings, t.landed_files)


def stored_silver(spark: SparkSession, folder: str, label: str) -> tuple[Lakehouse, DataFrame]:
    lake = fresh_lakehouse(spark, label)
    lake.create_layers()
    return lake, jobs.write_silver_from_tables(grid_tables(spark, folder), lake)


# -- layers and gold ----------------------------------------------------------


def run_build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver (by month, sorted by feed and instant) and return it."""
    _, silver = stored_silver(spark, folder, "silver")
    return silver


def run_daily_generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily generation mix (computed with silver in the same plan)."""
    lake = fresh_lakehouse(spark, "daily")
    lake.write_gold("daily_generation_mix", reports.daily_generation_mix(silver_of(spark, folder)))
    return lake.gold_report("daily_generation_mix")


def run_monthly_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly demand summary (computed with silver in the same plan)."""
    lake = fresh_lakehouse(spark, "monthly")
    lake.write_gold("monthly_demand_summary", reports.monthly_demand_summary(silver_of(spark, folder)))
    return lake.gold_report("monthly_demand_summary")


def run_monthly_net_outages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_net_outages(silver_of(spark, folder))


def run_daily_vs_monthly(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = stored_silver(spark, folder, "vsmonthly")
    jobs.build_gold(lake)
    return lake.gold_report("daily_vs_monthly")


def run_build_gold(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = stored_silver(spark, folder, "gold")
    return jobs.build_gold(lake)


def run_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "rebuild")
    return jobs.full_rebuild(GridTables(spark, folder), lake)


def run_layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "audit")
    jobs.full_rebuild(GridTables(spark, folder), lake)
    return lake.row_counts()


# -- analytics over silver ----------------------------------------------------


def _feeds(spark: SparkSession, folder: str) -> DataFrame:
    return grid_tables(spark, folder).grid_feeds


def run_interval_weighted_energy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.interval_weighted_energy(silver_of(spark, folder))


def run_hourly_resample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_resample(silver_of(spark, folder))


def run_demand_supply_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demand_supply_gap(silver_of(spark, folder))


def run_import_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.import_share_monthly(silver_of(spark, folder))


def run_daily_import_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_import_totals(silver_of(spark, folder))


def run_renewable_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.renewable_share_daily(silver_of(spark, folder))


def run_fuel_mix_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fuel_mix_share_monthly(silver_of(spark, folder))


def run_load_shedding_events(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.load_shedding_events(silver_of(spark, folder))


def run_shedding_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.shedding_duration_histogram(analytics.load_shedding_events(silver_of(spark, folder)))


def run_peak_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hour_profile(silver_of(spark, folder))


def run_daily_peak_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_peak_time(silver_of(spark, folder))


def run_rolling_7day_generation(spark: SparkSession, folder: str) -> DataFrame:
    daily = reports.daily_generation_mix(silver_of(spark, folder))
    return analytics.rolling_7day_generation(daily)


def run_month_over_month_demand(spark: SparkSession, folder: str) -> DataFrame:
    monthly = reports.monthly_demand_summary(silver_of(spark, folder))
    return analytics.month_over_month_demand(monthly)


def run_top_shedding_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_shedding_days(silver_of(spark, folder))


def run_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yearly_summary(silver_of(spark, folder))


def run_readings_in_utc(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readings_in_utc(silver_of(spark, folder), _feeds(spark, folder))


def run_area_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.area_hourly_rollup(silver_of(spark, folder), _feeds(spark, folder))


def run_anomalous_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.anomalous_days(silver_of(spark, folder))


def run_gap_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gap_interpolation(analytics.hourly_resample(silver_of(spark, folder)))


def run_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.minute_bars(silver_of(spark, folder))


def run_capacity_factor_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.capacity_factor_daily(silver_of(spark, folder), _feeds(spark, folder))


def run_generation_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.generation_balance_check(silver_of(spark, folder))


def run_remarks_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.remarks_profile(silver_of(spark, folder))


def run_feed_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.feed_daily_completeness(silver_of(spark, folder), _feeds(spark, folder))


def run_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reading_gaps(silver_of(spark, folder), _feeds(spark, folder))


def run_readings_outside_service(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readings_outside_service(silver_of(spark, folder), _feeds(spark, folder))


def run_national_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return national.national_monthly_report(silver_of(spark, folder), _feeds(spark, folder))


def run_area_outage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the outage events of all feeds, then merge them by area."""
    lake = fresh_lakehouse(spark, "incidents")
    events = lake.stage(analytics.load_shedding_events(silver_of(spark, folder)))
    return national.area_outage_incidents(events, _feeds(spark, folder))


def run_monthly_summary_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_summary_revisions(silver_of(spark, folder), grid_tables(spark, folder).landed_files)


def run_path_differences_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return history.path_differences_daily(t.raw_readings, t.landed_files)


# -- source-quality audits ------------------------------------------------------


def run_bad_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.bad_value_audit(t.raw_readings, t.landed_files)


def run_feed_code_conformance(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.feed_code_conformance(t.raw_readings, t.grid_feeds)


def run_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.duplicate_conflicts(t.raw_readings, t.landed_files)


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.late_arrivals(silver_of(spark, folder), t.landed_files)


def run_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.header_validation(t.raw_readings, t.landed_files)


def run_duplicate_file_content(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.duplicate_file_content(t.raw_readings, t.landed_files)


def run_arrival_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return audits.arrival_volume_daily(t.raw_readings, t.landed_files, silver_of(spark, folder))


def run_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return delivery.delivery_audit(t.landed_files, t.file_notices, t.raw_readings)


# -- the declared-table load ------------------------------------------------------


def run_required_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return declared.required_violations(t.raw_readings, t.landed_files)


def run_sql_path_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the declared silver rows into a fixed-DDL table and return it."""
    t = grid_tables(spark, folder)
    lake = fresh_lakehouse(spark, "declared")
    lake.create_layers()
    rows = declared.declared_silver_rows(t.raw_readings, t.landed_files)
    return declared.insert_declared(spark, lake.table("silver", "readings_declared"), rows)


def run_sql_path_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The declared path's daily mix, stored with CREATE TABLE AS SELECT."""
    t = grid_tables(spark, folder)
    lake = fresh_lakehouse(spark, "declared_mix")
    lake.create_layers()
    rows = declared.declared_silver_rows(t.raw_readings, t.landed_files)
    stored = declared.insert_declared(spark, lake.table("silver", "readings_declared"), rows)
    return lake.create_table_as("gold", "daily_generation_mix", reports.daily_generation_mix(stored))


def run_declared_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file into the declared table, or reject it whole."""
    return declared_load.load_declared(grid_tables(spark, folder), fresh_lakehouse(spark, "declared_load"))


# -- layers, incremental loads and reads --------------------------------------------


def run_layer_reset(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "reset")
    jobs.full_rebuild(GridTables(spark, folder), lake)
    return jobs.layer_reset(lake, "silver")


def run_truncate_layers(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "truncate")
    jobs.full_rebuild(GridTables(spark, folder), lake)
    return jobs.truncate_layers(lake)


def run_time_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """The central feed's readings for March 2024, read from stored silver."""
    lake, _ = stored_silver(spark, folder, "range")
    return lake.read_silver_range("NCC-MAIN", "2024-03-01 00:00:00", "2024-04-01 00:00:00")


def run_append_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "append")
    return incremental.append_and_refresh(GridTables(spark, folder), lake)


def run_silver_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest newly named CSV arrival into the silver of everything before it."""
    t = GridTables(spark, folder)
    lake = fresh_lakehouse(spark, "merge")
    return incremental.silver_merge_batch(t, lake, incremental.latest_new_file(t.landed_files))


def run_withdraw_file(spark: SparkSession, folder: str) -> DataFrame:
    """Take back the file that silver took most readings from."""
    lake = fresh_lakehouse(spark, "withdraw")
    jobs.full_rebuild(grid_tables(spark, folder), lake)
    return withdraw.withdraw_file(lake, withdraw.file_with_most_readings(lake.read_silver()))


def run_header_recovery_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build all layers, then add what files with another header still hold."""
    lake = fresh_lakehouse(spark, "recovery")
    tables = grid_tables(spark, folder)
    jobs.full_rebuild(tables, lake)
    return recovery.recover_by_header(tables, lake)


# -- sketches and samples --------------------------------------------------------


def run_approx_distinct_instants(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return approx.approx_distinct_instants(t.raw_readings, t.landed_files)


def run_approx_demand_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_demand_percentiles(silver_of(spark, folder))


def run_approx_heavy_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_feeds(grid_tables(spark, folder).raw_readings)


def run_sampled_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    return approx.sampled_quality_audit(t.raw_readings, t.landed_files)


# -- replay split and connectors ------------------------------------------------------

# In-process Derby: a database only this process sees, opened without a server or port.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def run_ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    t = grid_tables(spark, folder)
    out = new_run_dir(spark, "split") + "/parts"
    return replay.ordered_split(spark, t.raw_readings, t.landed_files, out)


def run_jdbc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Silver through an in-process Derby table: append, append, overwrite."""
    url = f"jdbc:derby:memory:gridflow_{uuid.uuid4().hex[:8]};create=true"
    silver = silver_of(spark, folder)
    lake = fresh_lakehouse(spark, "jdbc")
    stored = lake.write_silver(silver)
    return jdbc.jdbc_round_trip(spark, stored, url, "silver_readings", {"driver": DERBY_DRIVER})


def run_database_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Store every layer in a database, and return each day against its month's demand."""
    url = f"jdbc:derby:memory:gridflow_{uuid.uuid4().hex[:8]};create=true"
    layers = database.DatabaseLayers(spark, url, {"driver": DERBY_DRIVER}, rename="RENAME TABLE {old} TO {new}")
    database.load_new_files(grid_tables(spark, folder), layers)
    database.refresh(layers)
    return layers.read(database.DAILY_VS_MONTHLY).orderBy("feed_code", "day")


# -- models ---------------------------------------------------------------------------


def run_kmeans_daily_load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    hourly = analytics.hourly_resample(silver_of(spark, folder))
    return models.kmeans_profiles(models.daily_profiles(hourly))


def run_demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    lake, silver = stored_silver(spark, folder, "forecast")
    return models.demand_forecast(analytics.hourly_resample(silver), silver)


def run_shedding_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.shedding_risk(silver_of(spark, folder))


# -- whole files, and reports that watch the data -----------------------------------


def run_csv_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived CSV files into fresh layers and return silver."""
    lake = fresh_lakehouse(spark, "archive")
    files = read_table(spark, folder, "archive_files").where("file_name LIKE '%.csv'")
    archive.load_csv_files(lake, files.withColumnRenamed("archive_id", "file_id"))
    return lake.read_silver().drop("source_line", "loaded_at")


def run_workbook_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived workbooks into fresh layers and return silver."""
    lake = fresh_lakehouse(spark, "backfill")
    files = read_table(spark, folder, "archive_files").where("file_name LIKE '%.xlsx'")
    backfill.backfill_workbooks(lake, files.withColumnRenamed("archive_id", "file_id"))
    return lake.read_silver().drop("source_line", "loaded_at")


def run_feed_energy_balance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly generation less sources and imports, per feed."""
    return monitoring.energy_balance_monthly(silver_of(spark, folder))


def run_remarks_allowed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of remarks outside the allowed values, per feed and month."""
    return monitoring.remarks_outside_allowed(silver_of(spark, folder))


def run_correction_impact_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose generation would change if later corrections counted."""
    t = grid_tables(spark, folder)
    return monitoring.correction_impact_daily(t.raw_readings, t.landed_files)


def run_grid_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build all layers, then answer by SQL over the stored gold tables."""
    lake, _ = stored_silver(spark, folder, "report")
    jobs.build_gold(lake)
    return lake.sql(reports.GRID_PERFORMANCE_SQL)
