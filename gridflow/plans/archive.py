"""Load real CSV files into bronze, silver and gold.

Run it on one file, or on a folder as often as files arrive, with::

    python -m gridflow.plans.archive --path FILE_OR_FOLDER --root DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.plans.incremental import PLAN_TABLE, append_lines, plan_batches
from gridflow.plans.lakehouse import Lakehouse
from gridflow.sources.archive import UNREADABLE, csv_files, has_expected_header, read_lines

STATUS_TABLE = ("bronze", "archive_status")


def file_statuses(files: DataFrame) -> DataFrame:
    """``file_id, file_name, modified_at, status, reason``: of each name the earliest
    file with the expected header is to be 'loaded' and the later ones are a
    'repeat'; files without that header have 'failed'."""
    good = has_expected_header(F.col("content"))
    earlier = Window.partitionBy("file_name").orderBy("modified_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    empty = F.coalesce(F.length("content"), F.lit(0)) == 0
    checked = files.select("file_id", "file_name", "modified_at", good.alias("good"), F.when(~good, F.when(empty, "empty").otherwise("unexpected header")).alias("reason"))
    checked = checked.withColumn("before", F.coalesce(F.max("good").over(earlier), F.lit(False)))
    status = F.when(~F.col("good"), "failed").when(F.col("before"), "repeat").otherwise("loaded")
    return checked.select("file_id", "file_name", "modified_at", status.alias("status"), "reason")


def load_csv_files(lake: Lakehouse, files: DataFrame, files_per_batch: int = 1_000) -> DataFrame:
    """Load ``file_id, file_name, modified_at, content`` that no earlier run has seen,
    bring all layers up to date, and return the status of every file so far.

    A file that can't be read is recorded with its reason, and the others go on.
    Statuses are recorded batch by batch, so a stopped run resumes where it was.
    """
    lake.create_layers()
    statuses = file_statuses(files)
    if lake.has_table(*STATUS_TABLE):
        done = lake.stage(lake.read(*STATUS_TABLE))
        loaded = done.where("status = 'loaded'").select("file_name", F.lit("repeat").alias("again"))
        statuses = statuses.join(done.select("file_id"), "file_id", "left_anti").join(loaded, "file_name", "left")
        again = (F.col("status") == "loaded") & F.col("again").isNotNull()
        statuses = statuses.select("file_id", "file_name", "modified_at", F.when(again, "repeat").otherwise(F.col("status")).alias("status"), "reason")
    statuses = lake.stage(statuses)
    accepted = statuses.where("status = 'loaded'")
    plan_batches(lake, accepted.select("file_id", "file_name", "modified_at"), files_per_batch)
    if lake.has_table(*PLAN_TABLE):
        planned = lake.stage(lake.read(*PLAN_TABLE).join(accepted.select("file_id"), "file_id", "left_semi"))
        for row in planned.groupBy("batch").agg(F.min("modified_at").alias("at")).orderBy("at").collect():
            batch = planned.where(F.col("batch") == row["batch"])
            lines = lake.stage(read_lines(files.join(batch.select("file_id"), "file_id", "left_semi")))
            append_lines(lake, lines.where(F.col("n_fields") != UNREADABLE), row["batch"])
            failed = lines.where(F.col("n_fields") == UNREADABLE).select("file_name", F.col("remarks").alias("why"))
            outcome = F.when(F.col("why").isNull(), "loaded").otherwise("failed")
            _record(lake, batch.join(failed, "file_name", "left").select("file_id", "file_name", "modified_at", outcome.alias("status"), F.col("why").alias("reason")))
    _record(lake, statuses.where("status <> 'loaded'"))
    return lake.read(*STATUS_TABLE)


def _record(lake: Lakehouse, rows: DataFrame) -> None:
    if lake.has_table(*STATUS_TABLE):
        lake.append(*STATUS_TABLE, lake.stage(rows))
    else:
        lake.write_table(*STATUS_TABLE, rows)


def main(argv: list[str] | None = None) -> None:
    from gridflow.session import job_session

    parser = argparse.ArgumentParser(prog="gridflow.plans.archive")
    parser.add_argument("--path", required=True, help="a CSV file, or a folder of them")
    parser.add_argument("--root", required=True, help="shared folder for the layers")
    args = parser.parse_args(argv)
    spark = job_session("gridflow-archive")
    load_csv_files(Lakehouse(spark, args.root), csv_files(spark, args.path)).groupBy("status", "reason").count().show(truncate=False)


if __name__ == "__main__":
    main()
