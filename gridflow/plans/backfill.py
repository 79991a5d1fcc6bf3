"""Historical readings kept in workbooks, turned into CSV files and loaded from there.

The CSV files stay beside the layers, one for each workbook, as the text that bronze was
loaded from. Run it on a folder as often as workbooks arrive, with::

    python -m gridflow.plans.backfill --path FOLDER --root DIR
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.silver import first_arrival
from gridflow.plans.archive import load_csv_files
from gridflow.plans.lakehouse import Lakehouse
from gridflow.schema import READING_FIELDS
from gridflow.sources.archive import landed_files
from gridflow.sources.csv import EXPORT_OPTIONS
from gridflow.sources.workbook import read_sheets

REPORT_TABLE = ("bronze", "workbook_report")


def write_sheets(sheets: DataFrame, path: str) -> None:
    """One CSV file for each workbook, in a folder named for its ``file_id``; rows keep their order."""
    rows = sheets.where("sheet_row > 0").repartition("file_id").sortWithinPartitions("file_id", "sheet_row")
    rows.select("file_id", *READING_FIELDS).write.partitionBy("file_id").options(**EXPORT_OPTIONS).csv(path)


def backfill_workbooks(lake: Lakehouse, workbooks: DataFrame) -> DataFrame:
    """Load ``workbooks`` (``file_id, file_name, modified_at, content``) that no earlier run
    has seen, and bring all layers up to date.

    Returns ``file_id, file_name, n_rows, n_columns, status, reason`` of every workbook so
    far: 'loaded', 'repeat' (an earlier one of that name can be loaded) or 'failed'.
    """
    lake.create_layers()
    seen = lake.has_table(*REPORT_TABLE)
    if seen:
        known = lake.stage(lake.read(*REPORT_TABLE))
        workbooks = workbooks.join(known.select("file_id"), "file_id", "left_anti")
    sheets = lake.stage(read_sheets(workbooks))
    read = sheets.groupBy("file_id", "file_name", "modified_at").agg(F.count_if(F.col("sheet_row") > 0).alias("n_rows"), F.max("n_columns").alias("n_columns"), F.max("reason").alias("reason"))
    first = first_arrival(read.where("reason IS NULL"), ["file_name"], order=["modified_at", "file_id"])
    if seen:
        first = first.join(known.where("status = 'loaded'").select("file_name"), "file_name", "left_anti")
    first = lake.stage(first.select("file_id", "file_name", "modified_at", F.lit("loaded").alias("status")))

    path = f"{lake.root.rstrip('/')}/workbooks/{uuid.uuid4().hex}"
    chosen = sheets.join(first.select("file_id"), "file_id", "left_semi")
    if not chosen.where("sheet_row > 0").isEmpty():
        write_sheets(chosen, path)
        written = lake.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
        load_csv_files(lake, written.select("file_id", "content").join(first.drop("status"), "file_id"))
    status = F.when(F.col("reason").isNotNull(), "failed").otherwise(F.coalesce("status", F.lit("repeat")))
    report = read.join(first.select("file_id", "status"), "file_id", "left").select("file_id", "file_name", "n_rows", "n_columns", status.alias("status"), "reason")
    lake.append(*REPORT_TABLE, report) if seen else lake.write_table(*REPORT_TABLE, report)
    return lake.read(*REPORT_TABLE)


def main(argv: list[str] | None = None) -> None:
    from gridflow.session import job_session

    parser = argparse.ArgumentParser(prog="gridflow.plans.backfill")
    parser.add_argument("--path", required=True, help="a workbook, or a folder of them")
    parser.add_argument("--root", required=True, help="shared folder for the layers")
    args = parser.parse_args(argv)
    spark = job_session("gridflow-backfill")
    backfill_workbooks(Lakehouse(spark, args.root), landed_files(spark, args.path, "*.xlsx")).show(truncate=False)


if __name__ == "__main__":
    main()
