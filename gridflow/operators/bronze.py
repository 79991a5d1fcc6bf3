"""Bronze: the text lines of accepted landed files.

A landed entry is accepted when it is a file (not a directory) whose name ends
in ``.csv`` and whose header is the expected one; each file name counts once,
at its earliest accepted arrival, so a re-delivered file loads nothing new
(and a name whose first copy was broken loads from its first good copy).
Lines keep their file's earliest arrival over all entries as their arrival
time, the order silver uses. Within one
file, only one line of each raw feed code and raw instant text is kept: the first
with the right field count, else the first. Lines with a wrong field count can
thus stay; silver drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.expressions import clean_remark, parse_measure
from gridflow.operators.silver import TIE_BREAK, classify, file_arrivals, first_arrival
from gridflow.schema import EXPECTED_HEADER, MEASURES, READING_FIELDS

BRONZE_COLUMNS = ["file_name", "line_no", "n_fields", *READING_FIELDS, "arrival"]


def csv_entries(landed: DataFrame) -> DataFrame:
    """Landed entries that are files named ``*.csv``."""
    return landed.where(~F.col("is_dir") & F.col("file_name").endswith(".csv"))


def accepted_files(landed: DataFrame) -> DataFrame:
    """Files to load: the earliest entry of each name with the expected header.

    Columns: file_id, file_name, modified_at (of that entry), arrival (the
    name's earliest arrival over all its entries).
    """
    good = csv_entries(landed).where(F.col("header") == F.lit(EXPECTED_HEADER))
    first = first_arrival(good, ["file_name"], order=["modified_at", "file_id"])
    return first.select("file_id", "file_name", "modified_at").join(
        file_arrivals(landed).select("file_name", "arrival"), "file_name", "left"
    )


def bronze_lines(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Text lines of ``files`` (file_name, arrival), deduplicated within each file
    on the raw feed code and instant text, keeping the first whole line."""
    lines = raw.join(files.select("file_name", "arrival"), "file_name", "inner")
    # Ties on a repeated line number go to the same copy silver would prefer.
    typed = {m: parse_measure(m) for m in MEASURES} | {"remarks": clean_remark("remarks")}
    order = [F.col("n_fields") != len(READING_FIELDS), "line_no", *[typed[c] for c in TIE_BREAK]]
    kept = first_arrival(lines, ["file_name", "feed_code", "datetime"], order=order)
    return kept.select(*BRONZE_COLUMNS)


def classify_bronze(bronze: DataFrame, **kwargs) -> DataFrame:
    """Type bronze lines as silver does; every bronze file has the expected header."""
    return classify(bronze.withColumn("has_expected_header", F.lit(True)), **kwargs)
