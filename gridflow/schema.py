"""The grid readings preset: field order, measure groups and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a readings export, in file order.
READING_FIELDS = [
    "feed_code",
    "datetime",
    "generation_mw",
    "demand_mw",
    "load_shedding",
    "gas",
    "liquid_fuel",
    "coal",
    "hydro",
    "solar",
    "wind",
    "india_bheramara_hvdc",
    "india_tripura",
    "india_adani",
    "nepal",
    "remarks",
]

# The header line a conforming export starts with.
EXPECTED_HEADER = ",".join(READING_FIELDS)

# The 13 measures, in MW, in file order.
MEASURES = READING_FIELDS[2:15]

# Measures the declared-table load parses as whole numbers.
WHOLE_NUMBER_MEASURES = [
    "demand_mw",
    "load_shedding",
    "gas",
    "liquid_fuel",
    "coal",
    "hydro",
    "india_bheramara_hvdc",
    "india_tripura",
]

DOMESTIC_SOURCES = ["gas", "liquid_fuel", "coal", "hydro", "solar", "wind"]
IMPORT_LINES = ["india_bheramara_hvdc", "india_tripura", "india_adani", "nepal"]

# Text values that mean "missing" in a measure or remark.
MISSING_TOKENS = ["", "nan", "NULL"]

# Remark values the analysis accepts, after normalisation.
ALLOWED_REMARKS = ["evening peak", "day peak"]

# Code of the central feed, which scans every few seconds.
CENTRAL_FEED = "NCC-MAIN"

SILVER_COLUMNS = (
    ["feed_code", "datetime"]
    + MEASURES
    + ["remarks", "source_file", "source_line", "loaded_at"]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("feed_code", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("remarks", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# All-text schema of a readings CSV, bound by position.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("header", T.StringType()),
    ]
)

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in READING_FIELDS]
)

FILE_NOTICES_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)
