"""The notification topic as a stream of records, each known by its place in the topic.

A topic hands every record on at least once. Its partition and offset name it for good,
so records are kept by that place: whatever is delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.operators.series import join_on_keys
from gridflow.plans.lakehouse import Lakehouse
from gridflow.streaming.files import StreamJob, parse_notice
from gridflow.streaming.state import BatchLog

PLACE = ["topic_partition", "partition_offset"]


def topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The records of a Kafka topic from its earliest offset on; after a restart the
    checkpoint knows how far the stream had come."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return reader.option("startingOffsets", "earliest").options(**options).load()


def topic_records(records: DataFrame) -> DataFrame:
    """``topic_partition, partition_offset, published_at, value`` of records as a topic
    delivers them (``partition, offset, timestamp`` and the value's bytes), or as named here."""
    if "partition" not in records.columns:
        return records.select(*PLACE, "published_at", "value")
    return records.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def one_per_place(records: DataFrame) -> DataFrame:
    """Of several records with one place, that published first, then the one with the
    smallest value (null last)."""
    first = F.min(F.struct("published_at", F.col("value").isNull().alias("no_value"), "value")).alias("first")
    return records.groupBy(*PLACE).agg(first).select(*PLACE, "first.published_at", "first.value")


class NoticeIntake(StreamJob):
    """Keeps every record of the notification topic once."""

    def __init__(self, lake: Lakehouse):
        self.log = BatchLog(lake, "bronze", "topic_records", fold=one_per_place)
        lake.create_layers()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(one_per_place(topic_records(batch)), batch_id)

    def notices(self) -> DataFrame:
        """One row for each place: what the record says, whether it is ``valid``, and
        whether it is the ``first_notice`` of its file, the one to load it by."""
        valid, path, name = parse_notice(F.col("value"))
        said = one_per_place(self.log.read()).select(*PLACE, "published_at", path.alias("filepath"), name.alias("filename"), valid.alias("valid"))
        said = said.withColumns({c: F.when(F.col("valid"), F.col(c)) for c in ("filepath", "filename")})
        first = said.where("valid").groupBy("filename").agg(F.min(F.struct("published_at", *PLACE)).alias("first"))
        first = first.select("first.topic_partition", "first.partition_offset", F.lit(True).alias("first_notice"))
        return join_on_keys(said, first, PLACE, "left").select(*PLACE, "published_at", "filepath", "filename", "valid", F.coalesce("first_notice", F.lit(False)).alias("first_notice"))


# Reference SQL (DuckDB dialect) for the records of the topic.
TOPIC_NOTICES_SQL = """
WITH places AS (
  SELECT topic_partition, partition_offset, published_at, value, TRY_CAST(value AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, partition_offset
                                 ORDER BY published_at, value NULLS LAST) AS rk FROM file_notices)
  WHERE rk = 1
),
said AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.filepath') = 'VARCHAR'
                     AND json_type(j, '$.filename') = 'VARCHAR', false) AS valid
  FROM places
),
named AS (
  SELECT topic_partition, partition_offset, published_at, valid,
    CASE WHEN valid THEN json_extract_string(j, '$.filepath') END AS filepath,
    CASE WHEN valid THEN json_extract_string(j, '$.filename') END AS filename
  FROM said
)
SELECT topic_partition, partition_offset, published_at, filepath, filename, valid,
  valid AND row_number() OVER (PARTITION BY valid, filename
                               ORDER BY published_at, topic_partition, partition_offset) = 1 AS first_notice
FROM named
"""
