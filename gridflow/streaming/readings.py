"""Structured Streaming over reading lines: silver state, the daily mix,
hourly demand windows, the quarantine of dropped lines and feed freshness.

The stream carries raw lines (the raw_readings schema) in arrival order. Its state is
kept by feed and day. Each micro-batch, inside ``foreachBatch``:

1. types the lines against the landed-file listing (a static table);
2. keeps, per (feed, instant), the first arrival that no earlier batch holds, comparing
   only with the state of the feed-days that the batch touches;
3. recomputes the requested outputs for just those feed-days and stores them as their
   newest version.

No watermark is used: a line of any age updates its day, and nothing is dropped for
lateness. A replayed batch rewrites its own rows and never double counts, and finished
batches are folded together (see ``gridflow.streaming.state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions.expressions import day_of, month_of, seconds_between, trunc_hour
from gridflow.operators import reports
from gridflow.operators.series import join_on_keys
from gridflow.operators.silver import (
    ARRIVAL_ORDER,
    BAD_DATETIME,
    BAD_FILE,
    DUPLICATE,
    FIELD_COUNT,
    classify_lines,
    first_arrival,
    to_silver_rows,
)
from gridflow.plans.lakehouse import Lakehouse
from gridflow.schema import RAW_READINGS_SCHEMA, SILVER_COLUMNS
from gridflow.sources.tables import GridTables
from gridflow.streaming.state import BatchLog, newest

OUTPUTS = ("daily", "hourly", "quarantine", "freshness")

HOURLY_COLUMNS = ["feed_code", "window_start", "n_readings", "avg_demand_mw", "max_demand_mw", "avg_generation_mw"]
FRESHNESS_COLUMNS = ["feed_code", "n_rows", "first_datetime", "last_datetime", "last_arrival", "max_delay_days"]
#: Why silver leaves out a line; the first that applies counts.
REASONS = (BAD_FILE, FIELD_COUNT, BAD_DATETIME, DUPLICATE)
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "occurrences"]


def reading_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw reading lines arriving as Parquet files in ``folder``, oldest first."""
    return (
        spark.readStream.schema(RAW_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def hourly_windows(silver: DataFrame) -> DataFrame:
    """Per feed and clock hour: readings, mean and peak demand, mean generation."""
    return silver.groupBy("feed_code", trunc_hour("datetime").alias("window_start")).agg(
        F.count("*").alias("n_readings"),
        F.avg("demand_mw").alias("avg_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
        F.avg("generation_mw").alias("avg_generation_mw"),
    )


def freshness_parts(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Per feed and day: the pieces of the freshness report, which combine
    across days with sum, min and max."""
    files = landed.where(~F.col("is_dir")).groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("modified_at").alias("_first_arrival"), F.max("modified_at").alias("_last_arrival")
    )
    s = silver.join(files, "source_file", "left")
    delay = F.floor(seconds_between("datetime", "_first_arrival") / F.lit(86400)).cast("long")
    return s.groupBy("feed_code", day_of("datetime").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.max("_last_arrival").alias("last_arrival"),
        F.max(delay).alias("max_delay_days"),
    )


def combine_freshness(parts: DataFrame) -> DataFrame:
    return parts.groupBy("feed_code").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
        F.max("last_arrival").alias("last_arrival"),
        F.max("max_delay_days").alias("max_delay_days"),
    )


def combine_quarantined(lines: DataFrame) -> DataFrame:
    """One row per line number: the first place in ``REASONS`` of its copies, and their number."""
    return lines.groupBy("file_name", "line_no").agg(F.min("reason").alias("reason"), F.sum("occurrences").alias("occurrences"))


class ReadingStreamJob:
    """Maintains silver and the chosen outputs from a stream of raw lines."""

    def __init__(self, tables: GridTables, lake: Lakehouse, outputs: tuple[str, ...] = OUTPUTS):
        self.tables = tables
        self.lake = lake
        self.outputs = outputs
        self.silver_state = BatchLog(lake, "silver", "stream_readings", ("month",))
        per_day = lambda name: BatchLog(lake, "gold", name, fold=newest("feed_code", "day"))
        self.daily_log = per_day("stream_daily_generation_mix")
        self.hourly_log = per_day("stream_hourly_demand")
        self.freshness_log = per_day("stream_freshness_parts")
        self.quarantine_log = BatchLog(lake, "silver", "quarantine_log", fold=combine_quarantined)
        lake.create_layers()

    # -- per micro-batch ------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Only the typed lines are kept: the raw ones are read once, to type them.
        classified = classify_lines(batch, self.tables.landed_files).persist()
        try:
            self._process(classified, batch_id)
        finally:
            classified.unpersist()

    def _process(self, classified: DataFrame, batch_id: int) -> None:
        candidates = classified.where(F.col("reason").isNull()).drop("reason")
        days = self.lake.stage(candidates.select("feed_code", day_of("datetime").alias("day")).distinct())
        months = [r["month"] for r in days.select(month_of("day").alias("month")).distinct().collect()]
        new = first_arrival(candidates, ["feed_code", "datetime"], ARRIVAL_ORDER)
        earlier = self.silver_state.before(batch_id)
        if earlier is not None:
            held = self._of_days(earlier, days, months).select("feed_code", "datetime")
            new = join_on_keys(new, held, ["feed_code", "datetime"], "left_anti")
        self.silver_state.write(to_silver_rows(new).withColumn("month", month_of("datetime")), batch_id)
        if "quarantine" in self.outputs:
            self._quarantine(classified, batch_id)

        silver = self._of_days(self.silver_state.read(), days, months).select(*SILVER_COLUMNS)
        if "daily" in self.outputs:
            self.daily_log.write(reports.daily_generation_mix(silver), batch_id)
        if "hourly" in self.outputs:
            self.hourly_log.write(hourly_windows(silver).withColumn("day", day_of("window_start")), batch_id)
        if "freshness" in self.outputs:
            self.freshness_log.write(freshness_parts(silver, self.tables.landed_files), batch_id)

    def _of_days(self, state: DataFrame, days: DataFrame, months: list) -> DataFrame:
        """The state of some feed-days; only their months are read."""
        rows = state.where(F.col("month").isin(months)).withColumn("day", day_of("datetime"))
        return join_on_keys(rows, days, ["feed_code", "day"], "left_semi")

    def _quarantine(self, classified: DataFrame, batch_id: int) -> None:
        """Record the lines of this batch that silver did not take, with the place of their reason."""
        kept = self.silver_state.read().where(F.col("batch_id") == batch_id)
        kept = kept.select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"))
        reason = F.array_position(F.array(*map(F.lit, REASONS)), F.coalesce("reason", F.lit(DUPLICATE)))
        lines = classified.select("file_name", "line_no", reason.alias("reason"), F.lit(1).cast("long").alias("occurrences"))
        self.quarantine_log.write(combine_quarantined(lines.join(kept, ["file_name", "line_no"], "left_anti")), batch_id)

    # -- running and results ---------------------------------------------------

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def daily_mix(self) -> DataFrame:
        return self._newest(self.daily_log).select(*reports.DAILY_MIX_COLUMNS)

    def hourly_demand(self) -> DataFrame:
        return self._newest(self.hourly_log).select(*HOURLY_COLUMNS)

    def freshness(self) -> DataFrame:
        return combine_freshness(self._newest(self.freshness_log)).select(*FRESHNESS_COLUMNS)

    def _newest(self, log: BatchLog) -> DataFrame:
        return log.fold(log.read())

    def quarantine(self) -> DataFrame:
        """One row per quarantined line: the first reason that applies, and all its copies."""
        lines = combine_quarantined(self.quarantine_log.read())
        # A line number repeated with other values may have a copy in silver.
        sources = self.silver_state.read().select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"))
        reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("reason").cast("int"))
        return lines.join(sources, ["file_name", "line_no"], "left_anti").withColumn("reason", reason).select(*QUARANTINE_COLUMNS)

    def silver(self) -> DataFrame:
        return self.silver_state.read().select(*SILVER_COLUMNS)


def _silver_sql(body: str) -> str:
    from gridflow.functions.sql_text import with_silver

    return with_silver(body)


# Reference SQL (DuckDB dialect) for the hourly demand windows.
HOURLY_DEMAND_SQL = _silver_sql(
    """
SELECT feed_code, date_trunc('hour', datetime) AS window_start, CAST(count(*) AS BIGINT) AS n_readings,
  avg(demand_mw) AS avg_demand_mw, max(demand_mw) AS max_demand_mw, avg(generation_mw) AS avg_generation_mw
FROM silver GROUP BY 1, 2
"""
)

# Reference SQL (DuckDB dialect) for per-feed freshness.
FEED_FRESHNESS_SQL = _silver_sql(
    """
SELECT s.feed_code, CAST(count(*) AS BIGINT) AS n_rows, min(s.datetime) AS first_datetime,
  max(s.datetime) AS last_datetime, max(f.last_mod) AS last_arrival,
  CAST(max(floor(date_diff('second', s.datetime, f.first_mod) / 86400.0)) AS BIGINT) AS max_delay_days
FROM silver s
LEFT JOIN (SELECT file_name, min(modified_at) AS first_mod, max(modified_at) AS last_mod
           FROM landed_files WHERE NOT is_dir GROUP BY 1) f ON f.file_name = s.source_file
GROUP BY 1
"""
)


def _quarantine_sql() -> str:
    from gridflow.functions.sql_text import with_silver
    from gridflow.schema import EXPECTED_HEADER

    return with_silver(
        f"""
SELECT l.file_name, l.line_no,
  CASE WHEN NOT coalesce(a.ok, false) THEN 'bad_file'
       WHEN l.n_fields <> 16 THEN 'field_count'
       WHEN NOT regexp_full_match(coalesce(l.datetime, ''),
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
            OR try_cast(replace(l.datetime, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_datetime'
       ELSE 'duplicate' END AS reason,
  CAST(l.n AS BIGINT) AS occurrences
FROM (SELECT file_name, line_no, any_value(n_fields) AS n_fields, any_value(datetime) AS datetime, count(*) AS n
      FROM raw_readings GROUP BY 1, 2) l
LEFT JOIN (SELECT file_name, bool_or(coalesce(header = '{EXPECTED_HEADER}', false)) AS ok
           FROM landed_files WHERE NOT is_dir GROUP BY 1) a ON a.file_name = l.file_name
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.source_file = l.file_name AND s.source_line = l.line_no)
"""
    )


# Reference SQL (DuckDB dialect) for the quarantine of lines silver drops.
QUARANTINE_SQL = _quarantine_sql()
