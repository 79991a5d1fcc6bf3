"""A watched landing folder: each new CSV file is loaded once, as it arrives.

The stream reads the folder itself. Spark's checkpoint remembers every file name it has
seen, so a name counts once, also after a restart, whatever its age. Files should be
moved into the folder when they are complete.

A batch loads its files, records each one's outcome, and only then moves the loaded ones
to ``processed``. If it is stopped in between and runs again, the record tells it what
is left to move; the files themselves may be gone from the folder by then.
"""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.plans.incremental import append_lines
from gridflow.plans.lakehouse import SILVER_TABLE, Lakehouse
from gridflow.sources.archive import UNREADABLE, csv_files, has_expected_header, read_lines
from gridflow.streaming.files import StreamJob, move_to_processed
from gridflow.streaming.state import BatchLog


def folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 1_000) -> DataFrame:
    """The CSV files of one folder, those present first and then new ones, by their time."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("fileNameOnly", "true")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


class WatchedFolder(StreamJob):
    """Loads the CSV files of ``folder`` into all layers and archives them."""

    def __init__(self, lake: Lakehouse, folder: str):
        self.lake, self.folder = lake, folder.rstrip("/")
        self.log = BatchLog(lake, "bronze", "folder_files")
        self.moves = BatchLog(lake, "bronze", "folder_moves")
        lake.create_layers()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        recorded = self._of_batch(batch_id)
        if recorded is None or recorded.isEmpty():
            self.log.write(self._load(batch, batch_id), batch_id)
            recorded = self._of_batch(batch_id)
        loaded = [r["file_name"] for r in recorded.where("status = 'loaded'").select("file_name").collect()]
        archived = move_to_processed(self.lake.spark, self.folder, loaded)
        self.moves.write(self.lake.spark.createDataFrame(list(zip(loaded, archived)), "file_name string, archived boolean"), batch_id)

    def statuses(self) -> DataFrame:
        """``file_name, modified_at, status, reason, n_new_readings, archived`` of each
        file: 'loaded', or 'failed' with its reason and still in place."""
        files = self.log.read().join(self.moves.read().select("file_name", "archived"), "file_name", "left")
        return files.select("file_name", "modified_at", "status", "reason", "n_new_readings", F.coalesce("archived", F.lit(False)).alias("archived"))

    def _of_batch(self, batch_id: int) -> DataFrame | None:
        log = self.log.read()
        return None if log is None else log.where(F.col("batch_id") == batch_id)

    def _load(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Load the batch's files and return the outcome of each."""
        found = {r["path"].rsplit("/", 1)[-1]: r["path"] for r in batch.select("path").collect()}
        empty = self._empty_files()
        earlier = self.log.before(batch_id)
        if earlier is not None:
            handled = {r["file_name"] for r in earlier.where(F.col("file_name").isin([*found, *empty])).select("file_name").collect()}
            found, empty = ({name: v for name, v in files.items() if name not in handled} for files in (found, empty))
        contents, unreadable = self._read_apart(list(found.values()))
        failed = [(name, at, "empty") for name, at in empty.items()]
        failed += [(path.rsplit("/", 1)[-1], None, why) for path, why in unreadable.items()]
        out = self.lake.spark.createDataFrame(failed, "file_name string, modified_at long, reason string")
        out = out.select("file_name", F.timestamp_millis("modified_at").cast("timestamp_ntz").alias("modified_at"), F.lit("failed").alias("status"), "reason", F.lit(0).cast("long").alias("n_new_readings"))
        if contents:
            out = out.unionByName(self._load_contents(reduce(DataFrame.union, contents), batch_id))
        return out

    def _load_contents(self, files: DataFrame, batch_id: int) -> DataFrame:
        good = has_expected_header(F.col("content"))
        lines = self.lake.stage(read_lines(files.where(good)))
        months = append_lines(self.lake, lines.where(F.col("n_fields") != UNREADABLE), f"folder_{batch_id:09d}")
        broken = lines.where(F.col("n_fields") == UNREADABLE).select("file_name", F.col("remarks").alias("why"))
        judged = files.select("file_name", "modified_at", F.when(~good, "unexpected header").alias("header")).join(broken, "file_name", "left")
        judged = judged.withColumn("reason", F.coalesce("header", "why"))
        if months:
            silver = self.lake.read(*SILVER_TABLE).where(F.col("month").isin(months))
            judged = judged.join(silver.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("n")), "file_name", "left")
        else:
            judged = judged.withColumn("n", F.lit(0))
        status = F.when(F.col("reason").isNull(), "loaded").otherwise("failed")
        return judged.select("file_name", "modified_at", status.alias("status"), "reason", F.coalesce("n", F.lit(0)).cast("long").alias("n_new_readings"))

    def _read_apart(self, paths: list[str]) -> tuple[list[DataFrame], dict[str, str]]:
        """The files' contents, stored apart, and why the others can't be read.

        A batch that fails is halved until the bad file stands alone. If none of several
        files can be read, the fault isn't theirs, and the batch fails.
        """
        if not paths:
            return [], {}
        literal = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", path) for path in paths]
        try:
            return [self.lake.stage(csv_files(self.lake.spark, literal))], {}
        except (PySparkException, Py4JJavaError) as error:
            if len(paths) == 1:
                return [], {paths[0]: str(error).strip().splitlines()[0]}
            half = len(paths) // 2
            first, second = self._read_apart(paths[:half]), self._read_apart(paths[half:])
            if not first[0] and not second[0]:
                raise
            return first[0] + second[0], first[1] | second[1]

    def _empty_files(self) -> dict[str, int]:
        """Names and times of files without any bytes, which Spark's readers leave out."""
        jvm, context = self.lake.spark.sparkContext._jvm, self.lake.spark.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        listed = path.getFileSystem(context.hadoopConfiguration()).listStatus(path)
        files = [(f.getPath().getName(), f.getModificationTime()) for f in listed if f.isFile() and f.getLen() == 0]
        return {name: at for name, at in files if name.endswith(".csv")}
