"""The bronze, silver and gold layers as catalog namespaces over a shared folder.

Layout:

- ``bronze.readings_raw``: text lines of accepted files with each file's
  arrival time, partitioned by the month their instant names (null when it
  cannot be read) and by load batch, so a replayed batch rewrites only its
  own partitions and a refresh reads only the months it touches.
- ``silver.readings``: typed readings partitioned by month and sorted by feed
  and instant inside each file, so a time-range read prunes whole months and
  skips row groups by their min/max statistics.
- ``gold.daily_generation_mix``, ``gold.monthly_demand_summary``,
  ``gold.daily_vs_monthly``, each partitioned by month so that an incremental
  refresh replaces only the months a batch touched.

Writing a layer and reading it back also cuts the plan's lineage, so a lost
executor never forces a recompute from the landed files.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.operators.series import join_on_keys
from gridflow.operators.silver import with_month
from gridflow.schema import SILVER_COLUMNS

LAYERS = ("bronze", "silver", "gold")

BRONZE_TABLE = ("bronze", "readings_raw")
SILVER_TABLE = ("silver", "readings")
GOLD_TABLES = ("daily_generation_mix", "monthly_demand_summary", "daily_vs_monthly")


def by_month(silver: DataFrame) -> DataFrame:
    """The stored order of silver: months apart, each sorted by feed and instant."""
    return silver.hint("rebalance", "month").sortWithinPartitions("month", "feed_code", "datetime")


@dataclass
class Lakehouse:
    """The three layers under ``root``; ``prefix`` namespaces the catalog
    databases so that independent runs in one session do not collide."""

    spark: SparkSession
    root: str
    prefix: str = ""
    _created: bool = field(default=False, repr=False)

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    # -- namespaces -------------------------------------------------------

    def create_layers(self) -> None:
        """Create each layer's namespace when absent; existing ones keep their tables."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                f"LOCATION '{self.location(layer)}'"
            )
        self._created = True

    def reset_layer(self, layer: str) -> None:
        """Drop one layer's namespace with all its tables and recreate it empty."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.namespace(layer)} CASCADE")
        self.spark.sql(
            f"CREATE DATABASE {self.namespace(layer)} LOCATION '{self.location(layer)}'"
        )

    def reset_all(self) -> None:
        for layer in LAYERS:
            self.reset_layer(layer)
        self._created = True

    def ensure_layers(self) -> None:
        if not self._created:
            self.create_layers()

    def table_count(self, layer: str) -> int:
        return sum(not t.isTemporary for t in self.spark.catalog.listTables(self.namespace(layer)))

    def has_table(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    # -- writes -----------------------------------------------------------

    def write_table(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        mode: str = "overwrite",
    ) -> DataFrame:
        """Replace (or append to) a layer table and return it read back."""
        self.ensure_layers()
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(layer, name))
        return self.spark.table(self.table(layer, name))

    def write_silver(self, silver: DataFrame) -> DataFrame:
        """Store silver by month, sorted by feed and instant within each file.

        The ``rebalance`` hint splits a large month over several write tasks and
        packs small ones together, without a sampling pass over the input.
        """
        self.write_table(*SILVER_TABLE, by_month(with_month(silver)), partition_by=["month"])
        return self.read_silver()

    def replace_pairs(self, layer: str, name: str, fresh: DataFrame, pairs: DataFrame, months: list, month: str) -> None:
        """Replace the rows of some (feed_code, month) ``pairs``; the other rows stay.

        ``fresh`` holds all rows of the pairs, with their month in the partition
        column ``month``. Only the partitions of ``months`` are written.
        """
        if self.has_table(layer, name):
            stored = self.read(layer, name).where(F.col(month).isin(months))
            others = join_on_keys(stored, pairs.withColumnRenamed("month", month), ["feed_code", month], "left_anti")
            fresh = others.unionByName(fresh)
        # What is replaced can't be read at the same time, so the new rows are written apart first.
        self._replace_partitions(layer, name, self.stage(fresh), [{month: m} for m in months])

    def delete_rows(self, layer: str, name: str, gone: Column, partition_by: list[str]) -> None:
        """Delete the rows for which ``gone`` holds, by writing the partitions with such rows anew."""
        table = self.read(layer, name)
        touched = [r.asDict() for r in table.where(gone).select(*partition_by).distinct().collect()]
        if touched:
            in_one = lambda values: reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()))
            rest = table.where(reduce(Column.__or__, map(in_one, touched))).where(~F.coalesce(gone, F.lit(False)))
            self._replace_partitions(layer, name, self.stage(rest), touched)

    def _replace_partitions(self, layer: str, name: str, rows: DataFrame, partitions: list[dict]) -> None:
        """Let some partitions hold just ``rows``; those without any are dropped."""
        columns = list(partitions[0])
        self.overwrite_partitions(layer, name, rows.hint("rebalance", columns[0]), columns)
        filled = [r.asDict() for r in rows.select(*columns).distinct().collect()]
        self.drop_partitions(layer, name, [p for p in partitions if p not in filled])

    def drop_partitions(self, layer: str, name: str, partitions: list[dict]) -> None:
        value = lambda v: "null" if v is None else f"'{v}'"
        listed = [f"PARTITION ({', '.join(f'{c} = {value(v)}' for c, v in p.items())})" for p in partitions]
        if listed:
            self.spark.sql(f"ALTER TABLE {self.table(layer, name)} DROP IF EXISTS {', '.join(listed)}")

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write rows to a new folder beside the layers and read them back."""
        path = f"{self.root.rstrip('/')}/staging/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def create_table_as(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Store a query result under the query's own schema (CREATE TABLE AS SELECT)."""
        self.ensure_layers()
        view = f"ctas_{self.prefix}{layer}_{name}"
        df.createOrReplaceTempView(view)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer, name)}")
        self.spark.sql(f"CREATE TABLE {self.table(layer, name)} USING parquet AS SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)
        return self.read(layer, name)

    def overwrite_partitions(self, layer: str, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite);
        create the table on first use."""
        self.ensure_layers()
        table = self.table(layer, name)
        if not self.spark.catalog.tableExists(table):
            df.write.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(table)
            return
        cols = self.spark.table(table).columns
        # The write runs in the DataFrame's own session (a stream's micro-batch
        # has a cloned one), so the overwrite mode is set there.
        conf = df.sparkSession.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(key)
        conf.set(key, "dynamic")
        try:
            df.select(*cols).write.insertInto(table, overwrite=True)
        finally:
            conf.set(key, previous)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append rows to an existing table (positional, in table column order)."""
        table = self.table(layer, name)
        df.select(*self.spark.table(table).columns).write.mode("append").insertInto(table)

    def write_gold(self, name: str, df: DataFrame) -> DataFrame:
        """Store a gold table partitioned by month."""
        pm = F.col("month") if "month" in df.columns else F.trunc("day", "month")
        self.write_table("gold", name, df.withColumn("_pm", pm).hint("rebalance", "_pm"), partition_by=["_pm"])
        return self.read_gold(name)

    def read_gold(self, name: str) -> DataFrame:
        """A gold table without its partition column."""
        t = self.read("gold", name)
        return t.drop("_pm")

    def gold_report(self, name: str) -> DataFrame:
        """A gold table in the order in which people read it: by feed, then by date."""
        table = self.read_gold(name)
        return table.orderBy("feed_code", "day" if "day" in table.columns else "month")

    def read_silver(self) -> DataFrame:
        return self.spark.table(self.table(*SILVER_TABLE)).select(*SILVER_COLUMNS)

    def read_silver_range(self, feed_code: str, start: str, end: str) -> DataFrame:
        """Silver rows of one feed with ``start <= datetime < end``.

        The month filter prunes partitions; the feed and instant filters are
        pushed into the Parquet scan.
        """
        lo = F.lit(start).cast("timestamp_ntz")
        hi = F.lit(end).cast("timestamp_ntz")
        t = self.spark.table(self.table(*SILVER_TABLE))
        return t.where(
            (F.col("month") >= F.trunc(F.to_date(lo), "month"))
            & (F.col("month") <= F.to_date(hi - F.expr("INTERVAL '0.000001' SECOND")))
            & (F.col("feed_code") == F.lit(feed_code))
            & (F.col("datetime") >= lo)
            & (F.col("datetime") < hi)
        ).select(*SILVER_COLUMNS)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT that names the layer tables by their own names, such as
        ``daily_generation_mix`` or ``readings``."""
        tables = {name: self.read(layer, name) for _, layer, name in self.layer_tables() if self.has_table(layer, name)}
        hidden = lambda name: "_pm" if name in GOLD_TABLES else "month"
        named = {name: table.drop(hidden(name)) for name, table in tables.items()}
        return self.spark.sql(re.sub(rf"\b({'|'.join(named)})\b", r"{\1}", query), **named)

    def truncate(self, layer: str, name: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.table(layer, name)}")

    def layer_tables(self) -> list[tuple[str, str, str]]:
        """(label, layer, name) of every table a rebuild writes."""
        return [
            ("bronze", *BRONZE_TABLE),
            ("silver", *SILVER_TABLE),
            *[(g, "gold", g) for g in GOLD_TABLES],
        ]

    def row_counts(self, labels: list[str] | None = None) -> DataFrame:
        """Row-count audit: one (tbl, n) row per existing layer table."""
        parts = []
        for label, layer, name in self.layer_tables():
            if labels is not None and label not in labels:
                continue
            if not self.has_table(layer, name):
                continue
            parts.append(
                self.spark.table(self.table(layer, name)).agg(F.count("*").alias("n")).select(
                    F.lit(label).alias("tbl"), "n"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
