"""Small documents that the tests make up, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone cloud window garden paper winter market forest bridge silver candle meadow harbour lantern orchard".split()


def prose(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) + str(rng.randrange(40)) for _ in range(length))


def documents(spark: SparkSession, texts: list, first_id: int = 1) -> DataFrame:
    """Texts with ids from ``first_id`` on, and extra columns whose names operators use themselves."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score double")
