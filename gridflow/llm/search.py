"""Exact nearest vectors by inner product, scoring term by term.

Vectors become whole-number weights of terms (their dimensions). The rows are
packed into blocks with a posting list for each term; a query adds each of its
terms' weighted postings to a dense array of scores, takes the best of the block
by partitioning that array, and Spark merges the blocks' answers.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches
from gridflow.sources.tables import read_table

#: Rows in a block of queries, and in a block of candidates.
QUERY_ROWS = 1_000
BLOCK_ROWS = 4_000

#: Weights are held within this bound, so that no sum of products overflows.
LARGEST_WEIGHT = 1 << 27


def usable(vector: Column) -> Column:
    """The vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row: ids and whole-number weights, a column for each term."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        weights = np.zeros((batch.num_rows, max([0, *sizes.tolist()])), np.int64)
        whole = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        weights[np.arange(weights.shape[1]) < sizes[:, None]] = whole.clip(-LARGEST_WEIGHT, LARGEST_WEIGHT).astype(np.int64)
        block = pickle.dumps((batch.column("vec_id").to_numpy(zero_copy_only=False), weights), protocol=5)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best rows of one block (ties: smaller ids), its own id left out."""
    postings = []
    for term in range(min(queries.shape[1], weights.shape[1])):
        values = weights[:, term].copy()
        rows = np.flatnonzero(values)
        # A term that most rows hold is added faster with its zeros than by row numbers.
        postings.append((slice(None), values) if 2 * len(rows) > len(values) else (rows, values[rows]))
    for query_id, query in zip(query_ids.tolist(), queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query[: len(postings)]):
            rows, values = postings[term]
            scores[rows] += query[term] * values
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        yield query_id, ids[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` picks, the
    ``k`` rows of ``vectors`` (``vec_id, embedding``) with the largest product.

    Every row but those with the query's own id is a candidate; ties go to the
    smaller id, and there are fewer answers if there are fewer rows. Vectors
    that are null or hold a null or non-finite component, and null ids, take no
    part; missing components of a shorter vector count as 0. An id that occurs
    twice asks once, but each of its rows can be an answer.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", F.col("embedding").alias("vector"))
    asking = rows.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    candidates = map_batches(rows.repartition(blocks), _pack, "block binary").withColumn("part", F.pmod(F.xxhash64("block"), F.lit(blocks)))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    groups = max(1, math.ceil(asking.count() / QUERY_ROWS))
    queries = map_batches(asking.repartition(groups), _pack, "block binary").select(F.col("block").alias("queries"), every_part.alias("part"))
    # Every part meets all queries, so they outgrow by far what Spark expects of them: never broadcast them.
    # The repartitioning gives each block a task of its own.
    cells = candidates.repartition(blocks, "part").join(queries.repartition(blocks, "part").hint("merge"), "part")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, block in zip(batch.column("queries"), batch.column("block")):
                found = list(best_in_block(*pickle.loads(asked.as_buffer()), *pickle.loads(block.as_buffer()), k))
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array([q for q, _, _ in found], np.int64), sizes)),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)])),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for _, _, scores in found)])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = map_batches(cells.select("queries", "block"), answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, over all vectors."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
