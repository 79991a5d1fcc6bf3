"""Hard negatives: for an anchor and one of its positives, vectors of other labels that
are nearly, but not quite, as near to the anchor.

Vectors become whole numbers, and scores are exact inner products. The anchors are
compared with all rows, block by block, as threshold joins in the manner of L2AP:

* The inverted index of a block holds, for each few dimensions, the rows with their
  weights. A row's first dimensions are left out as long as their norm alone can't reach the
  threshold, whatever the anchor.
* Scores are accumulated over the index. An anchor and a row whose partial score and
  remaining norm can't reach the threshold are dropped; the others get their whole score.
* The threshold starts high and is lowered for the anchors whose windows aren't full yet.

Each block hands on as many rows of a window as are wanted, and Spark merges them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, stage

#: Rows in a block of anchors, and in a block of all rows.
ANCHOR_ROWS = 500
BLOCK_ROWS = 4_000

#: The index holds so many neighbouring dimensions of a row, or none of them.
POSTED_TOGETHER = 8

#: The first threshold is this part of the largest possible score; each next one is this part of the last.
FIRST_THRESHOLD, NEXT_THRESHOLD = 0.6, 0.6

#: Up to here sums of whole numbers are exact as floating-point numbers.
EXACT = 2.0**53

#: The scores that a window takes, from the first to the second.
Scores = tuple[int | float, int | float]


def usable(vector: Column) -> Column:
    """The vector is there and all its components, also 256 times as large, are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * 256) < float("inf")))


def _pack(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch as one row that holds ``columns`` and the matrix of whole-number weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            weights = np.zeros((batch.num_rows, max([0, *sizes.tolist()])))
            weights[np.arange(weights.shape[1]) < sizes[:, None]] = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            block = pickle.dumps(([batch.column(c).to_pylist() for c in columns], weights), protocol=5)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    return pack


def scores_from(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The scores of all pairs that reach the anchor's ``least`` score; minus infinity for the others.

    ``norms`` holds, for each row, the norm of its first 0, 1, 2, ... weights.
    """
    lengths = np.sqrt((anchors.astype(float) ** 2).sum(1)) * (1 + 1e-9)
    needed = np.min(np.divide(least.astype(float), lengths, out=np.full(len(least), -np.inf), where=lengths > 0))
    # Norms only grow, so the dimensions left out are a row's first ones.
    left_out = (norms[:, 1:] < needed).sum(1) // POSTED_TOGETHER * POSTED_TOGETHER
    order = np.argsort(left_out, kind="stable")
    left_out, sorted_rows = left_out[order], rows[order]
    partial = np.zeros((len(anchors), len(rows)), rows.dtype)
    for first in range(0, rows.shape[1], POSTED_TOGETHER):
        posting = np.searchsorted(left_out, first, side="right")  # so many rows have these dimensions in the index
        some = slice(first, first + POSTED_TOGETHER)
        partial[:, :posting] += anchors[:, some] @ sorted_rows[:posting, some].T
    remaining = lengths[:, None] * norms[order, left_out]
    reach = partial.astype(float) + remaining + 1e-6 * (1 + remaining) >= least[:, None].astype(float)
    unfinished = np.flatnonzero(reach.any(0) & (left_out > 0))
    rest = np.where(np.arange(rows.shape[1]) < left_out[unfinished, None], sorted_rows[unfinished], 0)
    partial[:, unfinished] += anchors @ rest.T
    scores = np.empty_like(partial)
    scores[:, order] = np.where(reach, partial, -math.inf)
    return scores


def fill_windows(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, ranges: list[list[Scores]], k: int) -> Iterator[tuple[int, int, np.ndarray, list]]:
    """``anchor, window, row numbers, scores`` of the ``k`` best allowed rows (ties: smaller
    ids) in each of an anchor's ``ranges`` of scores."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    norms = np.sqrt(np.cumsum(np.pad(rows**2, ((0, 0), (1, 0))), axis=1)) * (1 + 1e-9)
    if norms.max(initial=0) * np.sqrt((anchors**2).sum(1)).max(initial=0) * 4 > EXACT:
        anchors, rows = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (anchors, rows))
    most = np.sqrt((anchors.astype(float) ** 2).sum(1)) * norms[:, -1].max(initial=0)
    highest = np.array([max(high for _, high in r) if r else -math.inf for r in ranges], float)
    lowest = np.array([min(low for low, _ in r) if r else math.inf for r in ranges], float)
    least = np.minimum(highest, most) * FIRST_THRESHOLD
    waiting = np.flatnonzero([len(r) > 0 for r in ranges])
    while len(waiting):
        # Scores below the smallest possible one need no further steps.
        least = np.where((least <= lowest) | (least < 1e-2 * most), lowest, least)
        scores = scores_from(anchors[waiting], rows, least[waiting], norms)
        unfilled = []
        for anchor, found in zip(waiting.tolist(), scores):
            fits = np.flatnonzero(allowed[anchor] & (found >= least[anchor]))
            values = found[fits]
            picks = []
            for low, high in ranges[anchor]:
                inside = np.flatnonzero((values >= low) & (values <= high))
                if len(inside) > k:
                    kth = np.partition(values[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[values[inside] >= kth]
                picks.append(inside[np.lexsort((ids[fits[inside]], -values[inside]))[:k]])
            if least[anchor] > lowest[anchor] and any(len(p) < k for p in picks):
                unfilled.append(anchor)
                continue
            for window, pick in enumerate(picks):
                if len(pick):
                    yield anchor, window, fits[pick], values[pick].tolist()
        waiting = np.array(unfilled, int)
        least = least * NEXT_THRESHOLD


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, percents: tuple[int, int] | None = None) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the ``k`` best rows for each window of each anchor.

    Rows have the anchor's label, or another one. Without ``percents`` an anchor has one
    window that takes every score; else one for each of its ``scores``, which takes what
    lies between these percentages of it.
    """
    given = ["vec_id", "label"] if percents is None else ["vec_id", "label", "scores"]
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(anchors.count() / ANCHOR_ROWS))
    part = F.pmod(F.spark_partition_id(), F.lit(blocks))
    packed = map_batches(rows.select("vec_id", "label", "vector").repartition(blocks), _pack(["vec_id", "label"]), "block binary").withColumn("part", part)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = map_batches(anchors.select(*given, "vector").repartition(groups), _pack(given), "block binary").select(F.col("block").alias("anchors"), every_part.alias("part"))
    cells = packed.repartition(blocks, "part").join(asked.repartition(blocks, "part"), "part")

    def ranges_of(scores: list[int]) -> list[Scores]:
        return [(-(-percents[0] * s // 100), percents[1] * s // 100) for s in scores]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, block in zip(batch.column("anchors"), batch.column("block")):
                (anchor_ids, anchor_labels, *scores), weights = pickle.loads(asking.as_buffer())
                (ids, labels), row_weights = pickle.loads(block.as_buffer())
                ids = np.array(ids)
                alike = np.array(anchor_labels)[:, None] == np.array(labels)
                allowed = (alike if same_label else ~alike) & (np.array(anchor_ids)[:, None] != ids)
                ranges = [[(-math.inf, math.inf)]] * len(anchor_ids) if percents is None else [ranges_of(s) for s in scores[0]]
                out = [(anchor_ids[a], w, int(ids[r]), int(s)) for a, w, found, values in fill_windows(weights, row_weights, ids, allowed, ranges, k) for r, s in zip(found, values)]
                columns = list(zip(*out)) or [[]] * 4
                columns[3] = [max(-(1 << 63), min((1 << 63) - 1, s)) for s in columns[3]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor_id", "window", "vec_id", "score"])

    found = map_batches(cells.select("anchors", "block"), answer, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its nearest other rows of the same label. For each of them,
    the nearest rows of other labels are returned whose score lies between ``percents`` of
    the positive's. Ties go to the smaller ``vec_id``; fewer rows give fewer answers. Rows
    of ``vectors`` (``vec_id, embedding, label``) with a null id or label, or a vector that
    is null or holds a null or non-finite component, take no part; missing components of a
    shorter vector count as 0. An id that occurs twice is one anchor, but each of its rows
    can be an answer. Scores that don't fit into 64 bits are returned as the nearest number
    that does, which then also sets a positive's window.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", "label", F.col("embedding").alias("vector"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    near = stage(best_in_windows(anchors, rows, True, positives), "positives")
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("scores"))
    asking = anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    hard = best_in_windows(asking, rows, False, negatives, percents)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
