"""Removal of passages that an earlier document already holds.

Every run of ``length`` words of a text is a window, known by its Rabin-Karp hash.
Spark finds for each window the first document with it. A window that an earlier
document holds too is removed from the later one; overlapping windows merge into the
longest possible spans.

Equal windows of some hundred documents are combined before they are shuffled, and then
counted by Spark. A passage that a third of all documents share makes a skewed join, whose
large partitions adaptive execution splits; nothing gathers the documents of a window.
The hashes are handled in ``PARTS`` ranges, one after another, so only a part of them is on
disk at a time.

Hashes have 64 bits: two different windows are taken for the same once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, read_documents, stage, text_slices
from gridflow.llm.words import covered, join_words, windows, within_text, word_hashes

#: How many ranges of hashes are handled one after another.
PARTS = 2

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def window_counts(docs: DataFrame, length: int, part: int) -> DataFrame:
    """``window, first, times``: how often a window of this part occurs, and the first document with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids = rows.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            hashes, _, text = windows(*word_hashes([texts[i] for i in order], exact=True), length)
            mine = hashes % np.uint64(PARTS) == part
            found, first, times = np.unique(hashes[mine], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[order][text[mine][first]]), pa.array(times)], ["window", "first", "times"])

    counts = map_batches(docs, count, "window long, first long, times long").repartition("window")
    return counts.groupBy("window").agg(F.min("first").alias("first"), F.sum("times").alias("times"))


def text_windows(docs: DataFrame, length: int, part: int) -> DataFrame:
    """``doc_id, window``: the distinct windows of each text that belong to this part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            hashes, _, text = windows(*word_hashes(texts, exact=True), length)
            mine = hashes % np.uint64(PARTS) == part
            hashes, text = hashes[mine], text[mine]
            once = np.sort(np.unique(within_text(hashes, text), return_index=True)[1])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text[once])), pa.array(hashes[once].view(np.int64))], ["doc_id", "window"])

    return map_batches(docs, cut, "doc_id long, window long")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, windows``: those of a document's windows that a smaller ``doc_id`` has too."""
    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = []
    for part in range(PARTS):
        shared = stage(window_counts(named, length, part).where("times > 1").select("window", "first"), "shared-windows")
        later = text_windows(named, length, part).join(shared, "window").where("doc_id > first")
        found.append(stage(later.groupBy("doc_id").agg(F.collect_list("window").alias("windows")), "repeated-windows"))
    return reduce(DataFrame.union, found).groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows"))


def _spans(removed: np.ndarray, at: np.ndarray) -> pa.Array:
    """Each text's stretches of removed words, counted from its first word."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    new_text = np.diff(text, prepend=-1, append=-1) != 0
    before, after = np.append(False, removed), np.append(removed, False)
    starts = np.flatnonzero(after & (~before | new_text))
    ends = np.flatnonzero(before & (~after | new_text))
    owner = text[starts]
    values = pa.StructArray.from_arrays([pa.array((x - at[owner]).astype(np.int32)) for x in (starts, ends)], fields=list(SPANS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(at))).astype(np.int32)), values)


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, n_words, removed, kept`` for each row of ``docs`` (``doc_id, text``).

    ``removed`` lists the spans of words (``start``, and ``end`` behind the last one)
    that windows shared with a smaller ``doc_id`` cover; ``kept`` is the rest, joined by
    single spaces. Words are exact, upper and lower case differ. A null or empty text,
    or one shorter than a window, keeps all it has. Rows with the same ``doc_id`` count
    as one document and lose nothing to each other; a row without an id neither takes
    from others nor loses anything.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words, at = word_hashes(texts, exact=True)
            hashes, start, text = windows(words, at, length)
            listed = rows.column("windows")
            owner = np.repeat(np.arange(len(texts)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            known = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            start = start[np.isin(within_text(hashes, text), within_text(known, owner))]
            removed = covered(len(words), start, start + length)
            columns = [rows.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), _spans(removed, at), pa.array(join_words(texts, at, removed), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "removed", "kept"])

    marked = docs.select("doc_id", "text").join(repeated_windows(docs, length), "doc_id", "left")
    return map_batches(marked, cut, "doc_id long, n_words long, removed array<struct<start:int,end:int>>, kept string")


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document holds, and
    fingerprint what is kept."""
    found = remove_repeats(read_documents(spark, folder))
    n_removed = F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)")
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
