"""Find benchmark items that leaked into training documents, edited copies too.

Each item is looked for by all of its word n-grams. Where a document holds one of
them, the passage around is aligned with the item by the Smith-Waterman method, word
by word. So an item is found although words were replaced, left out or put in, as long
as one n-gram is whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridflow.llm.common import map_batches, read_documents, text_slices
from gridflow.llm.words import shingles, word_hashes
from gridflow.sources.tables import read_table

#: Words in an n-gram.
SEED_WORDS = 3

#: Points for a like word; unlike words and gaps cost one.
MATCH = 2

#: An item has leaked if its alignment reaches this share of a perfect one.
LEAST_SCORE = 0.5

#: Items whose n-grams are looked for in one pass; more items take more passes.
ITEMS_AT_ONCE = 20_000

#: Words of passages that are aligned together, shorter ones filled up.
WORDS_AT_ONCE = 30_000


class Items:
    """Words of some benchmark items, and their n-grams sorted by hash."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in rows], np.int64)
        self.words, self.at = word_hashes([t for _, t in rows])
        grams, gram_at = shingles(self.words, self.at, SEED_WORDS)
        owner = np.repeat(np.arange(len(rows)), np.diff(gram_at))
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[order]
        self.place = order - gram_at[self.owner]

    def words_of(self, item: int) -> np.ndarray:
        return self.words[self.at[item] : self.at[item + 1]]


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of each item with its passage, as a share of a perfect
    one, and the number of the passage's words up to its end.

    All pairs advance together, one word of the items at a time. Within such a row,
    a running maximum replaces the step from cell to cell.
    """
    pad = lambda rows, fill: np.array([np.pad(r, (0, max(map(len, rows)) - len(r)), constant_values=fill) for r in rows])
    a, b = pad(items, np.uint64(1)), pad(passages, np.uint64(2))
    column = np.arange(b.shape[1] + 1)
    row = np.zeros((len(a), b.shape[1] + 1), np.int64)
    best, end = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for i in range(a.shape[1]):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(a[:, i : i + 1] == b, MATCH, -1))
        row = np.maximum.accumulate(new + column, axis=1) - column
        top = row.max(1)
        end = np.where(top > best, row.argmax(1), end)
        best = np.maximum(best, top)
    return best / (MATCH * np.array([len(x) for x in items])), end


def _passages(items: Items, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``text, item, first word, last word + 1`` of each passage that holds n-grams of an item.

    An alignment that reaches ``LEAST_SCORE`` has at most as many words put in as the
    item has words, so from any of its n-grams it reaches no further than that.
    """
    grams, gram_at = shingles(words, at, SEED_WORDS)
    low, high = np.searchsorted(items.grams, grams, side="left"), np.searchsorted(items.grams, grams, side="right")
    hits = np.flatnonzero(high > low)
    times = (high - low)[hits]
    seed = np.repeat(low[hits] - np.cumsum(times) + times, times) + np.arange(times.sum())
    hit = np.repeat(hits, times)
    text = np.searchsorted(gram_at, hit, side="right") - 1
    owner = items.owner[seed]
    begin = hit - gram_at[text] - items.place[seed]  # where the item would begin in the text
    order = np.lexsort((begin, owner, text))
    text, owner, begin = text[order], owner[order], begin[order]
    length = np.diff(items.at)[owner]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (owner[1:] != owner[:-1]) | (begin[1:] - begin[:-1] > length[1:] // 2)
    starts = np.flatnonzero(new)
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        margin = int(length[a])
        first, last = int(begin[a]) - margin, int(begin[b - 1] + length[a]) + margin
        i = text[a]
        yield int(i), int(owner[a]), max(0, first) + int(at[i]), min(int(at[i + 1]), last + int(at[i]))


def _groups(passages: list[tuple[int, int, int, int]]) -> Iterator[list[tuple[int, int, int, int]]]:
    """Passages of like length, few enough to be aligned together."""
    group: list = []
    for passage in sorted(passages, key=lambda p: p[3] - p[2]):
        if group and (len(group) + 1) * (passage[3] - passage[2]) > WORDS_AT_ONCE:
            yield group
            group = []
        group.append(passage)
    if group:
        yield group


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for each item found in a document.

    ``score`` is the best alignment's share of a perfect one, and the words bound it
    (``last_word`` is the one after it). Null texts, empty ones, and items of fewer than three words
    are never found. Repeated documents and items are reported each.
    """
    rows = [(r["item_id"], r["text"]) for r in benchmark.where("text is not null").select("item_id", "text").toLocalIterator()]
    rows = [r for r in rows if len(r[1].encode("utf-8", "surrogatepass").split()) >= SEED_WORDS]
    found = [_find(docs, rows[i : i + ITEMS_AT_ONCE]) for i in range(0, max(1, len(rows)), ITEMS_AT_ONCE)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _find(docs: DataFrame, rows: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Items(rows))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for rows, texts in text_slices(batches):
            words, at = word_hashes(texts)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for group in _groups(list(_passages(items, words, at))):
                scores, ends = align([items.words_of(k) for _, k, _, _ in group], [words[a:b] for _, _, a, b in group])
                leaks = np.flatnonzero(scores >= LEAST_SCORE)
                if len(leaks):
                    some = [(*group[j][:3], group[j][2] + int(ends[j])) for j in leaks]
                    _, lengths = align([items.words_of(k)[::-1] for _, k, _, _ in some], [words[a:b][::-1] for _, _, a, b in some])
                    for score, length, (i, k, _, b) in zip(scores[leaks].tolist(), lengths.tolist(), some):
                        last = b - int(at[i])
                        best[i, k] = max(best.get((i, k), (0.0, 0, 0)), (score, last - length, last))
            if best:
                places = np.array(list(best))
                score, first, last = zip(*best.values())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(places[:, 0])), pa.array(items.ids[places[:, 1]]), pa.array(score), pa.array(first), pa.array(last)],
                    ["doc_id", "item_id", "score", "first_word", "last_word"],
                )

    return map_batches(docs.select("doc_id", "text"), find, "doc_id long, item_id long, score double, first_word long, last_word long")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items found in each document."""
    return find_leaks(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
