"""Runs in texts: stretches of words that repeat with a fixed period, such as a line
that a broken template printed a hundred times.

A run of period ``p`` shows as two positions ``p`` apart from which the text goes on in
the same way for long. All such pairs come from the order of a text's suffixes:

1. Suffixes are sorted, and the words that neighbours have in common are counted.
2. As in Kruskal's algorithm, neighbours are united by decreasing common length. Each
   class keeps its positions in order, and smaller classes are merged into larger ones.
3. Where a merge makes two positions neighbours whose distance is within their common
   length, they seed a run. The closest positions meet first, so the distance is the
   run's smallest period.

Only texts in which some stretch repeats at the length that a run needs are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridflow.llm.common import map_batches, text_slices
from gridflow.llm.words import RollingHash, covered, join_words, windows, within_text, word_hashes

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_order(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions, sorted by their suffix; ``ends`` holds where each one's text ends.

    Words must differ between texts. Suffixes that tie on their first ``known`` words
    are sorted by the rank of what follows, so ``known`` doubles in every round.
    """
    rank = np.unique(words, return_inverse=True)[1]
    rank = np.append(0, np.cumsum(np.bincount(rank)))[rank]  # the place of a group's first member
    tied = np.arange(len(words))
    known = 1
    while len(tied):
        follows = tied + known
        after = np.where(follows < ends[tied], rank[np.minimum(follows, len(words) - 1)], -1)
        order = np.lexsort((after, rank[tied]))
        tied, after, group = tied[order], after[order], rank[tied[order]]
        place = np.arange(len(tied))
        new_group = np.diff(group, prepend=-1) != 0
        new = new_group | (np.diff(after, prepend=-2) != 0)
        rank[tied] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        known *= 2
    order = np.empty(len(words), np.int64)
    order[rank] = np.arange(len(words))
    return order


def common_lengths(words: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` have in common."""
    hashed = RollingHash(words)
    common = np.zeros(len(left), np.int64)
    room = np.minimum(ends[left] - left, ends[right] - right)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step := step >> 1:
        some = np.flatnonzero(common + step <= room)
        a, b = left[some] + common[some], right[some] + common[some]
        common[some[hashed(a, step) == hashed(b, step)]] += step
    return common


def unite(words: list[int], edges: Iterator[tuple[int, int, int]], length: int, periods: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of one text's runs, in order, from its ``edges``
    ``(position, position, common length)`` by decreasing common length."""
    classes: dict[int, list[int]] = {}
    runs = []
    for a, b, common in edges:
        few, many = sorted((classes.setdefault(a, [a]), classes.setdefault(b, [b])), key=len)
        before = -1
        for i, x in enumerate(few):
            at = bisect_left(many, x)
            met = []
            if at and many[at - 1] != before:
                met.append((many[at - 1], x))
            if at < len(many) and (i + 1 == len(few) or few[i + 1] > many[at]):
                met.append((x, many[at]))
            for start, next_start in met:
                period = next_start - start
                if common >= (periods - 1) * period and common + period >= length and (start == 0 or words[start - 1] != words[next_start - 1]):
                    runs.append((start, common + period, period))
            many.insert(at, x)
            classes[x] = many
            before = x
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_of_texts(words: np.ndarray, at: np.ndarray, length: int, periods: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, by the text's number."""
    # A run of period p has its first length - p words again p later: at the least so many.
    least = -(-length * (periods - 1) // periods)
    hashes, _, text = windows(words, at, least)
    keys = within_text(hashes, text)
    order = np.argsort(keys)
    again = np.unique(text[order[1:][keys[order[1:]] == keys[order[:-1]]]])
    if not len(again):
        return {}
    sizes = np.diff(at)[again]
    stops = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(again)), sizes)
    some = within_text(words[np.arange(stops[-1]) + (at[again] - stops + sizes)[owner]], owner)
    suffixes = suffix_order(some, stops[owner])
    left, right = suffixes[:-1], suffixes[1:]
    inside = owner[left] == owner[right]
    left, right = left[inside], right[inside]
    common = common_lengths(some, stops[owner], left, right)
    edges = np.flatnonzero(common >= least)
    edges = edges[np.lexsort((-common[edges], owner[left[edges]]))]
    bounds = np.searchsorted(owner[left[edges]], np.arange(len(again) + 1))
    found = {}
    for i, number in enumerate(again.tolist()):
        mine = edges[bounds[i] : bounds[i + 1]]
        start = int(stops[i] - sizes[i])
        steps = zip((left[mine] - start).tolist(), (right[mine] - start).tolist(), common[mine].tolist())
        if runs := unite(some[start : stops[i]].tolist(), steps, length, periods):
            found[number] = runs
    return found


def find_runs(docs: DataFrame, length: int = 24, periods: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    ``runs`` are the text's longest possible stretches of at least ``length`` words and
    ``periods`` (3 or more) times their smallest period, as ``start, length, period`` in
    words, by start and then period. ``collapsed`` is the text with one period of each
    run left, its words joined by single spaces; a word goes if any run drops it. Upper
    and lower case differ. A null or empty text has no runs and an empty ``collapsed``.
    Rows stand for themselves, so null and repeated ids make no difference.
    """
    if periods < 3:
        raise ValueError("a run must hold its period three times or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words, at = word_hashes(texts, exact=True)
            found = runs_of_texts(words, at, length, periods)
            drops = np.array([(at[i] + start + period, at[i] + start + size) for i, runs in found.items() for start, size, period in runs], np.int64).reshape(-1, 2)
            dropped = covered(len(words), *drops.T)
            listed = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, [])] for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(listed, RUNS), pa.array(join_words(texts, at, dropped), pa.string())], ["doc_id", "runs", "collapsed"])

    return map_batches(docs.select("doc_id", "text"), search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """Of each document's runs, their number, the one with most periods (ties: the first
    start, then the smallest period), and fingerprints of the runs and the collapsed text."""
    most = "array_max(transform(runs, r -> struct(r.length / r.period AS exponent, -r.start AS start, -r.period AS period, r.length AS length)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.selectExpr("*", f"{most} AS most").selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "-most.start AS start",
        "most.length AS length",
        "-most.period AS period",
        "1000 * most.length DIV -most.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
