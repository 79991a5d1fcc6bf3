"""Removal of repeated passages, periodic runs and hard negatives against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose

from gridflow.llm import negatives, passages, runs


def kept_by_brute_force(texts: list, length: int) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i : i + length]) for i in range(len(w) - length + 1)] for w in words]
    out, seen = [], set()
    for number, (w, found) in enumerate(zip(words, windows), 1):
        gone = {i + j for i, window in enumerate(found) if window in seen for j in range(length)}
        seen |= set(found)
        out.append((number, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(0)
    shared = [prose(seed, 60).split() for seed in range(5)]
    texts = [None, "", " \t\n", "one two", prose(9, 20_000), prose(9, 20_000) + " end"]
    for seed in range(80):
        words = prose(100 + seed, rng.randrange(5, 90)).split()
        for _ in range(rng.randrange(4)):
            passage, at, cut = rng.choice(shared), rng.randrange(len(words)), rng.randrange(40)
            words[at:at] = passage[cut : cut + rng.randrange(3, 30)]
        texts.append("\n".join(words) if seed % 3 else " ".join(words).upper())
    texts += texts[10:14]
    found = passages.remove_repeats(documents(spark, texts), 8).collect()
    got = sorted((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept"]) for r in found)
    assert got == kept_by_brute_force(texts, 8)
    assert all(a["end"] < b["start"] for r in found for a, b in zip(r["removed"], r["removed"][1:]))


def test_passages_of_odd_rows(spark):
    text = prose(1, 40)
    twice = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["removed"])) for r in passages.remove_repeats(twice).collect()) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert passages.remove_repeats(documents(spark, [])).count() == 0


def runs_by_brute_force(words: list, length: int, periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(len(words) // periods, 0, -1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(length, periods * period):
                    found[start, i - start] = period  # smaller periods come last
                start = i - period + 1
    return sorted((start, size, period) for (start, size), period in found.items())


@pytest.mark.parametrize(("length", "periods"), [(24, 3), (6, 3), (10, 4)])
def test_runs_equal_brute_force(spark, length, periods):
    rng = random.Random(length)
    texts = [None, "", " ", "a", "a " * 23, "a " * 24, "A a " * 12, "a b " * 4000, prose(3, 300)]
    for _ in range(150):
        words = []
        while len(words) < 120:
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 60)]
        texts.append(" ".join(words))
    for r in runs.find_runs(documents(spark, texts), length, periods).collect():
        words = (texts[r["doc_id"] - 1] or "").split()
        want = runs_by_brute_force(words, length, periods) if len(words) < 1000 else [(0, 8000, 2)]
        assert list(map(tuple, r["runs"])) == want
        gone = {i for start, size, period in want for i in range(start + period, start + size)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_run_with_most_periods_is_described(spark):
    text = " ".join(["x"] * 24 + ["y"] + ["u", "v"] * 24 + ["z"] + ["q"] * 24)
    a, b = sorted(runs.describe_runs(runs.find_runs(documents(spark, [text, "plain"]))).collect())
    assert (a["n_runs"], a["start"], a["length"], a["period"], a["exponent_milli"]) == (3, 0, 24, 1, 24_000)
    assert (b["n_runs"], b["start"], b["length"], b["period"], b["exponent_milli"]) == (0, None, None, None, None)
    assert runs.find_runs(documents(spark, [])).count() == 0


def negatives_by_brute_force(rows: list[tuple[int, list, int]], every: int) -> list[tuple]:
    weights = np.array([[int(x) for x in np.floor(256 * np.array(v, np.float64))] for _, v, _ in rows], object)
    out = []
    for anchor, (anchor_id, _, label) in enumerate(rows):
        if anchor_id % every:
            continue
        scores = sorted((-int(s), i, other) for s, (i, _, other) in zip(weights @ weights[anchor], rows) if i != anchor_id)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out += [(anchor_id, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_hard_negatives_equal_brute_force(spark, scale, monkeypatch):
    """Several blocks, many ties, and scores beyond what floating-point sums hold exactly."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 10)).round(1) * scale
    vectors[:, :3] += 0.8 * scale
    vectors[50:90] = vectors[50]
    rows = [(i, v, i * 7 % 4) for i, v in enumerate(vectors.tolist())]
    odd = [(1000, None, 1), (1010, [None] * 10, 1), (1020, [float("nan")] * 10, 1), (1030, vectors[0].tolist(), None), (None, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == negatives_by_brute_force(rows, 10)
    assert negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(table.where("vec_id = 0"), F.lit(True)).count() == 0
