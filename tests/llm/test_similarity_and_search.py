"""Similarity groups, connected components and top-k search against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose

from gridflow.llm import search, similarity
from gridflow.llm.components import connected_components
from gridflow.session import shared_dir


def shingle_set(text: str | None, length: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def groups_by_brute_force(texts: list, length: int, percent: int) -> list[tuple[int, int, int]]:
    sets = [shingle_set(t, length) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return [(i + 1, len(s), group[i] + 1) for i, s in enumerate(sets)]


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split(" ")
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new" + str(rng.randrange(5))], [words[at], "more"]])
    return " ".join(words)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, length, percent):
    """Groups of copies with few to many edits, so that pairs lie on both sides of the limit."""
    rng = random.Random(percent)
    texts = [None, "", " \n", "one", "One", "one two", "one two", prose(0, 30_000)]
    for seed, size in ((1, 30), (2, 150), (3, 400)):
        base = prose(seed, size)
        texts += [base, base.upper(), *(edited(base, rng.randrange(1 + size // 15), rng) for _ in range(45))]
    got = similarity.similar_groups(documents(spark, texts), length, percent)
    assert sorted(map(tuple, got.collect())) == groups_by_brute_force(texts, length, percent)


def test_passes_leave_only_links_behind(spark, monkeypatch):
    """Groups dealt over several passes: the same result, and no table of pairs stays on disk."""
    monkeypatch.setattr(similarity, "PASS_SHINGLES", 1)
    monkeypatch.setattr(similarity, "PASS_SHARE", 1.0)
    folder = f"{shared_dir(spark).removeprefix('file:')}/gridflow-runs"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rng = random.Random(6)
    texts = []
    for seed in range(3):
        base = prose(seed, 120)
        texts += [base, *(edited(base, rng.randrange(9), rng) for _ in range(3))]
    got = similarity.similar_groups(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == groups_by_brute_force(texts, 5, 80)
    left = [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before]
    assert left.count("links") > 1
    assert not {"compared", "differences"} & set(left)


def test_one_document_of_each_group_stays(spark):
    base = prose(4, 200)
    docs = documents(spark, [base, base + " end", None, None, prose(5, 50), ""])
    kept = similarity.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 6]
    assert similarity.keep_one_of_each(documents(spark, [])).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 140), 100) | {200: 200, 201: 200}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[50:120] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [None, 1.0]), (1100, [float("nan")] * 12), (1150, [float("inf")] * 12), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = search.top_k(table, F.col("vec_id") % 50 == 0, 5)
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    want = []
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    assert search.top_k(table.limit(0), F.lit(True)).count() == 0
    assert search.top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_top_k_broadcasts_no_queries(spark):
    """A few queries come to as many rows as there are blocks of candidates, each a large one."""
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(200)], "vec_id long, embedding array<float>")
    found = search.top_k(table, F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
