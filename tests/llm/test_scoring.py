"""Classifiers and the language model: held-out accuracy on made-up texts, exact
counts, and defined results for odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose

from gridflow.llm import language, language_model, quality, toxicity
from gridflow.llm.labelled import learns_from

ODD = [None, "", " \n", "?", "a", prose(0, 20_000)]


def judged(docs, labels, fit, label):
    """Each document's score, and the accuracy at one half on held-out ones."""
    scored = toxicity.score_texts(docs, fit(docs, labels))
    assert scored.count() == docs.count() and scored.columns == docs.columns
    assert scored.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    right = (F.col("score") >= 0.5).cast("int") == F.col(label)
    return scored.join(labels, "doc_id").where(~learns_from(F.col("doc_id"))).agg(F.avg(right.cast("double"))).first()[0]


def test_toxic_words_are_learnt_from_labels(spark):
    """The insults are made up: the model knows them from the labels only."""
    texts = [prose(i, 120) + (" you blorgface snirkle " + prose(-i, 60) if i % 3 == 0 else "") for i in range(600)]
    docs = documents(spark, texts + ODD, 0)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    assert judged(docs, labels, toxicity.fit_toxicity, "toxic") > 0.95


def test_a_hundred_rare_toxic_words_are_learnt():
    """The insults are made up, and each is in one of fifty toxic texts."""
    rng = random.Random(5)
    insults = ["".join(rng.choices("bcdfgklmnprstvz", k=7)) for _ in range(100)]

    def text(i: int) -> str:
        words = prose(i, 100).split()
        if i % 2:
            words[20], words[70] = rng.sample(insults, 2)
        return " ".join(words)

    texts = [(text(i), i % 2) for i in range(4_400)]
    rng.shuffle(texts)
    model = toxicity.ToxicityModel(texts[400:], 0.5)
    right = (model.score([t for t, _ in texts[:400]]) >= 0.5) == [label == 1 for _, label in texts[:400]]
    assert right.mean() > 0.9


def test_near_copies_count_once():
    texts = [prose(i, 60) for i in range(20)]
    assert toxicity.without_copies([*texts, texts[3] + " more", "new " + texts[5]]) == texts


def test_shouted_text_is_of_poor_quality(spark):
    texts = [prose(i, 80).upper().replace(" ", "!! ") if i % 4 == 0 else prose(i, 80) for i in range(400)]
    docs = documents(spark, texts + ODD, 0)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    assert judged(docs, labels, quality.fit_quality, "quality") > 0.95


@pytest.mark.parametrize(("fit", "label"), [(toxicity.fit_toxicity, "toxic"), (quality.fit_quality, "quality")])
def test_without_labels_scores_are_still_defined(spark, fit, label):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    assert toxicity.score_texts(docs, fit(docs, none)).where("score BETWEEN 0 AND 1").count() == len(ODD)


def test_languages_are_told_apart(spark):
    english = "the quick brown fox jumps over the lazy dog and then it thinks about the weather"
    german = "der schnelle braune fuchs springt über den faulen hund und denkt dann an das wetter"
    mixed = lambda text, i: " ".join(random.Random(i).sample(text.split(), 4 + i % 8))
    rows = [(i, mixed(german if i % 2 else english, i), "de" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", None), (902, "", "de")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows) > 190
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.identify_languages(docs, language.fit_languages(docs.limit(0)))
    assert nothing.where("lang_pred = 'und'").count() == docs.count()


def test_language_model_counts_and_beats_single_words(spark, monkeypatch):
    """Some words have to be joined, as only 50 counts are broadcast."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)
    monkeypatch.setattr(language_model, "STEPS", 300)
    texts = [prose(i, 60) if i % 5 else "again and again and again " * 30 for i in range(150)] + [None, "", "Unheard OF", "Unheard OF"]
    docs = documents(spark, texts, 0)
    rows = language_model.score_documents(docs, F.col("doc_id") % 7 != 2).orderBy("doc_id").collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 7 != 2 for w in words)
    total = sum(counts.values())
    for row, words in zip(rows, tokens, strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_symbol_probabilities_sum_to_one():
    import numpy as np

    near, far, symbols = np.array([0, 5, 5]), np.array([0, 1, 1]), np.array([5, 0, 9])
    model = language_model.LogBilinearModel(near, far, symbols, np.array([10, 20, 5]))
    every = np.arange(language_model.SYMBOLS)
    for a, b in ((0, 0), (5, 1), (700, 15)):
        assert np.exp(model.log_probabilities(np.full_like(every, a), np.full_like(every, b), every)).sum() == pytest.approx(1, abs=1e-4)
