"""Text probabilities from a log-bilinear language model.

Tokens are words (runs of bytes other than ASCII white space, A-Z as a-z) and one
end for each text. The model predicts a token's *symbol*: a frequent word itself,
or the class of all other words with a like ending. A symbol's logit is the
product of its vector with a vector that the preceding word and the ending of the
one before add up to. Both are trained in numpy by noise-contrastive estimation on
the symbol counts of the whole corpus, and normalised exactly by matrix products
over all contexts. Within a class, a word has its share of the class's count, and
one share is kept for words never seen.

Counts cover every training text. Those of the most frequent words are broadcast;
the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import fold_of, map_batches, read_documents, stage, text_slices
from gridflow.llm.words import words_and_endings

#: Words with a symbol of their own (the end is one), classes of other words, and
#: classes for the word before the preceding one.
OWN_SYMBOLS, CLASSES, FAR_CLASSES = 704, 64, 16
SYMBOLS = OWN_SYMBOLS + CLASSES

#: Most frequent words whose counts are broadcast, 16 bytes each.
COMMON_WORDS = 400_000

#: Size of the vectors, noise words for each batch, batches and their size.
SIZE, NOISE, STEPS, BATCH = 32, 64, 3_000, 4_096

END = np.uint64(0)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words and its end as numbers, and where texts begin. The lowest
    bits of a number are the class of the word's ending, the others are its hash."""
    words, endings, at = words_and_endings(texts)
    words = words - words % np.uint64(CLASSES) + endings % np.uint64(CLASSES)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return [(keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64))]


def _counted(docs: DataFrame, keys_of, columns: str) -> DataFrame:
    """Counts of 64-bit keys over all texts, summed in each task before any shuffle."""
    key, _ = columns.split(", ")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list = []
        for _, texts in text_slices(batches):
            parts.append(np.unique(keys_of(texts), return_counts=True))
            if len(parts) == 16:
                parts = _merged(parts)
                if len(parts[0][0]) > 1_000_000:
                    yield _as_batch(parts.pop(), key)
        if parts:
            yield _as_batch(_merged(parts)[0], key)

    def _as_batch(part: tuple[np.ndarray, np.ndarray], key: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], [key, "n"])

    return map_batches(docs.select("text"), count, f"{key} long, n long").groupBy(key).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for each distinct token."""
    return _counted(docs, lambda texts: tokens(texts)[0], "word, n")


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, and the symbol of each
    (-1: none of its own)."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
        words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        symbols = np.where(np.arange(len(words)) < OWN_SYMBOLS - 1, np.arange(len(words)) + 1, -1)
        symbols[words == END] = 0
        order = np.argsort(words)
        return cls(words[order], n[order], symbols[order])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 if it isn't among these words) and its symbol."""
        at = np.searchsorted(self.words, words).clip(max=max(0, len(self.words) - 1))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        counts, own = np.full(len(words), -1), np.where(words == END, 0, -1)
        counts[known], own[known] = self.counts[at[known]], self.symbols[at[known]]
        return counts, np.where(own >= 0, own, OWN_SYMBOLS + (words % np.uint64(CLASSES)).astype(np.int64))


def contexts(symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the preceding symbol, and the class of the token before that;
    an end stands before each text."""
    near, far = np.roll(symbols, 1), np.roll((words % np.uint64(FAR_CLASSES)).astype(np.int64), 2)
    near[at[:-1]] = 0
    far[at[:-1]] = 0
    second = at[:-1] + 1
    far[second[second < at[1:]]] = 0
    return near, far


class LogBilinearModel:
    """Vectors for symbols and contexts, and the exact normaliser of every context."""

    def __init__(self, near: np.ndarray, far: np.ndarray, symbols: np.ndarray, counts: np.ndarray):
        """Learn from distinct contexts with their next symbols and how often they occur."""
        rng = np.random.default_rng(0)
        frequency = np.bincount(symbols, counts, SYMBOLS) + 0.5
        noise = frequency / frequency.sum()
        start = lambda rows: (rng.standard_normal((rows, SIZE)) * 0.1).astype(np.float32)
        self.near, self.far, self.out = start(SYMBOLS), start(FAR_CLASSES), start(SYMBOLS)
        self.bias = np.log(noise).astype(np.float32)
        if len(counts):
            self._train(near, far, symbols, np.cumsum(counts, dtype=np.float64), noise, rng)
        self.scores = self.near @ self.out.T + self.bias
        self.far_scores = self.far @ self.out.T
        self.normaliser = np.empty((FAR_CLASSES, SYMBOLS))
        for i, extra in enumerate(self.far_scores):
            logits = self.scores + extra
            top = logits.max(1)
            self.normaliser[i] = top + np.log(np.exp(logits - top[:, None]).sum(1))

    def _train(self, near, far, symbols, upto, noise, rng) -> None:
        """Tell each true next symbol from noise symbols that the whole batch shares."""
        log_noise = np.log(NOISE * noise).astype(np.float32)
        cumulated = np.cumsum(noise)
        tables = [self.near, self.far, self.out, self.bias]
        squares = [np.full_like(t, 1e-8) for t in tables]
        for step in range(STEPS):
            pick = np.searchsorted(upto, rng.random(BATCH) * upto[-1], side="right").clip(max=len(upto) - 1)
            a, b, true = near[pick], far[pick], symbols[pick]
            false = np.searchsorted(cumulated, rng.random(NOISE) * cumulated[-1]).clip(max=SYMBOLS - 1)
            context = self.near[a] + self.far[b]
            on_true = (context * self.out[true]).sum(1) + self.bias[true] - log_noise[true]
            on_false = context @ self.out[false].T + self.bias[false] - log_noise[false]
            up = 1 / (1 + np.exp(on_true))
            down = -1 / (1 + np.exp(-on_false))
            back = up[:, None] * self.out[true] + down @ self.out[false]
            grads = [np.zeros_like(t) for t in tables]
            np.add.at(grads[0], a, back)
            np.add.at(grads[1], b, back)
            np.add.at(grads[2], true, up[:, None] * context)
            np.add.at(grads[2], false, down.T @ context)
            np.add.at(grads[3], true, up)
            np.add.at(grads[3], false, down.sum(0))
            rate = 0.1 * (1 - step / STEPS)
            for table, square, grad in zip(tables, squares, grads):
                grad /= BATCH
                square *= 0.99
                square += 0.01 * grad * grad
                table += rate * 0.1 * grad / np.sqrt(square)

    def log_probabilities(self, near: np.ndarray, far: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.scores[near, symbols] + self.far_scores[far, symbols] - self.normaliser[far, near]


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> tuple[LogBilinearModel, np.ndarray]:
    """The model, and each class's number of tokens, from the symbols of all ``docs``.

    The driver gets one count for each distinct context and symbol: at most
    ``FAR_CLASSES * SYMBOLS * SYMBOLS`` numbers, however large the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def keys_of(texts: list[str]) -> np.ndarray:
        words, at = tokens(texts)
        _, symbols = shared.value.look_up(words)
        near, far = contexts(symbols, words, at)
        return ((far * SYMBOLS + near) * SYMBOLS + symbols).astype(np.uint64)

    found = _counted(docs, keys_of, "key, n").toArrow()
    keys, n = found["key"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    rest, symbols = np.divmod(keys, SYMBOLS)
    far, near = np.divmod(rest, SYMBOLS)
    return LogBilinearModel(near, far, symbols, n), np.bincount(symbols, n, SYMBOLS)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The rows that ``training`` picks teach the counts and the model; all rows are
    scored over their whole texts. ``score`` is the log10 probability by the
    model, ``base_score`` that by single word counts plus one. A null text is an
    empty one, which still has its end. Without training rows all words are
    unknown. Repeated rows are scored each.
    """
    taught = docs.where(training)
    counts = stage(count_words(taught), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary.of(counts)
    model, class_counts = train_model(taught, vocabulary)
    single = np.zeros(SYMBOLS)
    of_class = F.col("word").bitwiseAND(CLASSES - 1).alias("class")
    for row in counts.where("n = 1").groupBy(of_class).count().collect():
        single[OWN_SYMBOLS + row["class"]] = row["count"]
    # As many new words are to come as there are words that came once.
    unseen = np.minimum((single + 0.5) / (class_counts + 1), 0.9)
    parts = np.column_stack([np.log10(unseen), np.log10(1 - unseen) - np.log10(np.maximum(class_counts, 1))])
    base = float(np.log10(total + distinct + 1))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, parts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, parts = shared.value
        for rows, texts in text_slices(batches):
            words, at = tokens(texts)
            counts, symbols = vocabulary.look_up(words)
            near, far = contexts(symbols, words, at)
            scores = model.log_probabilities(near, far, symbols) / np.log(10)
            in_class = (symbols >= OWN_SYMBOLS) & (counts > 0)
            scores[in_class] += parts[symbols[in_class], 1] + np.log10(counts[in_class])
            known = counts > 0
            sums = lambda values: pa.array(np.add.reduceat(values, at[:-1]))
            rare = np.flatnonzero(~known)
            ends = np.searchsorted(rare, at).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(symbols[rare].astype(np.int32))], ["word", "symbol"])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(at)),
                    sums(known.astype(np.int64)),
                    sums(np.where(known, np.log10(np.maximum(counts, 0) + 1), 0.0) - base),
                    sums(scores),
                    pa.ListArray.from_arrays(ends, pairs),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    columns = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, symbol: int>>"
    scored = stage(map_batches(docs.select("doc_id", "text"), score, columns).withColumn("row", F.monotonically_increasing_id()), "scored")
    shares = docs.sparkSession.createDataFrame([(i, float(u), float(k)) for i, (u, k) in enumerate(parts)], "symbol int, unseen double, seen double")
    rest = (
        scored.select("row", F.inline("rare"))
        .groupBy("row", "word", "symbol")
        .agg(F.count("*").alias("times"))
        .join(counts, "word", "left")
        .join(F.broadcast(shares), "symbol")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.when(F.col("n") > 0, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0)).alias("more_base"),
            F.sum(F.col("times") * F.when(F.col("n") > 0, F.log10("n") + F.col("seen")).otherwise(F.col("unseen"))).alias("more_score"),
        )
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
    )


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from six of seven folds."""
    docs = read_documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 7) == 2
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
