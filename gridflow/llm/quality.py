"""Text quality by votes of the nearest labelled documents.

Documents become latent-semantic vectors: counts of byte trigrams, of the shapes
of longer runs and of repeated words, damped, weighted by rarity and projected on
the main directions of a labelled sample. Every document is compared with all
labelled vectors by exact cosine products, a block at a time, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import read_documents
from gridflow.llm.labelled import Calibration, labelled_sample, learns_from
from gridflow.llm.toxicity import score_texts
from gridflow.llm.words import mix, word_hashes
from gridflow.sources.tables import read_table

#: At most so many labelled documents of either class are learnt from.
SAMPLE_EACH = 3_000

#: Hashed trigrams, hashed shapes of five characters, and features of repetition.
TRIGRAMS, SHAPES, REPEATS = 2_048, 512, 8

#: Directions kept of the labelled sample, and neighbours that vote.
DIRECTIONS, NEIGHBOURS = 96, 15

#: Kinds of bytes: lower, upper, digit, white space, other ASCII (by value), beyond ASCII.
_KIND = np.array([1 if 97 <= b < 123 else 2 if 65 <= b < 91 else 3 if 48 <= b < 58 else 4 if b in b" \t\n\r\v\f" else 5 + b % 7 if b < 128 else 1 for b in range(256)], np.uint32)


def _hashed(codes: np.ndarray, size: int) -> np.ndarray:
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(32 - size.bit_length() + 1), minlength=size)


def counts(text: str) -> np.ndarray:
    """Damped feature counts of one whole text; each kind has length one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    kinds = _KIND[data]
    runs = max(0, len(kinds) - 4)
    shapes = sum((kinds[i : runs + i] << np.uint32(4 * i) for i in range(5)), np.zeros(runs, np.uint32))
    words, _ = word_hashes([text])
    repeated = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
    distinct = len(np.unique(words)) / len(words) ** 0.9 if len(words) else 0.0
    repeats = np.zeros(REPEATS)
    repeats[min(3, int(8 * repeated))] = 1
    repeats[4 + min(3, int(4 * distinct))] = 1
    parts = [np.sqrt(_hashed(trigrams, TRIGRAMS)), np.sqrt(_hashed(shapes, SHAPES)), 0.5 * repeats]
    return np.concatenate([p / max(1e-9, np.linalg.norm(p)) for p in parts]).astype(np.float32)


def main_directions(rows: np.ndarray, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, by repeated multiplication and orthogonalisation."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], DIRECTIONS)).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


class QualityModel:
    """The directions and the labelled vectors; their number is bounded by the sample."""

    def __init__(self, sample: list[tuple[str, int]], share: float):
        rows = np.array([counts(t) for t, _ in sample] or [counts("")])
        self.labels = np.array([c for _, c in sample] or [0], np.float32)
        self.weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + 0.1
        weighted = rows * self.weights
        self.directions = main_directions(weighted)
        self.known = self._unit(weighted @ self.directions)
        self.calibration = None
        votes = self.votes(self.known, own=True)
        self.calibration = Calibration(votes, self.labels, share)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))

    def votes(self, vectors: np.ndarray, own: bool = False) -> np.ndarray:
        """The neighbours' labels, weighted by similarity, as one log-odds a row."""
        k = min(NEIGHBOURS, max(1, len(self.known) - own))
        out = np.empty(len(vectors))
        for start in range(0, len(vectors), 512):
            near = vectors[start : start + 512] @ self.known.T
            if own:
                near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8 + 1e-6
            share = (weight * self.labels[best]).sum(1) / weight.sum(1)
            out[start : start + 512] = np.log((share + 0.02) / (1.02 - share))
        return out[:, None]

    def score(self, texts: list[str]) -> np.ndarray:
        rows = np.array([counts(t) for t in texts])
        return self.calibration(self.votes(self._unit((rows * self.weights) @ self.directions)))


def fit_quality(docs: DataFrame, labels: DataFrame, each: int = SAMPLE_EACH) -> QualityModel:
    """Learn from at most ``each`` labelled documents of either class.

    Without any labels the score is the same for every text.
    """
    return QualityModel(*labelled_sample(docs, labels, "quality", each))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; 0.7 or more counts as good."""
    docs = read_documents(spark, folder)
    scored = score_texts(docs.select("doc_id", "text"), fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
