"""Bounded samples of labelled documents, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.common import fold_of


def learns_from(key: Column) -> Column:
    """Three of four folds teach; the last one is held out."""
    return fold_of(key, 4) != 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int) -> tuple[list[tuple[str, int]], float]:
    """Distinct texts of at most ``each`` documents of either class, and the share of class 1.

    Only documents of the teaching folds count. They are picked by a hash of
    their ids, so the sample is the same on every run; the share is that of all
    of them. Rows without a text or a 0/1 label are left out.
    """
    classes = labels.where(learns_from(F.col("doc_id")) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in classes.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    picked = [classes.where(F.col("label") == c).orderBy(order, "doc_id").limit(each) for c in (0, 1)]
    rows = docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").where("text is not null").select("text", "label", order.alias("at"))
    found = {r["text"]: r["label"] for r in sorted(rows.collect(), key=lambda r: (r["at"], r["text"]))}
    return list(found.items()), (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)


class Calibration:
    """Logistic regression from a few features to a probability."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, share: float, penalty: float = 1.0):
        """``share``: how common class 1 is where the scores are used; the sample may differ."""
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        x = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])
        self.weights = np.zeros(x.shape[1])
        ridge = penalty * np.diag([1.0] * features.shape[1] + [1e-3])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ self.weights)
            self.weights += np.clip(step, -5, 5)
        sampled = (labels.sum() + 0.5) / (len(labels) + 1)
        self.weights[-1] += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
