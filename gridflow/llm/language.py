"""Language identification by rank-order profiles.

The most frequent letter n-grams of a text, in order, are compared with each
language's own list: the distance is how far each n-gram is out of its place,
summed over the list, and the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, read_documents, text_slices
from gridflow.llm.labelled import learns_from

#: N-grams in a profile, and their greatest length.
PROFILE, LONGEST = 400, 3

#: Each language's profile is learnt from at most so many documents.
SAMPLE_EACH = 1_000

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters, where a word's edge counts as a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate([[0], np.where(_letters()[points], points, 0), [0]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    out, code = [], np.zeros(len(points), np.uint64)
    for length in range(1, LONGEST + 1):
        code = (code[: len(points) - length + 1] << np.uint64(21)) | points[length - 1 :]
        out.append(code)
    out[0] = out[0][out[0] > 0]
    return np.concatenate(out)


def profile(codes: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, the most frequent first; ties by code."""
    found, times = np.unique(codes, return_counts=True)
    if len(found) > PROFILE:
        least = np.partition(times, len(times) - PROFILE)[len(times) - PROFILE]
        found, times = found[times >= least], times[times >= least]
    return found[np.argsort(-times, kind="stable")[:PROFILE]]


class LanguageProfiles:
    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        lists = [profile(np.concatenate([np.zeros(0, np.uint64), *map(ngrams, texts[name])])) for name in self.languages]
        self.codes = np.unique(np.concatenate([np.zeros(1, np.uint64), *lists]))
        self.places = np.full((len(self.codes), len(lists)), -1)
        for i, codes in enumerate(lists):
            self.places[np.searchsorted(self.codes, codes), i] = np.arange(len(codes))

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language, and by what share the next one is farther away."""
        own = profile(ngrams(text)) if text else np.zeros(0, np.uint64)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own).clip(max=len(self.codes) - 1)
        places = np.where((self.codes[at] == own)[:, None], self.places[at], -1)
        apart = np.where(places >= 0, np.abs(places - np.arange(len(own))[:, None]), PROFILE).sum(0)
        order = np.argsort(apart, kind="stable")
        next_best = apart[order[1]] if len(order) > 1 else PROFILE * len(own)
        return self.languages[order[0]], float(1 - apart[order[0]] / max(1, next_best))


def fit_languages(docs: DataFrame, each: int = SAMPLE_EACH) -> LanguageProfiles:
    """Profiles of all languages in ``lang``, from at most ``each`` documents of the
    teaching folds for a language, picked by a hash of their ids."""
    rows = docs.where(learns_from(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)
    texts: dict[str, list[str]] = {}
    for row in rows.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id").select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageProfiles(texts)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged on each whole text.

    Texts that are null or without a letter are ``und`` with score 0; so is every
    text if no language was learnt. Ties go to the first name. All rows are kept.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [shared.value.identify(t) for t in texts]
            names, scores = pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*rows.columns, names, scores], [*rows.schema.names, "lang_pred", "score"])

    columns = [f"`{name}` {kind}" for name, kind in docs.dtypes]
    return map_batches(docs, identify, ", ".join([*columns, "lang_pred string", "score double"]))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language."""
    docs = read_documents(spark, folder)
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
