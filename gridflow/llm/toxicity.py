"""Toxic text by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that also
holds what is typical of toxic text. A short window that the second dictionary
compresses better holds such a thing. How many windows of a text gain how many
bytes is calibrated to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, read_documents, text_slices
from gridflow.llm.labelled import Calibration, labelled_sample, learns_from
from gridflow.llm.words import shingles, word_hashes
from gridflow.sources.tables import read_table

#: At most so many labelled documents of either class are learnt from.
SAMPLE_EACH = 3_000

#: Bytes in a window, and from one window to the next.
WINDOW, STRIDE = 64, 48

#: Lengths of the byte sequences that are compared between toxic and ordinary
#: texts, and how many times as common they must be in toxic ones.
SEQUENCES = {5: 20, 8: 6}

#: Toxic texts that must hold a sequence, and how unlikely it must be that chance
#: alone puts so many of the texts that hold it among the toxic ones.
LEAST_TEXTS, MOST_CHANCE = 4, 1e-3

#: A text is a near copy if more than this share of its runs of so many words came before.
COPY_SHARE, COPY_WORDS = 1 / 3, 4

#: Bytes of ordinary text, and of typical toxic text, in the dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 8_000, 16_000

#: Gains in bytes whose windows are counted.
GAINS = np.arange(1, 11)


def _clean(text: str) -> bytes:
    return b" ".join([b"", *text.lower().encode("utf-8", "surrogatepass").split(), b""])


def without_copies(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones: what those share says nothing of its class."""
    runs, at = shingles(*word_hashes(texts), COPY_WORDS)
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        own = set(runs[at[i] : at[i + 1]].tolist())
        if len(own & seen) <= COPY_SHARE * len(own):
            kept.append(text)
        seen |= own
    return kept


def sequences(text: bytes, length: int) -> np.ndarray:
    """A number for the byte sequence at each place; 0 where it reaches over two words."""
    data = np.frombuffer(text, np.uint8)
    n = max(0, len(data) - length + 1)
    codes, inner_space = np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(length):
        codes = (codes << np.uint64(8)) | data[i : i + n]
        if 0 < i < length - 1:
            inner_space |= data[i : i + n] == 32
    codes[inner_space] = 0
    return codes


def _document_counts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(sequences(t, length)) for t in texts)]), return_counts=True)


def significant(in_toxic: np.ndarray, in_ordinary: np.ndarray, toxic: int, ordinary: int) -> np.ndarray:
    """Whether things in so many of the toxic and ordinary texts are more common in toxic ones.

    By Chernoff's bound on the chance of such a split if both classes held them alike.
    """
    both, share = np.maximum(in_toxic + in_ordinary, 1), toxic / max(1, toxic + ordinary)
    part = lambda n, expected: n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-9))
    surprise = part(in_toxic, both * share) + part(in_ordinary, both * (1 - share))
    return (in_toxic >= LEAST_TEXTS) & (in_toxic > both * share) & (surprise > -np.log(MOST_CHANCE))


def typical_sequences(toxic: list[bytes], ordinary: list[bytes], length: int, times: float) -> np.ndarray:
    """Sequences that are ``times`` as common in toxic texts as in ordinary ones, and not by chance."""
    codes, in_toxic = _document_counts(toxic, length)
    others, in_others = _document_counts(ordinary, length)
    at = np.searchsorted(others, codes).clip(max=max(0, len(others) - 1))
    in_ordinary = np.where(others[at] == codes, in_others[at], 0) if len(others) else np.zeros(len(codes))
    ratio = ((in_toxic + 0.5) / (len(toxic) + 1)) / ((in_ordinary + 0.5) / (len(ordinary) + 1))
    return codes[(ratio > times) & significant(in_toxic, in_ordinary, len(toxic), len(ordinary)) & (codes > 0)]


def typical_toxic_text(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Runs of bytes made of typical sequences, the most frequent last, where the
    dictionary makes them cheapest to refer to."""
    typical = {n: typical_sequences(toxic, ordinary, n, times) for n, times in SEQUENCES.items()}
    runs: Counter = Counter()
    for text in toxic:
        edges = np.zeros(len(text) + 1, np.int64)
        for n, codes in typical.items():
            hits = np.flatnonzero(np.isin(sequences(text, n), codes))
            np.add.at(edges, hits, 1)
            np.add.at(edges, hits + n, -1)
        inside = np.diff(np.cumsum(edges) > 0, prepend=False)
        at = np.flatnonzero(inside)
        runs.update(text[a:b] for a, b in zip(at[::2], at[1::2]))
    out = b""
    for run, _ in runs.most_common(TOXIC_BYTES // min(SEQUENCES)):
        held, usual = (sum(run in t for t in texts) for texts in (toxic, ordinary))
        more = held / (len(toxic) + 1) > 5 * usual / (len(ordinary) + 1)
        if more and significant(held, usual, len(toxic), len(ordinary)) and len(out) + len(run) <= TOXIC_BYTES:
            out = run + out
    return out


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=15, search_log=5, min_match=5, target_length=64, strategy=zstandard.STRATEGY_LAZY2,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=trained)


class ToxicityModel:
    """Both dictionaries and the calibration; small enough to send to every task."""

    def __init__(self, sample: list[tuple[str, int]], share: float):
        """One half of the sample trains the dictionaries, the other the calibration."""
        toxic, ordinary = ([_clean(t) for t in without_copies([t for t, label in sample[::2] if label == c])] for c in (1, 0))
        base = b"".join(t[:200] for t in ordinary)[:ORDINARY_BYTES].ljust(8)
        self.dictionaries = base, base + typical_toxic_text(toxic, ordinary)
        self._compressors: tuple | None = None
        held = sample[1::2] or [("", 0)]
        self.calibration = Calibration(np.array([self.features(_clean(t)) for t, _ in held]), np.array([c for _, c in held]), share)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def gains(self, text: bytes) -> np.ndarray:
        """The bytes that each window of the whole text gains by the toxic dictionary."""
        if not text.strip():
            return np.zeros(0, np.int64)
        self._compressors = self._compressors or tuple(map(_compressor, self.dictionaries))
        starts = np.arange(0, max(1, len(text) - WINDOW + STRIDE), STRIDE)
        cuts = np.column_stack([starts, np.minimum(WINDOW, len(text) - starts)]).astype(np.uint64)
        windows = zstandard.BufferWithSegments(text, cuts.tobytes())
        ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(cuts)) for c in self._compressors)
        return ordinary - toxic

    def features(self, text: bytes) -> np.ndarray:
        gains = self.gains(text)
        above = (gains[:, None] >= GAINS).sum(0)
        return np.concatenate([np.log1p(above), above / max(1, len(gains)), [np.log1p(len(gains)), gains.max(initial=0)]])

    def score(self, texts: list[str]) -> np.ndarray:
        return self.calibration(np.array([self.features(_clean(t)) for t in texts]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, each: int = SAMPLE_EACH) -> ToxicityModel:
    """Learn from at most ``each`` labelled documents of either class.

    Without any labels the score is the same for every text.
    """
    return ToxicityModel(*labelled_sample(docs, labels, "toxic", each))


def score_texts(docs: DataFrame, model, column: str = "score") -> DataFrame:
    """``docs`` with the model's probability for each whole text.

    Null texts are scored like empty ones; every row is kept. ``model`` has a
    method ``score(texts)`` and is broadcast: its size is bounded by its settings.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.score(texts), pa.float64())], [*rows.schema.names, column])

    return map_batches(docs, score, ", ".join([*(f"`{name}` {kind}" for name, kind in docs.dtypes), f"`{column}` double"]))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; 0.3 or more counts as toxic."""
    docs = read_documents(spark, folder)
    scored = score_texts(docs.select("doc_id", "text"), fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
