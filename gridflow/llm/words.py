"""Vectorised words and word shingles of many texts at once.

A word is a run of bytes other than ASCII white space; A-Z count as a-z unless the
caller asks for exact words. Words and shingles are 64-bit hashes, computed over a whole group of texts with a few
array operations and the same on every machine.
"""

from __future__ import annotations

from itertools import compress

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A step that is 5 modulo 8 has the longest cycle of powers modulo 2**64.
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_VALUE = mix(_LOWER + np.uint64(1))
_EXACT_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str], exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words begin
    (one more entry than texts, so text ``i`` has words ``at[i]:at[i + 1]``)."""
    hashes, _, at = words_and_endings(texts, exact)
    return hashes, at


def words_and_endings(texts: list[str], exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_hashes``, with a hash of each word's last two bytes in between."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    values = (_EXACT_VALUE if exact else _VALUE)[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(_STEP, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
    endings = values[ends - 1] ^ np.where(ends - starts > 1, values[ends - 2] << np.uint64(1), np.uint64(0))
    text_starts = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return hashes, endings, np.searchsorted(starts, text_starts)


def shingles(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, and where each text's begin.

    A text with fewer words gives one shingle of all of them; without words, none.
    """
    n = np.diff(at)
    factors = mix(np.arange(1, length + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i : i + len(runs)] * factor
    text = np.repeat(np.arange(len(n)), n)
    whole = text[: len(runs)] == text[length - 1 :] if len(runs) else np.zeros(0, bool)
    runs, owner = mix(runs[whole]), text[: len(runs)][whole]
    short = np.flatnonzero((n > 0) & (n < length))
    if len(short):
        sums = np.array([(words[at[i] : at[i + 1]] * factors[: n[i]]).sum(dtype=np.uint64) for i in short.tolist()], np.uint64)
        runs, owner = np.concatenate([runs, mix(sums + n[short].astype(np.uint64))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    return runs, np.searchsorted(owner, np.arange(len(n) + 1))


class RollingHash:
    """Rabin-Karp hashes of any stretches of one long row of words, each found in
    constant time from running sums of ``word * step ** position``."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(_STEP, len(words)), out=self.sums[1:])
        self.back = _powers(_BACK, len(words) + 1)

    def __call__(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def windows(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the first word and the text of each run of ``length`` words within a text."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start = np.flatnonzero(text[: max(0, len(words) - length + 1)] == text[length - 1 :])
    return mix(RollingHash(words)(start, length)), start, text[start]


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are only equal within the same text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def join_words(texts: list[str], at: np.ndarray, dropped: np.ndarray) -> list[str]:
    """Each text's words that are not ``dropped``, joined by single spaces."""
    out = []
    for text, a, b in zip(texts, at[:-1].tolist(), at[1:].tolist()):
        words = text.encode("utf-8", "surrogatepass").split()
        if dropped[a:b].any():
            words = compress(words, (~dropped[a:b]).tolist())
        out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return out


def covered(words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of so many words lie in one of the stretches from ``starts`` to before ``ends``."""
    steps = np.bincount(starts, minlength=words + 1) - np.bincount(ends, minlength=words + 1)
    return np.cumsum(steps)[:words] > 0
