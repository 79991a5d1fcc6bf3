"""Byte-pair encoding and decoding by speculation and verification.

A word is first cut greedily into the longest vocabulary tokens. Such a cut is
the true byte-pair encoding exactly when every two neighbouring tokens are
*compatible*, that is, when encoding the two tokens' joined bytes gives the two
tokens back. Compatibility is looked up for all neighbours of many words at
once; only words with an incompatible pair are merged step by step.

The results equal those of the ``tokenizers`` library for byte-level BPE files.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, read_documents, text_slices

#: The split pattern of byte-level BPE: contractions, then runs of letters,
#: numbers or other signs with one leading space, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A single space between other characters always starts a new word, so texts
#: can be cut there before the full pattern is applied.
_SAFE_SPACE = re.compile(r"(?<!\s) (?!\s)")

#: A worker that remembers the ids of more words than this forgets them all.
CACHE_WORDS = 400_000

#: Characters of text that are encoded at once.
ENCODE_CHARS = 4_000_000

#: Longer words, in bytes, are merged one by one.
WIDE_WORD = 48

NO_RANK = 1 << 30


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in a vocabulary file.

    Bytes that print keep their own character; the others, in order, take the
    characters from 256 on.
    """
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = (b for b in range(256) if b not in printing)
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(other)}


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of many stretches, one stretch after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of many neighbouring stretches."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def in_order(tokens: np.ndarray, owners: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens sorted by the word they belong to, and how many each word has."""
    return tokens[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=words)


class Memory:
    """Distinct strings, numbered as they come, with the token ids of each. At first
    these are the empty string, which has none, and the given tokens.

    The strings are the dictionary of an Arrow column, so that any number of them is
    looked up, and the new ones added, in one pass.
    """

    def __init__(self, tokens: dict[str, int]):
        self.strings = pa.array(["", *tokens], pa.large_string())
        self.sizes, self.ids = np.array([0, *(1 for _ in tokens)]), np.array([*tokens.values()], np.int32)

    def look_up(self, strings: pa.Array) -> tuple[np.ndarray, list[str]]:
        """The number of each string, and the new strings, whose ids must be added next."""
        known = len(self.strings)
        if not len(strings):
            return np.zeros(0, np.int32), []
        numbers = pa.chunked_array([self.strings, strings]).dictionary_encode().chunk(1)
        self.strings = numbers.dictionary
        return numbers.indices.to_numpy(), self.strings.slice(known).to_numpy(zero_copy_only=False).tolist()

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = np.append(self.ids, ids.astype(np.int32)), np.append(self.sizes, sizes)


class BytePairEncoder:
    """Encoder and decoder of one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.specials}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.specials.items())]:
            self.tokens[i] = token
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self._read_merges(spec["model"]["merges"], ids, as_bytes)
        self._read_prefixes(ids)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self._word = regex.compile(WORD_PATTERN)
        self._pairs, self._fits = np.array([1 << 62]), np.array([False])
        self._words, self._chunks = Memory(self.specials), Memory({})

    def _read_merges(self, merges: list, ids: dict[bytes, int], as_bytes) -> None:
        """Merges as sorted pair codes with the rank and the joined token of each."""
        pairs = [tuple(map(as_bytes, m if isinstance(m, list) else m.split(" "))) for m in merges]
        codes = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in pairs])
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks = np.append(codes[order], 1 << 62), np.append(order, NO_RANK).astype(np.int32)
        self.joined = np.array([ids[a + b] for a, b in pairs] + [0], np.int32)  # by rank
        self.byte_ranks = self._ranks(self.byte_ids[:, None], self.byte_ids[None, :])

    def _read_prefixes(self, ids: dict[bytes, int]) -> None:
        """All token prefixes as a tree: sorted ``node * 256 + byte`` codes, the
        node each leads to, and the token that ends at each node (or -1)."""
        nodes = {b"": 0}
        for token in ids:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        codes = np.array([nodes[p[:-1]] * 256 + p[-1] for p in nodes if p])
        order = np.argsort(codes)
        self.step_codes, self.step_to = np.append(codes[order], 1 << 62), np.append(order + 1, 0)
        self.token_at = np.array([ids.get(p, -1) for p in nodes])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.pair_codes, codes)
        return np.where((self.pair_codes[at] == codes) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact byte-pair merging: in every word, join the leftmost pair of the
        lowest rank until no pair can be joined. Gives all ids in a row, and how
        many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, text = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words) + b"\0", np.uint8)
        wide = np.flatnonzero(lengths > WIDE_WORD).tolist()
        tokens = [np.zeros(0, np.int32), *(self._merge_wide(words[i]) for i in wide)]
        owners = [np.zeros(0, np.int64), *(np.full(len(t), i) for i, t in zip(wide, tokens[1:]))]
        order = np.argsort(lengths, kind="stable")[: len(words) - len(wide)]
        for start in range(0, len(order), 4096):
            some = order[start : start + 4096]
            ids = self._merge_narrow(text, starts[some], lengths[some])
            tokens.append(ids[ids >= 0])
            owners.append(np.repeat(some, (ids >= 0).sum(1)))
        return in_order(np.concatenate(tokens), np.concatenate(owners), len(words))

    def _merge_narrow(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge words of similar length side by side: a row of ids for each, filled up with -1."""
        width = int(lengths[-1])
        columns = np.arange(width + 1)
        padded = text[np.minimum(starts[:, None] + columns, len(text) - 1)]
        ids = np.where(columns < lengths[:, None], self.byte_ids[padded], -1)
        ranks = np.where(columns[1:] < lengths[:, None], self.byte_ranks[padded[:, :-1], padded[:, 1:]], NO_RANK)
        done, rows = np.full_like(ids, -1), np.arange(len(ids))
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            go = best < NO_RANK
            if not go.all():
                done[rows[~go], : ids.shape[1]] = ids[~go]
                rows, ids, ranks, at, best = rows[go], ids[go], ranks[go], at[go], best[go]
            # Every row loses one id, so the table gets narrower by a column.
            each, keep = np.arange(len(rows)), np.arange(ids.shape[1]) != at[:, None] + 1
            ids = ids[keep].reshape(len(rows), ids.shape[1] - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), ranks.shape[1] - 1)
            ids[each, at] = self.joined[best]
            inner = at < ranks.shape[1]
            ranks[each[inner], at[inner]] = self._ranks(ids[each[inner], at[inner]], ids[each[inner], at[inner] + 1])
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self._ranks(ids[each[inner], at[inner] - 1], ids[each[inner], at[inner]])
        return done

    def _merge_wide(self, word: bytes) -> np.ndarray:
        """The same merging with a queue, whose time hardly depends on the word's length."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        queue = [(r, i, a, b) for i, (r, a, b) in enumerate(zip(self._ranks(ids[:-1], ids[1:]).tolist(), ids[:-1].tolist(), ids[1:].tolist())) if r < NO_RANK]
        heapq.heapify(queue)
        ids = ids.tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (r := int(self._ranks(np.array(ids[x]), np.array(ids[y])))) < NO_RANK:
                    heapq.heappush(queue, (r, x, ids[x], ids[y]))
        return np.array([t for t in ids if t >= 0], np.int32)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy cuts into the longest tokens: the tokens, and the word of each.

        All words walk down the prefix tree together, a byte at a time; a word
        that can't go on emits its longest token and starts anew behind it.
        """
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(w) for w in words])
        word, at = np.arange(len(words)), np.concatenate([[0], ends[:-1]])
        node, found, behind = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), at.copy()
        tokens, owners = [], []
        while len(word):
            codes = node * 256 + text[at]
            step = np.searchsorted(self.step_codes, codes)
            go = (self.step_codes[step] == codes) & (at < ends[word])
            node, at = np.where(go, self.step_to[step], 0), at + go
            token = np.where(go, self.token_at[node], -1)
            found, behind = np.where(token >= 0, token, found), np.where(token >= 0, at, behind)
            stop = ~go
            tokens.append(found[stop])
            owners.append(word[stop])
            at = np.where(stop, behind, at)
            left = ~stop | (at < ends[word])
            word, at, node, found, behind = word[left], at[left], node[left], found[left], behind[left]
        tokens, owners = np.concatenate(tokens or [word]), np.concatenate(owners or [word])
        order = np.argsort(owners, kind="stable")
        return tokens[order], owners[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Does each pair of tokens encode to itself?"""
        codes, where = np.unique(left * len(self.tokens) + right, return_inverse=True)
        if len(self._pairs) > CACHE_WORDS:
            self._pairs, self._fits = self._pairs[-1:], self._fits[-1:]
        new = codes[self._pairs[np.searchsorted(self._pairs, codes)] != codes]
        if len(new):
            a, b = np.divmod(new, len(self.tokens))
            merged, sizes = self.merge([self.tokens[x] + self.tokens[y] for x, y in zip(a.tolist(), b.tolist())])
            first = np.cumsum(sizes) - sizes
            fits = (sizes == 2) & (merged[first] == a) & (merged[np.minimum(first + 1, len(merged) - 1)] == b)
            places = np.searchsorted(self._pairs, new)
            self._pairs, self._fits = np.insert(self._pairs, places, new), np.insert(self._fits, places, fits)
        return self._fits[np.searchsorted(self._pairs, codes)][where]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Speculate on every word, verify all neighbours at once, merge the rest.
        Gives all ids in a row, and how many each word has."""
        tokens, owners = self.propose(words)
        inner = np.flatnonzero(owners[1:] == owners[:-1])
        failed = np.zeros(len(words), bool)
        failed[owners[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]] = True
        again = np.flatnonzero(failed)
        merged, sizes = self.merge([words[i] for i in again.tolist()])
        right = ~failed[owners]
        return in_order(np.append(tokens[right], merged), np.append(owners[right], np.repeat(again, sizes)), len(words))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids in a row, and how many each chunk has, of special tokens and of runs of
        text that the split pattern may cut further."""
        if len(self._words.strings) > CACHE_WORDS:
            self._words = Memory(self.specials)
        whole = lambda chunk: (chunk[1:] if chunk[:1] == " " else chunk).isalpha() or chunk in self.specials
        cuts = [(c,) if whole(c) else self._word.findall(c) for c in chunks]
        numbers, new = self._words.look_up(pa.array(chain.from_iterable(cuts), pa.large_string()))
        self._words.add(*self.encode_words([w.encode() for w in new]))
        sizes = self._words.sizes
        ids = self._words.ids[spans((np.cumsum(sizes) - sizes)[numbers], sizes[numbers])]
        return ids, sums(sizes[numbers], np.fromiter(map(len, cuts), np.int64, len(cuts)))

    def _cut_any(self, text: str) -> list[str]:
        """The chunks of a text with special tokens or more than single spaces between words."""
        out = []
        for part in self._cut.split(text) if self._cut else [text]:
            first, *rest = [part] if part in self.specials else _SAFE_SPACE.split(part)
            out += [first, *(" " + c for c in rest)]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in a row, and where each text's begin (one entry more
        than texts). Special tokens in a text get their own id.

        Texts are cut at their spaces, and each distinct chunk is looked up once in the
        memory, which holds the ids that it has behind a space. White space at a chunk's
        edge would join that space, so such a chunk has no ids there, and the texts with
        it are cut with more care.
        """
        if len(self._chunks.strings) > CACHE_WORDS:
            self._chunks = Memory({})
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        at = cut.offsets.to_numpy()
        numbers, new = self._chunks.look_up(cut.flatten())
        numbers = numbers.astype(np.int64)
        plain = np.array([len(c.strip()) == len(c) for c in new], bool)

        # The first chunk of a text has no space before it.
        firsts = self._chunks.strings.take(pa.array(numbers[at[:-1]])).to_numpy(zero_copy_only=False).tolist()
        unsafe = np.append(self._chunks.sizes == 0, ~plain)[numbers]
        unsafe[at[:-1]] = [n > 1 and (not c or c[-1].isspace()) for n, c in zip(np.diff(at).tolist(), firsts)]
        unsafe = np.searchsorted(at, np.flatnonzero(unsafe), side="right") - 1
        special = [i for i, t in enumerate(texts) if any(s in t for s in self.specials)]
        alone = [[c] for c in firsts]
        behind = np.ones(len(numbers), bool)
        for i in np.unique(np.append(unsafe, special).astype(np.int64)).tolist():
            alone[i], behind[at[i] : at[i + 1]] = self._cut_any(texts[i]), False

        known = [" " + c for c, p in zip(new, plain.tolist()) if p]
        ids, sizes = self.encode_chunks([*known, *chain.from_iterable(alone)])
        new_sizes = np.zeros(len(new), np.int64)
        new_sizes[plain] = sizes[: len(known)]
        new_ids = new_sizes.sum()
        self._chunks.add(ids[:new_ids], new_sizes)

        # Behind the memory stand the ids of first chunks and of texts cut with care.
        numbers[~behind] = 0
        numbers[at[:-1]] = len(self._chunks.sizes) + np.arange(len(texts))
        sizes = np.append(self._chunks.sizes, sums(sizes[len(known) :], np.array([*map(len, alone)], np.int64)))
        long = sizes[numbers]
        ids = np.append(self._chunks.ids, ids[new_ids:])[spans((np.cumsum(sizes) - sizes)[numbers], long)]
        return ids, np.append(0, np.cumsum(long))[at]

    def decode(self, ids: list[int]) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder_of(vocabulary: str) -> BytePairEncoder:
    """One encoder per vocabulary and worker process, with its memory of words."""
    return BytePairEncoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text.

    A null or empty text gives an empty list. Rows, repeated ones too, and all
    other columns are kept; a column named ``ids`` is replaced. The vocabulary
    (a few MB) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for rows, texts in text_slices(batches, column, ENCODE_CHARS):
            ids, at = encoder.encode(texts)
            column_of_ids = pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*rows.columns, column_of_ids], [*rows.schema.names, "ids"])

    return map_batches(docs, encode, _with(docs, "ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str, into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in the column ``into``.

    Null ids give a null text, no ids an empty one; bytes that are no UTF-8
    (possible only for ids that no text encodes to) become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = encoded.drop(into)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [None if ids is None else encoder.decode(ids) for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, into])

    return map_batches(encoded, decode, _with(encoded, f"`{into}` string"))


def _with(df: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{name}` {kind}" for name, kind in df.dtypes), column])


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    vocabulary = read_vocabulary()
    encoded = encode_documents(read_documents(spark, folder).select("doc_id", "text"), vocabulary).drop("text")
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
