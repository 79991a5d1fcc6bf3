"""Byte-pair encoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose
from tokenizers import Tokenizer

from gridflow.llm import bpe, token_files
from gridflow.session import new_run_dir

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs ",
    "it's we'll 'sa <|endoftext|>x<|endoftext|>",
    "naïve café – 日本語 😀👍🏽 ²³ Ⅷ ٣\x1c\x85\xa0\u3000",
    "thonereouingth" * 300 + " " * 700 + "x",
    "a" * 20_000,
    prose(1, 400),
    prose(1, 400),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_equals_library(spark, library):
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode_documents(documents(spark, TEXTS), vocabulary)
    rows = bpe.decode_documents(encoded, vocabulary).orderBy("doc_id").collect()
    assert encoded.columns == ["doc_id", "text", "node", "score", "ids"]
    for row, text in zip(rows, TEXTS, strict=True):
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")
    assert bpe.encode_documents(documents(spark, []), vocabulary).count() == 0


def test_every_character_is_split_as_in_the_library(library):
    characters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c}1{c}  {c}" for c in characters]
    ids, at = bpe.BytePairEncoder(bpe.read_vocabulary()).encode(texts)
    wrong = [t for t, a, b, e in zip(texts, at, at[1:], library.encode_batch(texts, add_special_tokens=False)) if ids[a:b].tolist() != e.ids]
    assert not wrong


def test_token_files_hold_all_documents_in_order(spark, library):
    docs = documents(spark, TEXTS, 5).union(documents(spark, ["first"], -3)).repartition(4)
    folder = new_run_dir(spark, "tokens")
    files = token_files.write_token_files(docs, bpe.read_vocabulary(), folder, end_id=2)
    rows = token_files.read_token_files(files, folder).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, [(-3, "first"), *enumerate(TEXTS, 5)], strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)


def test_reader_decompresses_only_what_is_asked_for(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 8)
    path, store = str(tmp_path / "tokens.zst"), fs.LocalFileSystem()
    documents_ids = [np.arange(n, dtype="<u4") for n in (3, 0, 9, 5, 4)]
    with store.open_output_stream(path, compression=None) as out:
        writer = token_files.TokenFileWriter(out)
        for i, ids in enumerate(documents_ids):
            writer.add(i, ids.tobytes())
        writer.close()
    content = bytearray((tmp_path / "tokens.zst").read_bytes())
    reader = token_files.TokenFileReader(store.open_input_file(path))
    assert all(reader.read(i).tolist() == ids.tolist() for i, ids in enumerate(documents_ids))
    content[int(reader.frames[0]["offset"]) + 8] ^= 1  # damage the first frame only
    damaged = token_files.TokenFileReader(pa.PythonFile(pa.BufferReader(bytes(content)), mode="r"))
    assert damaged.read(4).tolist() == documents_ids[4].tolist()
    with pytest.raises(Exception, match="damaged|orrupt|decompress"):
        damaged.read(0)


def test_token_files_of_no_documents(spark):
    folder = new_run_dir(spark, "tokens")
    files = token_files.write_token_files(documents(spark, []), bpe.read_vocabulary(), folder, end_id=2)
    assert token_files.read_token_files(files, folder).where(F.lit(True)).count() == 0
