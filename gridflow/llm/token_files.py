"""Token ids on disk, in files that can be read document by document.

A file holds one zstandard frame for each run of documents, each frame readable by
itself, and then a table in a skippable frame of the zstandard format, so that any
zstandard tool can still decompress the whole file:

    frame 0 | frame 1 | ... | table | length of the table (8 bytes)

The table has for each document its id, the frame it is in, where its ids begin
there and how many there are, and for each frame its place, its compressed length
and the CRC-32 of its content. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.bpe import ENCODE_CHARS, encoder_of, read_vocabulary
from gridflow.llm.common import map_batches, read_documents, stage, text_slices
from gridflow.session import new_run_dir

#: Ids in a frame, unless a single document has more, and frames' compression level.
FRAME_TOKENS, LEVEL = 1 << 18, 1

#: Documents in a file, about.
FILE_DOCUMENTS = 20_000

#: Starts a frame that decompressors skip.
SKIPPABLE = 0x184D2A50

DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("start", "<u4"), ("n_tokens", "<u4")])
FRAME = np.dtype([("offset", "<u8"), ("length", "<u8"), ("crc32", "<u4")])


class TokenFileWriter:
    """Writes documents in the order in which they are added."""

    def __init__(self, out):
        self.out, self.compressor = out, zstandard.ZstdCompressor(level=LEVEL)
        self.documents: list[tuple] = []
        self.frames: list[tuple] = []
        self.open: list[bytes] = []
        self.held = self.offset = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.open and self.held + len(ids) > 4 * FRAME_TOKENS:
            self._close_frame()
        self.documents.append((doc_id, len(self.frames), self.held // 4, len(ids) // 4))
        self.open.append(ids)
        self.held += len(ids)

    def _close_frame(self) -> None:
        content = b"".join(self.open)
        frame = self.compressor.compress(content)
        self.out.write(frame)
        self.frames.append((self.offset, len(frame), zlib.crc32(content)))
        self.offset += len(frame)
        self.open, self.held = [], 0

    def close(self) -> None:
        if self.open:
            self._close_frame()
        table = np.array(self.frames, FRAME).tobytes() + np.array(self.documents, DOCUMENT).tobytes()
        table = struct.pack("<QQ", len(self.frames), len(self.documents)) + table
        content = table + struct.pack("<Q", len(table))
        self.out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)


class TokenFileReader:
    """Reads the table at once and decompresses only the frames asked for."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        (length,) = struct.unpack("<Q", source.read_at(8, size - 8))
        table = source.read_at(length, size - 8 - length)
        frames, documents = struct.unpack_from("<QQ", table)
        self.frames = np.frombuffer(table, FRAME, frames, 16)
        self.documents = np.frombuffer(table, DOCUMENT, documents, 16 + frames * FRAME.itemsize)
        self._frame: tuple[int, bytes] = (-1, b"")

    def read(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in ``documents``."""
        document = self.documents[place]
        number = int(document["frame"])
        if self._frame[0] != number:
            frame = self.frames[number]
            content = zstandard.ZstdDecompressor().decompress(self.source.read_at(int(frame["length"]), int(frame["offset"])))
            if zlib.crc32(content) != frame["crc32"]:
                raise ValueError(f"frame {number} is damaged")
            self._frame = number, content
        return np.frombuffer(self._frame[1], "<u4", int(document["n_tokens"]), 4 * int(document["start"]))


@dataclass(frozen=True)
class Folder:
    """A folder in any store that pyarrow can open, local ones included."""

    uri: str

    def open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri if "://" in self.uri else f"file://{self.uri.removeprefix('file:')}")


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode all documents, add ``end_id`` to each, and write them to ``folder`` in
    ascending order of ``doc_id``. Returns ``part, path, n_tokens``, a row for each file.

    Null and empty texts have the end only; repeated rows are written each. Every
    attempt of a task writes a file of its own, and only files of attempts that
    succeeded are listed, so a lost executor leaves at most an unlisted file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    target = Folder(folder)
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    files = max(1, round(rows.count() / FILE_DOCUMENTS))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(shared.value), struct.pack("<I", end_id)
        store, path = target.open()
        store.create_dir(path)
        name, writer, total, part = f"{path}/tokens-{uuid.uuid4().hex}.zst", None, 0, None
        with store.open_output_stream(name, compression=None) as out:
            writer = TokenFileWriter(out)
            for rows, texts in text_slices(batches, "text", ENCODE_CHARS):
                part = rows.column("part")[0].as_py()
                ids, at = encoder.encode(texts)
                for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), at[:-1], at[1:]):
                    writer.add(doc_id, ids[a:b].tobytes() + end)
                total += len(ids) + len(texts)
            writer.close()
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [name], "n_tokens": pa.array([total], pa.int64())})

    return stage(map_batches(ordered, write, "part int, path string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids`` of every document
    in the files, each read by itself. ``start`` is the number of ids in all documents
    before it, and the checksum is that of the ids as 32-bit integers."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    target = Folder(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = target.open()
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(row["path"]) as source:
                reader = TokenFileReader(source)
                documents = reader.documents
                starts = row["start"] + np.cumsum(np.append(0, documents["n_tokens"].astype(np.int64)))
                for a in range(0, len(documents), 500):
                    b = min(a + 500, len(documents))
                    ids = [reader.read(i) for i in range(a, b)]
                    columns = {
                        "doc_id": pa.array(documents["doc_id"][a:b]),
                        "start": pa.array(starts[a:b]),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    }
                    if with_ids:
                        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                        columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                    yield pa.RecordBatch.from_pydict(columns)

    spread = placed.repartition(max(1, files.count()), "path")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids, each closed by id 2, and read them back."""
    target = new_run_dir(spark, "tokens")
    files = write_token_files(read_documents(spark, folder), read_vocabulary(), target, end_id=2)
    return read_token_files(files, target, with_ids=False)
