"""Token files: documents' ids in independent zstandard frames, found through a trailing table.

Layout: frames of 32-bit little-endian ids; a zstandard frame with the table of documents and
frames as JSON; a footer with the table's place, its checksum and a magic word. Every frame has
a CRC-32 of its compressed bytes in the table. A reader takes the footer and the table, then
decompresses only the frames of the documents that it wants.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.llm import files
from arrivalake.llm.shared import new_folder, split_batch, store, texts_of
from arrivalake.llm.tokens import encoder

FRAME = 1 << 20
#: Files close at about this many bytes, or at so many documents, which bounds their table.
FILE = 64 << 20
FILE_DOCS = 500_000
FOOTER = struct.Struct("<QII8s")
MAGIC = b"TOKFRAME"


class TokenFileWriter:
    """Appends documents; frames close at about ``frame`` bytes of ids. ``close`` writes the table."""

    def __init__(self, out, frame: int = FRAME):
        self.out, self.frame, self.at = out, frame, 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting: list[bytes] = []
        self.held = 0
        self.frames: list[tuple[int, int, int, int]] = []
        self.docs: list[tuple[int | None, int, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(self.frames), self.held, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.frame:
            self._flush()

    def _flush(self) -> None:
        if self.waiting:
            data = self.packer.compress(b"".join(self.waiting))
            self.out.write(data)
            self.frames.append((self.at, len(data), self.held, zlib.crc32(data)))
            self.at += len(data)
            self.waiting, self.held = [], 0

    def close(self) -> None:
        self._flush()
        table = self.packer.compress(json.dumps({"frames": self.frames, "docs": self.docs}).encode())
        self.out.write(table)
        self.out.write(FOOTER.pack(self.at, len(table), zlib.crc32(table), MAGIC))
        self.out.close()


class TokenFile:
    """Reads documents of a token file by their position in it; a damaged frame or table raises ValueError."""

    def __init__(self, source):
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        size = source.seek(0, 2)
        source.seek(max(0, size - FOOTER.size))
        footer = source.read(FOOTER.size)
        if len(footer) < FOOTER.size or FOOTER.unpack(footer)[3] != MAGIC:
            raise ValueError("not a token file, or its end is missing")
        at, length, crc, _ = FOOTER.unpack(footer)
        table = json.loads(self.unpacker.decompress(self._checked(at, length, crc)))
        self.frames, self.docs = table["frames"], table["docs"]
        self._open = (-1, b"")

    def _checked(self, at: int, length: int, crc: int) -> bytes:
        self.source.seek(at)
        data = self.source.read(length)
        if zlib.crc32(data) != crc:
            raise ValueError(f"damaged bytes from {at} to {at + length}")
        return data

    def ids(self, position: int) -> bytes:
        """The ids of one document, decompressing its frame only."""
        _, frame, start, length = self.docs[position]
        if self._open[0] != frame:
            at, packed, size, crc = self.frames[frame]
            self._open = frame, self.unpacker.decompress(self._checked(at, packed, crc), max_output_size=size)
        return self._open[1][start:start + length]

    def find(self, doc_ids: set[int]) -> dict[int, np.ndarray]:
        """The ids of the wanted documents that the file holds."""
        return {d[0]: np.frombuffer(self.ids(i), "<u4") for i, d in enumerate(self.docs) if d[0] in doc_ids}


FILES = "part int, file int, path string, docs bigint, tokens bigint"


def _write(folder: str, tokenizer: str, end: int, most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, end).encode, TaskContext.get().partitionId()
        writer, path, tokens, number = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": pa.array([number], pa.int32()), "path": [path],
                                               "docs": [len(writer.docs)], "tokens": [tokens]})

        for whole in batches:
            for batch in split_batch(whole, "text", 1 << 20):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts_of(batch, "text").to_pylist())):
                    if writer is None:
                        path = f"{folder}/part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.tok"  # a repeated attempt writes files of its own
                        writer, tokens = TokenFileWriter(files.create(path)), 0
                    writer.add(doc_id, ids)
                    tokens += len(ids) // 4
                    if writer.at + writer.held >= most or len(writer.docs) >= FILE_DOCS:
                        yield closed()
                        writer, number = None, number + 1
        if writer:
            yield closed()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end: int = 2, most: int = FILE) -> DataFrame:
    """Encodes every text and writes token files in ascending doc_id order; returns the list of files.

    Null texts count as empty and give the end id alone; null doc_ids come first, equal ones in
    order of a hash of their text. Files close at about ``most`` bytes. The list names only the
    files of finished tasks.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return store(ordered.mapInArrow(_write(folder, tokenizer, end, most), FILES), "token-files")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch for each frame, so that a single frame is in memory."""
    for batch in batches:
        for row in batch.to_pylist():
            with files.reading(row["path"]) as source:
                found, before = TokenFile(source), row["before"]
                for _, frame in groupby(range(len(found.docs)), lambda i: found.docs[i][1]):
                    places = list(frame)
                    ids = [found.ids(i) for i in places]
                    sizes = np.array([len(x) // 4 for x in ids], np.int64)
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array([found.docs[i][0] for i in places], pa.int64()), "start": before + np.cumsum(sizes) - sizes,
                                                      "n_tokens": sizes, "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64)})
                    before += int(sizes.sum())


def read_token_files(written: DataFrame) -> DataFrame:
    """Per document of the listed files: where its ids start among all, their number and CRC-32."""
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = store(written.select("path", before.alias("before")), "token-file-starts")  # one row for each file
    return listed.repartition(max(1, listed.count())).mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
