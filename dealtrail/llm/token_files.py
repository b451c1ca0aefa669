"""Token files that can be read document by document.

A file holds independent zstandard frames of token ids (little-endian unsigned 32-bit integers),
one frame with the table of its documents, and at its end a seek table with the size and checksum of
every frame, in the layout of zstandard's seekable format. A reader fetches the seek table and the
document table, then decompresses only frames that hold documents it was asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.llm.tokens import encoder
from dealtrail.session import fresh_output, stored

# Magic numbers of zstandard's skippable frame and of the seek table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("frame", "<i8"), ("n_tokens", "<i8")])


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes documents' ids to a binary stream; ``close`` adds both tables."""

    def __init__(self, out, frame_bytes: int = 1 << 18):
        self.out, self.frame_bytes = out, frame_bytes
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int, int]] = []
        self.open: list[bytes] = []
        self.filled = 0
        self.zstd = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(self.frames), len(ids) // 4))
        self.open.append(ids)
        self.filled += len(ids)
        if self.filled >= self.frame_bytes:
            self._frame(b"".join(self.open))

    def _frame(self, data: bytes) -> None:
        packed = self.zstd.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.open, self.filled = [], 0

    def close(self) -> None:
        if self.open:
            self._frame(b"".join(self.open))
        self._frame(np.array(self.documents, _DOCUMENT).tobytes())
        table = np.array(self.frames, _FRAME).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents from a seekable binary stream written by :class:`TokenFileWriter`."""

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        source.seek(size - 9 - n * _FRAME.itemsize)
        self.frames = np.frombuffer(source.read(n * _FRAME.itemsize), _FRAME)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.documents = np.frombuffer(self.frame(n - 1), _DOCUMENT)

    def frame(self, k: int) -> bytes:
        self.source.seek(int(self.starts[k]))
        size = int(self.frames["size"][k])
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.frames["packed"][k])), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in this file, its ids) of all or the wanted documents, in file order."""
        docs = self.documents
        starts = np.cumsum(docs["n_tokens"]) - docs["n_tokens"]
        chosen = np.arange(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs["doc_id"], list(wanted)) & (docs["known"] == 1))
        first = np.searchsorted(docs["frame"], np.arange(len(self.frames)))  # each frame's first document
        at, data = -1, b""
        for k in chosen.tolist():
            if docs["frame"][k] != at:
                at = int(docs["frame"][k])
                data = self.frame(at)
            begin = int(starts[k] - starts[first[at]]) * 4
            yield int(docs["doc_id"][k]) if docs["known"][k] else None, int(starts[k]), data[begin : begin + int(docs["n_tokens"][k]) * 4]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending doc_id order.

    Returns the manifest, stored: part (files in order), path, n_docs, n_tokens. One task writes one
    file, under a new name for each attempt, so a repeated task never touches a finished file.
    Null texts count as empty, null ids come first, repeated rows are written each.
    """
    folder = folder or fresh_output(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        files, at = storage(folder)
        files.create_dir(at)
        name, writer, out = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst", None, None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for k in range(0, len(ids), 200):
                if writer is None:
                    writer = TokenFileWriter(out := files.open_output_stream(f"{at}/{name}", compression=None))
                data = encoder(tokenizer).encode([x or "" for x in texts[k : k + 200]])
                for doc_id, x in zip(ids[k : k + 200], data, strict=True):
                    writer.add(doc_id, x + end_id.to_bytes(4, "little"))
        if writer:
            writer.close()
            out.close()
            row = {"part": [part], "path": [f"{folder}/{name}"], "n_docs": [len(writer.documents)], "n_tokens": [sum(x[3] for x in writer.documents)]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select("doc_id", "text").orderBy("doc_id")
    return stored(ordered.mapInArrow(write, "part int, path string, n_docs bigint, n_tokens bigint"), "manifest")


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of the documents in the files."""
    wanted_ids = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                files, at = storage(path)
                with files.open_input_file(at) as source:
                    rows: list = []
                    size = 0
                    for doc_id, start, ids in TokenFileReader(source, source.size()).read(wanted_ids):
                        rows.append((doc_id, before + start, len(ids) // 4, ids))
                        size += len(ids)
                        if size > 1 << 22:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    # The manifest has one row per file, and files are far fewer than documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    n = max(1, manifest.count())
    return files.repartitionByRange(n, "before").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _batch(rows: list) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))
