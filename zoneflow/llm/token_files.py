"""Token files: ids in blocks of patched frame-of-reference, with an index of block starts."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder, bound_batches
from zoneflow.llm.tokens import TextEncoder

BLOCK = 8192
#: This share of a block's ids fits the packed width; the others are exceptions.
FITS = 0.98
_BLOCK_HEAD = struct.Struct("<IIBH")  # ids, smallest id, bits for each, exceptions
_FILE_END = struct.Struct("<QQQ")  # documents, blocks, ids
READ_BYTES = 8 << 20


def pack_block(ids: np.ndarray) -> bytes:
    """A block's smallest id is subtracted and the rest packed in as many bits as most ids need.

    Ids that need more are listed after the packed bits with their places and full values.
    """
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.partition(rest, k := min(len(rest) - 1, int(len(rest) * FITS)))[k]).bit_length()
    wide = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    return b"".join([
        _BLOCK_HEAD.pack(len(ids), low, width, len(wide)), np.packbits(bits).tobytes(),
        wide.astype("<u2").tobytes(), rest[wide].astype("<u4").tobytes(),
    ])


def unpack_block(data: bytes) -> np.ndarray:
    count, low, width, wide = _BLOCK_HEAD.unpack_from(data)
    at = _BLOCK_HEAD.size
    packed = np.frombuffer(data, np.uint8, size := -(-count * width // 8), at)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(packed, count=count * width).reshape(count, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    places = np.frombuffer(data, "<u2", wide, at + size)
    ids[places] = np.frombuffer(data, "<u4", wide, at + size + 2 * wide)
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes documents one after another: blocks first, then document ids, their lengths and block starts."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.waiting, self.held = file, [], 0
        self.starts, self.doc_ids, self.lengths, self.size = [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= 16 * BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for begin in range(0, count, BLOCK):
            self.starts.append(self.size)
            self.size += self.file.write(pack_block(ids[begin : min(begin + BLOCK, count)]))
        self.waiting, self.held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Number of documents and of ids."""
        self._write(self.held)
        known = np.array([d is not None for d in self.doc_ids], np.uint8)
        self.file.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes() + known.tobytes())
        self.file.write(np.array(self.lengths, "<u8").tobytes() + np.array([*self.starts, self.size], "<u8").tobytes())
        self.file.write(_FILE_END.pack(len(self.doc_ids), len(self.starts), total := sum(self.lengths)))
        self.file.close()
        return len(self.doc_ids), total


def read_token_file(file: pa.NativeFile) -> Iterator[tuple[int | None, int, bytes]]:
    """Documents of one file in order: doc_id, ids before it in the file, and its ids."""
    end = file.size() - _FILE_END.size
    docs, blocks, _ = _FILE_END.unpack(file.read_at(_FILE_END.size, end))
    index = file.read_at(17 * docs + 8 * (blocks + 1), end - 17 * docs - 8 * (blocks + 1))
    doc_ids, known = np.frombuffer(index, "<i8", docs), np.frombuffer(index, np.uint8, docs, 8 * docs)
    lengths, starts = np.frombuffer(index, "<u8", docs, 9 * docs), np.frombuffer(index, "<u8", blocks + 1, 17 * docs)
    block, before, parts, held = 0, 0, [], 0
    for doc_id, has_id, length in zip(doc_ids.tolist(), known.tolist(), lengths.tolist(), strict=True):
        while held < length:
            data = file.read_at(int(starts[block + 1] - starts[block]), int(starts[block]))
            parts.append(unpack_block(data).astype("<u4").tobytes())
            held += len(parts[-1]) // 4
            block += 1
        data = parts[0] if len(parts) == 1 else b"".join(parts)
        yield doc_id if has_id else None, before, data[: 4 * length]
        parts, held, before = [data[4 * length :]], held - length, before + length


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pyarrow.fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, work: WorkFolder, encoder: Callable[[], TextEncoder], end_id: int = 1) -> DataFrame:
    """Write all documents in ascending doc_id order (null first) and return the list of files.

    Each task writes one file under a name of its own, so a repeated task leaves no
    mixed file; only files in the returned list (place, path, documents, ids, start)
    count. start is the number of ids in all files before. A null text is just the end id.
    """
    bound_batches(docs.sparkSession)
    folder = f"{work.path}/tokens"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = None
        for batch in batches:
            if writer is None:
                encode, path = encoder().encode, f"{folder}/{uuid.uuid4().hex}.ids"
                system, local = _open(path)
                system.create_dir(local.rpartition("/")[0])
                writer = TokenFileWriter(system.open_output_stream(local))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                writer.add(doc_id, encode(text or "") + end)
        if writer:
            counts = writer.close()
            yield pa.record_batch([[TaskContext.get().partitionId()], [path], [counts[0]], [counts[1]]], ["place", "path", "documents", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = work.keep(ordered.mapInArrow(write, "place long, path string, documents long, ids long"))
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: doc_id, start (ids of all documents before it) and ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, local = _open(path)
                rows, held = [], 0
                with system.open_input_file(local) as file:
                    for doc_id, before, ids in read_token_file(file):
                        rows.append((doc_id, first + before, ids))
                        held += len(ids) + 16
                        if held > READ_BYTES:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)

    return files.select("path", "start").repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, ids binary")
