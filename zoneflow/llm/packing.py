"""Packing of token sequences: first-fit decreasing within random groups of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import bound_batches
from zoneflow.llm.tokens import TextEncoder

#: Documents packed together; more waste less room and hold more ids in memory.
GROUP_DOCUMENTS = 2000
#: Finished pieces are handed on in batches of about this size.
BATCH_BYTES = 8 << 20
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Bins:
    """Bins in the order of opening, under a tournament tree whose nodes hold the most free room below them."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.leaves = capacity, 1 << max(1, most - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """The first bin with enough room, and where in it the piece begins."""
        node = 1
        while node < self.leaves:
            node *= 2
            node += self.room[node] < length
        offset = self.capacity - self.room[node]
        self.room[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return found, offset


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length, none above the capacity; longer ones choose first, ties by position."""
    bins, placed = Bins(capacity, len(lengths)), [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        placed[i] = bins.place(lengths[i])
    return placed


class _Packer:
    """Packs the documents of one task, group after group; sequence numbers start at first."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.rows: list[tuple] = []
        self.rests: list[tuple] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Whole sequences are cut off at once; the rest waits for its group."""
        tokens, step = len(ids) // 4, self.capacity
        full = tokens - tokens % step
        for start in range(0, full, step):
            self.rows.append((doc_id, start, ids[4 * start : 4 * (start + step)], tokens, self.next, 0))
            self.next += 1
        self.held += 4 * full
        if full < tokens:
            self.rests.append((doc_id, full, ids[4 * full :], tokens))

    def end_group(self) -> None:
        placed = first_fit_decreasing([len(r[2]) // 4 for r in self.rests], self.capacity)
        for rest, (found, offset) in zip(self.rests, placed, strict=True):
            self.rows.append((*rest, self.next + found, offset))
            self.held += len(rest[2])
        self.next += max((found + 1 for found, _ in placed), default=0)
        self.rests = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True))
        self.rows, self.held = [], 0
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], PIECES)


def pack_documents(docs: DataFrame, encoder: Callable[[], TextEncoder], end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) that fill sequences of the given capacity.

    Each document is its text's ids and the end id. Documents fall into random groups;
    a document gives whole sequences first, and what remains of all documents of its
    group is packed first-fit decreasing. ids are little-endian unsigned 32-bit integers.
    A null or empty text is just the end id. Rows that repeat a doc_id are packed as
    separate documents. An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    groups = max(1, docs.count() // GROUP_DOCUMENTS)
    order = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(9))
    dealt = docs.select("doc_id", "text", F.pmod(order, F.lit(groups)).alias("group"), order.alias("order"))
    dealt = dealt.repartition("group").sortWithinPartitions("group", "order", "doc_id")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder().encode
        packer, group = _Packer(capacity, TaskContext.get().partitionId() << 40), None
        for batch in batches:
            for doc_id, text, own in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "group")), strict=True):
                if own != group:
                    packer.end_group()
                    group = own
                packer.add(doc_id, encode(text or "") + end)
                if packer.held > BATCH_BYTES:
                    yield packer.take()
        packer.end_group()
        if packer.rows:
            yield packer.take()

    return dealt.mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
