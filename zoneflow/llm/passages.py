"""Repeated passages: suffixes grouped by prefix, and the repeats found inside each group.

Every word of the corpus starts a suffix. Two documents repeat a passage of `length`
words exactly where two suffixes share their first `length` words, which is an internal
node of that depth in the corpus's suffix tree. The tree is never built whole: suffixes
are dealt out by a prefix of their head's hash, as long as it takes for one subtree to
fit into memory, and inside a group equal heads lie side by side once sorted.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import sequence_hashes, word_hashes

#: Text in one batch of documents, and packed suffix heads in one group.
BATCH_BYTES, GROUP_BYTES = 16 << 20, 24 << 20
#: A packed head takes about this much for each byte of text.
HEAD_SHARE = 1.0


def _ascending(docs: pa.Table) -> pa.Table:
    """Documents by doc_id, those without one first."""
    return docs.take(pc.sort_indices(docs["doc_id"].fill_null(np.iinfo(np.int64).min)))


class _Heads:
    """The suffix heads of a batch of documents, which are in ascending doc_id order."""

    def __init__(self, docs: pa.Table, length: int):
        texts = docs["text"].combine_chunks()
        self.texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        words, self.edges = word_hashes(self.texts)
        heads = sequence_hashes(words, length)
        own = np.repeat(np.arange(len(docs)), np.diff(self.edges))
        inside = np.flatnonzero(own[: len(heads)] == own[length - 1 :]) if len(heads) else np.empty(0, np.int64)
        self.places, heads = inside, heads[inside]
        order = np.argsort(heads, kind="stable")
        heads = heads[order]
        first = np.ones(len(heads), bool)
        first[1:] = heads[1:] != heads[:-1]
        self.distinct = heads[first]
        self.run = np.empty(len(heads), np.int64)
        self.run[order] = np.cumsum(first) - 1
        ids = docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[own[inside]]
        self.earlier = ids > ids[order[first]][self.run]

    def cuts(self, bits: int) -> np.ndarray:
        """Where each of the 2^bits groups begins among the distinct heads."""
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
        return np.concatenate([[0], np.searchsorted(self.distinct, edges), [len(self.distinct)]])


def pack_heads(heads: np.ndarray) -> bytes:
    """Ascending numbers as differences, in as many bytes as the largest needs, byte by byte."""
    gaps = np.diff(heads, prepend=np.uint64(0))
    first, gaps = heads[:1], gaps[1:]
    width = max(1, -(-int(gaps.max(initial=0)).bit_length() // 8))
    planes = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + first.astype("<u8").tobytes() + np.ascontiguousarray(planes.T).tobytes()


def unpack_heads(data: bytes) -> np.ndarray:
    width, planes = data[0], np.frombuffer(data, np.uint8, offset=9)
    gaps = np.zeros((len(planes) // width, 8), np.uint8)
    gaps[:, :width] = planes.reshape(width, -1).T
    return np.cumsum(np.concatenate([np.frombuffer(data, "<u8", 1, 1), gaps.view("<u8").ravel()]), dtype=np.uint64)


def _repeats(group: pa.Table) -> pa.Table:
    """For each batch, which of its heads in this group occur in an earlier batch too."""
    group = group.sort_by("batch")
    packed = [unpack_heads(x) for x in group["heads"].to_pylist()]
    heads = np.concatenate(packed)
    order = np.argsort(heads, kind="stable")
    again = np.zeros(len(heads), bool)
    again[order[1:]] = heads[order[1:]] == heads[order[:-1]]
    parts = np.split(again, np.cumsum([len(p) for p in packed])[:-1])
    found = [i for i, p in enumerate(parts) if p.any()]
    return pa.table({
        "batch": group["batch"].take(pa.array(found, pa.int64())),
        "group": group["group"].take(pa.array(found, pa.int64())),
        "again": pa.array([np.packbits(parts[i]).tobytes() for i in found], pa.binary()),
    })


def _batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents with the number of their batch, ascending with doc_id, and the bytes of all texts."""
    rows = docs.select("doc_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // BATCH_BYTES)
    edges = []
    if count > 1:
        shares = [i / count for i in range(1, count)]
        edges = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 20 * count)).first()[0] or []))
    bounds = np.array(edges, np.int64)

    @F.pandas_udf("int")
    def batch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64), "left"))

    return rows.withColumn("batch", batch_of("doc_id") if edges else F.lit(0)), total


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """For each document: doc_id, n_words, n_removed and kept_text without repeated passages.

    A word goes if it lies in a run of `length` words that also occurs in a document with
    a smaller doc_id, as the documents came in. kept_text joins the remaining words by one
    space. A null or blank text has no words and an empty kept_text; a null doc_id counts
    as the smallest; rows that repeat a doc_id do not remove each other's words.

    Batches are ranges of doc_id, so the earliest batch that holds a passage holds the
    document that keeps it. A batch sends each distinct head once, however often the
    passage occurs, and only as a number; the answer is one bit for each.
    """
    batched, total = _batches(docs)
    bits = max(0, int(total * HEAD_SHARE / GROUP_BYTES)).bit_length()

    def send(batch: pa.Table) -> pa.Table:
        found = _Heads(_ascending(batch), length)
        cuts = found.cuts(bits)
        full = [g for g in range(1 << bits) if cuts[g] < cuts[g + 1]]
        return pa.table({
            "batch": pa.array([batch["batch"][0].as_py()] * len(full), pa.int32()),
            "group": pa.array(full, pa.int32()),
            "heads": pa.array([pack_heads(found.distinct[cuts[g] : cuts[g + 1]]) for g in full], pa.binary()),
        })

    def clean(batch: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _ascending(batch)
        found = _Heads(batch, length)
        cuts, again = found.cuts(bits), np.zeros(len(found.distinct), bool)
        for group, own in zip(answers["group"].to_pylist(), answers["again"].to_pylist(), strict=True):
            again[cuts[group] : cuts[group + 1]] = np.unpackbits(np.frombuffer(own, np.uint8), count=cuts[group + 1] - cuts[group])
        starts = found.places[found.earlier | again[found.run]]
        cover = np.zeros(found.edges[-1] + length + 1, np.int32)
        cover[starts] += 1
        cover[starts + length] -= 1
        stays = np.cumsum(cover) == 0
        kept, removed = [], []
        for text, low, high in zip(found.texts, found.edges[:-1], found.edges[1:], strict=True):
            words, own = (text.as_py() or "").encode().split(), stays[low:high]
            removed.append(high - low - int(own.sum()))
            kept.append(b" ".join(compress(words, own.tolist()) if removed[-1] else words))
        return pa.table({
            "doc_id": batch["doc_id"],
            "n_words": pa.array(np.diff(found.edges), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    sent = batched.groupBy("batch").applyInArrow(send, "batch int, group int, heads binary")
    answers = sent.groupBy("group").applyInArrow(_repeats, "batch int, group int, again binary")
    return batched.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string"
    )
