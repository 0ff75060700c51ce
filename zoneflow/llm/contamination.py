"""Test items that occur verbatim in training documents, found through suffix arrays.

Every batch of documents is a shard with a suffix array of its own: the places of its
words, sorted by the words that follow. Each suffix of each test item is looked up there
by binary search, which gives every place where it occurs. Suffixes are compared up to
the window length, and only places are sorted that can match at all: those followed by
enough words that some item has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zoneflow.llm.tables import WorkFolder, bound_batches
from zoneflow.llm.words import word_hashes

#: Item texts that are sent to the tasks at once; more items are searched for in further passes.
BLOCK_BYTES = 16 << 20
#: Letters, digits and everything beyond ASCII form words, A to Z as a to z; all else is white space.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_FOUND = "doc_id long, text string, n_words long, passages array<struct<start: long, words: long>>, items array<string>"


def _plain(texts: pa.Array) -> pa.Array:
    """The same texts as bytes, with words in small letters between spaces."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, edges, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(_WORDS))
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, edges, data], offset=texts.offset)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class ItemWindows:
    """The windows of some test items, ready to be searched for in batches of texts."""

    def __init__(self, items: list[tuple[str, str | None]], length: int):
        self.length = length
        texts = _plain(pa.array([text for _, text in items], pa.large_string()))
        hashes, edges = word_hashes(texts)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self._number = np.dtype(">u2" if len(self.vocabulary) < 0xFFFF else ">u4")
        found: dict[tuple[bytes, ...], tuple[np.ndarray, set[str]]] = {}
        for (item, _), text, low, high in zip(items, texts, edges[:-1], edges[1:], strict=True):
            words = text.as_py().split()
            size = min(length, len(words))
            for i in range(high - low - size + 1 if size else 0):
                found.setdefault(tuple(words[i : i + size]), (numbers[low + i : low + i + size] + 1, set()))[1].add(item)
        self.words = [list(w) for w in found]
        self.items = [items for _, items in found.values()]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self._first, self._last = (self._keys([n for n, _ in found.values()], fill) for fill in (0, np.iinfo(self._number).max))

    def _keys(self, windows: list[np.ndarray], fill: int) -> np.ndarray:
        keys = np.full((len(windows), self.length), fill, self._number)
        for key, window in zip(keys, windows, strict=True):
            key[: len(window)] = window
        return self._sortable(keys)

    def _sortable(self, keys: np.ndarray) -> np.ndarray:
        """Rows of numbers as byte strings, which sort alike."""
        return np.ascontiguousarray(keys).view(f"S{self.length * self._number.itemsize}").ravel()

    def _suffix_array(self, words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words in the order of what follows, and the words that follow as sortable keys."""
        at = np.searchsorted(self.vocabulary, words)
        at[at == len(self.vocabulary)] = 0
        numbers = np.where(self.vocabulary[at] == words, at + 1, 0).astype(self._number)
        cuts = np.union1d(np.flatnonzero(numbers == 0), edges)
        places = np.flatnonzero(numbers)
        left = cuts[np.searchsorted(cuts, places, "right")] - places
        able = left >= self.sizes.min()
        places, left = places[able], left[able]
        numbers = np.concatenate([numbers, np.zeros(self.length, self._number)])
        keys = np.empty((len(places), self.length), self._number)
        for i in range(self.length):
            keys[:, i] = np.where(i < left, numbers[places + i], 0)
        keys = self._sortable(keys)
        order = np.argsort(keys, kind="stable")
        return places[order], keys[order]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """For each text: its number of words, the passages in windows as (start, words), and the items they are from."""
        texts = _plain(texts)
        hashes, edges = word_hashes(texts)
        passages, items = [[] for _ in texts], [set() for _ in texts]
        if not len(hashes) or not self.words:
            return np.diff(edges), passages, items
        places, keys = self._suffix_array(hashes, edges)
        low, high = np.searchsorted(keys, self._first), np.searchsorted(keys, self._last, "right")
        places, windows = places[_ranges(low, high - low)], np.repeat(np.arange(len(low)), high - low)
        order = np.argsort(places, kind="stable")
        places, windows = places[order], windows[order]
        owners = np.searchsorted(edges, places, "right") - 1
        firsts = np.flatnonzero(np.diff(owners, prepend=-1))
        for first, last in zip(firsts, np.append(firsts, len(owners))[1:], strict=True):
            text = owners[first]
            words = texts[int(text)].as_py().split()
            for start, window in zip((places[first:last] - edges[text]).tolist(), windows[first:last].tolist(), strict=True):
                sought = self.words[window]
                if words[start : start + len(sought)] == sought:  # the search compared hashes of words
                    passages[text].append((start, len(sought)))
                    items[text] |= self.items[window]
            passages[text] = join_passages(passages[text])
        return np.diff(edges), passages, items


def join_passages(passages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Passages (start, words) in order, with those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for start, words in sorted(passages):
        if joined and start <= sum(joined[-1]):
            joined[-1] = (joined[-1][0], max(sum(joined[-1]), start + words) - joined[-1][0])
        else:
            joined.append((start, words))
    return joined


def _blocks(items: DataFrame, length: int) -> Iterator[Callable[[], ItemWindows]]:
    """The items in blocks of bounded size, each broadcast in turn."""
    context, block, size = items.sparkSession.sparkContext, [], 0
    for item, text in items.selectExpr("coalesce(cast(item_id as string), '')", "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            sent, block, size = context.broadcast(ItemWindows(block, length)), [], 0
            yield lambda sent=sent: sent.value
    sent = context.broadcast(ItemWindows(block, length))
    yield lambda: sent.value


def benchmark_matches(docs: DataFrame, items: DataFrame, work: WorkFolder, length: int = 10) -> DataFrame:
    """For each document: doc_id, n_words, passages that test items have too, and those items.

    items has item_id and text. A window is `length` consecutive words of an item, or all
    words of a shorter one. passages are (start, words) in words of the document, as long
    as windows that overlap or touch make them; items holds each item_id once, as text. A
    null or blank text has no words and matches nothing, a missing item_id is an empty
    one, and without items nothing matches.
    """
    bound_batches(docs.sparkSession)
    found = docs.selectExpr(
        "doc_id", "text", "0L AS n_words", "cast(array() AS array<struct<start: long, words: long>>) AS passages",
        "cast(array() AS array<string>) AS items",
    )
    for number, windows in enumerate(_blocks(items, length)):

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, passages, own = windows().search(batch["text"])
                for i, old in enumerate(batch["passages"].to_pylist()):
                    if old:
                        passages[i] = join_passages([*passages[i], *((p["start"], p["words"]) for p in old)])
                        own[i] |= set(batch["items"][i].as_py())
                columns = [
                    batch["doc_id"], batch["text"], pa.array(counts, pa.int64()),
                    pa.array([[{"start": s, "words": w} for s, w in p] for p in passages], pa.list_(pa.struct({"start": pa.int64(), "words": pa.int64()}))),
                    pa.array([sorted(x) for x in own], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "passages", "items"])

        found = (work.keep(found) if number else found).mapInArrow(search, _FOUND)
    return found.drop("text")


def drop_contaminated(docs: DataFrame, items: DataFrame, work: WorkFolder, length: int = 10) -> DataFrame:
    """Documents that share no window with any test item, with all their columns."""
    bound_batches(docs.sparkSession)
    for number, windows in enumerate(_blocks(items, length)):

        def clean(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not p for p in windows().search(batch["text"])[1]], pa.bool_()))

        docs = (work.keep(docs) if number else docs).mapInArrow(clean, docs.schema)
    return docs
