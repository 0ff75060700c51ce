"""Hashes of words and word sequences for whole batches of texts at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the UTF-8 bytes of many texts
together, so the cost per word is a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = [0x20, *range(0x09, 0x0E)]


def _powers(base: int) -> np.ndarray:
    powers = np.full(SLICE_BYTES + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _letters(lower: bool) -> np.ndarray:
    """One random odd number per byte value; white space counts as nothing."""
    table = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[_SPACES] = 0
    return table


_CACHE: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    if name not in _CACHE:
        _CACHE[name] = {
            "powers": lambda: _powers(_BASE),
            "inverse": lambda: _powers(pow(_BASE, -1, 2**64)),
            "exact": lambda: _letters(False),
            "lower": lambda: _letters(True),
        }[name]()
    return _CACHE[name]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two halves, element by element."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _slice_words(data: np.ndarray, first: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one slice and the byte at which each word starts; first: bytes where a text starts."""
    value = letters[data]
    word = value != 0
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    inner = first[first < len(data)]
    starts[inner] = word[inner]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), at
    value *= _table("powers")[: len(data)]
    return mix(np.add.reduceat(value, at) * _table("inverse")[at]), at


def _long_word(data: np.ndarray, begin: int, stop: int, letters: np.ndarray) -> tuple[np.ndarray, int]:
    """Hash of the word at begin, added up slice by slice, and where it ends; stop: where its text ends."""
    total, end, spaces = 0, begin, []
    while end < stop and not len(spaces):
        value = letters[data[end : min(stop, end + SLICE_BYTES)]]
        spaces = np.flatnonzero(value == 0)[:1]
        value = value[: spaces[0]] if len(spaces) else value
        part = (value * _table("powers")[: len(value)]).sum(dtype=np.uint64)
        total += int(part) * pow(_BASE, end - begin, 2**64)
        end += len(value)
    return mix(np.array([total % 2**64], np.uint64)), end


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start (one more entry than texts).

    Null and blank texts have no words. With lower, the letters A to Z count as a to z.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    letters = _table("lower" if lower else "exact")
    hashes, places, begin = [], [], 0
    while begin < len(data):
        end = min(len(data), begin + SLICE_BYTES)
        if end < len(data):
            spaces = np.flatnonzero(letters[data[begin:end]] == 0)
            starts = edges[np.searchsorted(edges, begin, "right") : np.searchsorted(edges, end, "right")]
            cut = max([begin, *(starts[-1:]), *(spaces[-1:] + begin + 1)])
            if cut == begin:  # one word fills the slice
                found, end = _long_word(data, begin, int(edges[np.searchsorted(edges, begin, "right")]), letters)
                hashes.append(found)
                places.append(np.array([begin]))
                begin = end
                continue
            end = int(cut)
        low, high = np.searchsorted(edges, [begin, end])
        found, at = _slice_words(data[begin:end], edges[low:high] - begin, letters)
        hashes.append(found)
        places.append(at + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(edges), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), edges)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the length words from each word on; the last length - 1 words start none."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    count, done, taken, power, span = len(words) - length + 1, None, 0, words, 1
    while True:
        if length & span:
            part = power[taken : taken + count]
            done = part.copy() if done is None else join(done, part)
            taken += span
        if taken == length:
            return done
        power = join(power[:-span], power[span:])
        span *= 2
