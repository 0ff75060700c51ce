"""Keys that two similar sets must share, and the exact comparison of sets.

Sets are arrays of distinct 64-bit hashes in ascending order. Their similarity is the
size of the intersection over the size of the union.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache
from itertools import combinations

import numpy as np

from zoneflow.llm.words import mix

#: Sizes are divided into classes, each this much wider than the one before.
GROWTH = 1.25
#: Pieces of a part, by how many of them a key may leave out.
PIECES = (1, 4, 6)


@lru_cache(maxsize=1 << 16)
def removals(size: int, threshold: Fraction) -> int:
    """Most elements of a set of this size that a similar set can lack."""
    partner = math.ceil(threshold * size)
    return size - math.ceil(threshold * (size + partner) / (1 + threshold))


def _class(size: int) -> int:
    return int(math.log(size) / math.log(GROWTH) + 1e-9)


@lru_cache(maxsize=1 << 12)
def _parts(level: int, threshold: Fraction, spare: int = 0) -> tuple[int, int]:
    """For pairs whose smaller set is in this class: most parts with over spare differences, and parts to cut sets into."""
    small = math.floor(GROWTH ** (level + 1)) + 1
    differences = math.floor((1 - threshold) / (1 + threshold) * (small + math.floor(small / threshold)))
    spoilt = differences // (spare + 1)
    share = 1 - math.exp(-max(1.0, GROWTH**level / (spoilt + 1)))
    return spoilt, math.ceil((spoilt + 1) / share * 1.1)


@lru_cache(maxsize=1 << 16)
def enumerates(size: int, threshold: Fraction) -> bool:
    """Whether listing subsets costs less than scanning lists.

    A set without up to r elements has about size^r subsets, each met by few others. Its
    parts are fewer keys, but each sharer of one must then be compared element by element.
    """
    r = removals(size, threshold)
    return r == 0 or r == 1 and 1 + size <= _parts(_class(size), threshold)[1] * (1 + size)


def _part_keys(elements: np.ndarray, mixed: np.ndarray, level: int, parts: int, kind: int, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each part of a set its sums without any spare pieces, named by their places, and which of them have elements."""
    pieces = PIECES[spare]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    edges = np.arange(1, parts * pieces, dtype=np.uint64) * np.uint64(2**64 // (parts * pieces))
    cuts = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
    left = np.array(list(combinations(range(pieces), pieces - spare)))
    found = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(parts, pieces)[:, left].sum(2, dtype=np.uint64)
    names = mix(np.arange(found.size, dtype=np.uint64) + np.uint64((2 * level + 2 + kind) << 32)).reshape(found.shape)
    return mix(found ^ names), np.diff(cuts).reshape(parts, pieces)[:, left].sum(2) > 0


def keys(elements: np.ndarray, threshold: Fraction, common: np.ndarray, spare: int = 0) -> np.ndarray:
    """Numbers of which two sets share at least one if they reach the threshold.

    Small sets list their subsets without the elements that a similar set may lack, each
    as a sum. Large sets are cut into parts by ranges of the hash, more parts than there
    can be differences, so that one part is the same in both sets; its sum is the key
    under which an inverted list holds the sets to be compared.

    Parts are first made without the common elements (ascending; any choice is right), so
    that sets do not meet over what many share. Where too few parts are left to be sure
    of an equal one, parts of all elements are keys as well.

    With spare, parts are larger and fewer, so that one of them has at most that many
    differences. It is cut into pieces, and each choice of pieces without the spare ones
    is a key. These keys are more, but hold more elements, so that sets seldom meet over
    a short passage.
    """
    size = len(elements)
    if not size:
        return np.empty(0, np.uint64)
    mixed, found = mix(elements + np.uint64(1)), []
    if enumerates(size, threshold):
        whole = mixed.sum(dtype=np.uint64)
        found.append(np.array([whole], np.uint64))
        if removals(size, threshold):
            found.append(whole - mixed)
    if not enumerates(math.floor(size / threshold), threshold):
        place = np.searchsorted(common, elements)
        rare = np.ones(size, bool) if not len(common) else common[np.minimum(place, len(common) - 1)] != elements
        for level in range(_class(math.ceil(threshold * size)), _class(size) + 1):
            spoilt, parts = _parts(level, threshold, spare)
            own, full = _part_keys(elements[rare], mixed[rare], level, parts, 0, spare)
            found.append(own[full])
            if full.all(1).sum() <= spoilt:
                own, full = _part_keys(elements, mixed, level, parts, 1, spare)
                found.append(own.ravel() if full.all(1).sum() <= spoilt else own[full])
    return np.concatenate(found)


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction, columns: int = 4096) -> np.ndarray:
    """For each pair of a left and a right set, whether it reaches the threshold.

    The inverted lists of all elements are scanned together: an element's list is a column
    of ones on either side, and the product of the sides counts common elements.
    """
    sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    elements = [np.concatenate(side) for side in (left, right)]
    both = np.intersect1d(np.unique(elements[0]), np.unique(elements[1]), assume_unique=True)
    places = [np.searchsorted(both, e) for e in elements]
    known = [both[np.minimum(p, len(both) - 1)] == e if len(both) else np.zeros(len(e), bool) for p, e in zip(places, elements, strict=True)]
    places, owners = ([x[k] for x, k in zip(xs, known, strict=True)] for xs in (places, owners))
    order = [np.argsort(p, kind="stable") for p in places]
    places, owners = ([x[o] for x, o in zip(xs, order, strict=True)] for xs in (places, owners))
    common = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(both), columns):
        ones = []
        for place, owner, side in zip(places, owners, (left, right), strict=True):
            low, high = np.searchsorted(place, [begin, begin + columns])
            ones.append(np.zeros((len(side), min(columns, len(both) - begin)), np.float32))
            ones[-1][owner[low:high], place[low:high] - begin] = 1
        common += ones[0] @ ones[1].T
    p, q = threshold.numerator, threshold.denominator
    return (common > 0) & (common.astype(np.int64) * (p + q) >= p * (sizes[0][:, None] + sizes[1][None, :]))
