"""Groups of everything that is linked, directly or through others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep together what a matrix of links joins: each id with the smallest of its group."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked, left, right = linked[np.ix_(rows, columns)], left[rows], right[columns]
    if not len(rows):
        return left, left
    most = np.iinfo(np.int64).max
    low_left, low_right = left.copy(), right.copy()
    while True:
        to_right = np.minimum(low_right, np.where(linked, low_left[:, None], most).min(0))
        to_left = np.minimum(low_left, np.where(linked, to_right[None, :], most).min(1))
        if (to_left == low_left).all() and (to_right == low_right).all():
            break
        low_left, low_right = to_left, to_right
    ids, lows = np.concatenate([left, right]), np.concatenate([low_left, low_right])
    return ids[ids != lows], lows[ids != lows]


def fewest_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep together what the given ones join: each id with the smallest of its group."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    low = np.arange(len(ids))
    while len(left):
        least = np.minimum(low[left], low[right])
        new = low.copy()
        for side in (left, right):
            np.minimum.at(new, side, least)
            np.minimum.at(new, low[side], least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    own = np.flatnonzero(low != np.arange(len(ids)))
    return ids[own], ids[low[own]]


def components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """For each id in links (a, b): node and component, the smallest id that links lead to.

    In turns, every id links its larger neighbours, and then its smaller ones, to the
    smallest id it knows, until nothing changes. Smallest neighbours are found by a
    grouped minimum, so an id with very many links is no larger a task than others. An
    id alone is not in the result.
    """
    current, seen = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen or not state[0]:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        seen = state
        both = current.union(current.select("b", "a"))
        least = work.keep(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = current.select(F.col("b").alias("a"), F.col("a").alias("node")).join(least, "a").select(F.col("node").alias("a"), F.col("low").alias("b"))
        larger = work.keep(larger.distinct())
        least = work.keep(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = work.keep(smaller.union(least).distinct())
