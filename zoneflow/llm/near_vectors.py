"""Near-duplicate embeddings: blocks of rotated vectors of which one must be close."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import components, spanning_links
from zoneflow.llm.tables import WorkFolder, with_groups

#: Vectors compared with each other in one task, and how many at once.
TILE, STRIP = 4096, 1024
BLOCKS = 4
#: Room for rounding in single precision; candidates are verified in double precision.
SLACK = 1e-4


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation: it spreads the difference of two vectors evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of either side have at least this cosine; rows are left vectors.

    Their squared distance is then at most 2 - 2 * threshold, so in one of the blocks it is
    at most that block's share. Blocks whose value ranges lie further apart are skipped, the
    pairs close in any other are candidates, and only their cosines are computed exactly.
    """
    dimensions = left.shape[1]
    turned = [(side @ rotation(dimensions)).astype(np.float32) for side in (left, right)]
    candidate = np.zeros((len(left), len(right)), bool)
    for columns in np.array_split(np.arange(dimensions), min(BLOCKS, dimensions)):
        a, b = (side[:, columns] for side in turned)
        budget = (2 - 2 * threshold) * len(columns) / dimensions + SLACK
        gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
        if (gap * gap).sum() <= budget:
            far = (b * b).sum(1) - np.float32(budget)
            candidate |= (a @ b.T) * 2 >= (a * a).sum(1)[:, None] + far[None, :]
    rows, found = np.flatnonzero(candidate.any(1)), np.flatnonzero(candidate.any(0))
    linked = np.zeros_like(candidate)
    linked[np.ix_(rows, found)] = candidate[np.ix_(rows, found)] & (left[rows] @ right[found].T >= threshold)
    return linked


def _pack(group: pa.Table) -> pa.Table:
    vectors = group["embedding"].combine_chunks()
    flat = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return pa.table({
        "dimensions": group["dimensions"].slice(0, 1), "tile": group["tile"].slice(0, 1), "tiles": group["tiles"].slice(0, 1),
        "ids": pa.array([group["leader"].to_numpy().tobytes()], pa.binary()),
        "sizes": pa.array([group["group_size"].to_numpy().tobytes()], pa.binary()),
        "vectors": pa.array([flat.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()], pa.binary()),
    })


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(pair: pa.Table) -> pa.Table:
        sides = []
        for row in pair.sort_by("tile").to_pylist():
            vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dimensions"])
            lengths = np.sqrt((vectors * vectors).sum(1))
            sides.append((np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64), vectors / lengths[:, None]))
        same = pair["first"][0].as_py() == pair["second"][0].as_py()
        found = []
        if same or len(sides) == 2:
            (ids, sizes, vectors), (others, weights, right) = sides[0], sides[-1]
            for begin in range(0, len(ids), STRIP):
                own = slice(begin, begin + STRIP)
                linked = close_pairs(vectors[own], right, threshold)
                if same:
                    linked &= ids[own][:, None] != others[None, :]
                a, b = spanning_links(linked, ids[own], others)
                found.append((a, b, np.zeros(len(a), np.int64)))
                counts = [(ids[own], linked @ weights)] + ([] if same else [(others, sizes[own] @ linked)])
                found += [(i[n > 0], i[n > 0], n[n > 0]) for i, n in counts]
        columns = [np.concatenate([np.empty(0, np.int64), *(f[c] for f in found)]) for c in range(3)]
        return pa.table(dict(zip(("a", "b", "links"), columns, strict=True)))

    return compare


def near_vectors(vectors: DataFrame, work: WorkFolder, threshold: float = 0.9) -> DataFrame:
    """For each vector: vec_id, n_links, component_id and kept.

    Vectors are linked when their cosine is at least the threshold. n_links counts the
    other vectors linked directly; component_id is the smallest vec_id that links lead to,
    and that vector is kept. Vectors that are null, empty or zero, or hold a null or a
    non-finite number, have no links, nor have vectors of different lengths. An empty table
    gives an empty result.

    Equal vectors are first made one that counts for all. The others are divided into
    tiles, and each pair of tiles is compared in a task of its own.
    """
    rows = vectors.select("vec_id", "embedding")
    wide = F.transform("embedding", lambda x: x.cast("double"))
    length = F.aggregate(wide, F.lit(0.0), lambda s, x: s + x * x)
    sound = F.coalesce((length > 0) & (length < F.lit(float("inf"))), F.lit(False))
    marked = work.keep(rows.withColumn("sound", sound))
    good = marked.where("sound").drop("sound")
    classes = work.keep(good.groupBy("embedding").agg(F.min("vec_id").alias("leader"), F.count("*").alias("group_size")))
    sized = classes.withColumn("dimensions", F.size("embedding"))
    counts = sized.groupBy("dimensions").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiled = sized.join(F.broadcast(counts), "dimensions").withColumn("tile", F.pmod(F.xxhash64("leader"), F.col("tiles")))
    packed = work.keep(tiled.groupBy("dimensions", "tile").applyInArrow(
        _pack, "dimensions int, tile long, tiles long, ids binary, sizes binary, vectors binary"
    ))
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns(
        {"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}
    )
    links = work.keep(pairs.groupBy("dimensions", "first", "second").applyInArrow(_compare(threshold), "a long, b long, links long"))
    found = components(links.select("a", "b"), work).withColumnRenamed("node", "leader")
    direct = links.where("links > 0").groupBy(F.col("a").alias("leader")).agg(F.sum("links").alias("links"))
    known = work.keep(classes.join(direct, "leader", "left").join(found, "leader", "left").select(
        "embedding", "group_size", (F.col("group_size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "leader").alias("component_id"),
    ))
    result = with_groups(good, known, ["embedding"], good.count()).select("vec_id", "n_links", "component_id")
    alone = marked.where(~F.col("sound")).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return result.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
