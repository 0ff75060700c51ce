"""Whitening of embeddings, with the leading eigenvalues found by slicing the spectrum.

The LDLT factors of a matrix less a shift tell by their signs how many eigenvalues lie
above that shift (Sylvester's law of inertia). Halving an interval by such counts isolates
the k-th largest eigenvalue; Rayleigh quotient iteration then converges within a few
steps, and two more counts certify that the value found is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder

#: Entries from here on count as not finite: sums of as many rows as a table may have must fit a long.
LARGEST = 1 << 40
#: With this bound on the diagonal pivot, entries grow least in symmetric elimination.
_PIVOT = (1 + 17**0.5) / 8


def fixed_point(vector: str, scale: int) -> Column:
    """A vector's entries as whole multiples of 1 / scale, rounded down; null where they are no finite numbers."""

    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled))

    return F.transform(vector, whole)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift, from the signs of its LDLT factors."""
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        diagonal = int(size.diagonal().argmax())
        row, column = divmod(int((size - np.diag(size.diagonal())).argmax()), len(left))
        if size[diagonal, diagonal] >= _PIVOT * size[row, column]:
            pivot = [diagonal]
            above += int(left[diagonal, diagonal] > 0)
        else:  # a two-by-two block of this kind has one positive and one negative eigenvalue
            pivot = [row, column]
            above += 1
        rest = np.delete(np.arange(len(left)), pivot)
        if not size[np.ix_(pivot, pivot)].any():
            return above
        across = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivot, pivot)], across.T)
        left = (left + left.T) / 2
    return above


def _refined(matrix: np.ndarray, value: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The eigenvalue near a value, and its unit vector, by Rayleigh quotient iteration away from those found."""
    known = np.array(found).reshape(len(found), len(matrix))
    scale = np.abs(matrix).max()
    apart = lambda v: v - known.T @ (known @ v)
    vector = apart(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    vector /= np.linalg.norm(vector)
    least = np.inf
    quotient = value
    for step in range(50):
        shifted = matrix - (value + scale * 1e-15) * np.eye(len(matrix))
        vector = apart(np.linalg.solve(shifted, vector))
        vector = apart(vector / np.linalg.norm(vector))
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step:
            value = quotient
        if step > 2 and error >= least / 2:
            break
        least = min(least, error)
    return quotient, vector


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    There are at most `most`, and none that is zero within rounding. Equal eigenvalues
    get vectors at right angles.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0.0))  # no eigenvalue is larger
    nothing = top * len(matrix) * 1e-15
    if not top:
        return np.empty(0), np.empty((0, len(matrix)))
    values, vectors = [], []
    slack = top * len(matrix) * 1e-14
    for number in range(1, min(most, eigenvalues_above(matrix, nothing)) + 1):
        low, high, outside, within = nothing, top * (1 + 1e-12), 0, len(matrix)
        while True:
            narrow = high - low <= top * 1e-13
            if narrow or (within - outside == 1 and high - low < low / 8):
                value, vector = _refined(matrix, (low + high) / 2, vectors)
                if eigenvalues_above(matrix, value + slack) < number <= eigenvalues_above(matrix, value - slack):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} could not be isolated")
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, within = middle, above
            else:
                high, outside = middle, above
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(matrix))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(fit: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the products of each two projected entries: a matrix as wide as a vector."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = project(_matrix(batch["vector"], size))
                total = own.T @ own + (0 if total is None else total)
        if total is not None:
            row, column = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, total)], ["i", "j", "product"])

    sums = fit.select("vector").mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product"))
    rows = sums.collect()
    wide = max((r[0] for r in rows), default=-1) + 1
    products = np.zeros((wide, wide))
    for i, j, product in rows:
        products[i, j] = product
    return products


def whitened(vectors: DataFrame, work: WorkFolder, components: int = 16) -> DataFrame:
    """Each vector along the leading components of all distinct vectors, with unit variance.

    vectors has vec_id and vector, an array of whole numbers (see ``fixed_point``), so that
    sums are exact in any order. Components are numbered by falling eigenvalue of the
    covariance of the distinct vectors. The result has one row for each vector and
    component: vec_id, component, n (distinct vectors), deviation (n squared times the
    vector's squared distance from the mean, exact), whitened, explained (the component's
    share of all variance) and identity_error (how far the whitened distinct vectors'
    covariance is from the identity).

    Rows without a vector, with a null in it or of another length than most are passed
    over. There are fewer components where the vectors span fewer dimensions, and none
    where all are equal. A covariance passes through the driver, so vectors should have
    hundreds of entries rather than many thousands.
    """
    sound = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    kept = work.keep(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(sound))
    sizes = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes[0] if sizes else 0
    kept = kept.where(F.size("vector") == size)
    fit = work.keep(kept.select("vector").distinct())
    n = fit.count()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(b["vector"], size).sum(0) for b in batches if len(b)), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "total"])

    totals = fit.mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total")).collect() if size else []
    sums = np.array([total for _, total in sorted(totals)], np.int64)
    # The whole part of the mean comes off first, so that no digits are lost to it.
    whole, part = (sums // n, sums % n / n) if n else (sums, sums)
    centred = lambda x: (x - whole) - part
    covariance = _products(fit, size, centred) / n if size else np.zeros((0, 0))
    values, axes = leading_eigenvectors(covariance, components)
    project = (axes / np.sqrt(values)[:, None]).T
    error = float(np.abs(_products(fit, size, lambda x: centred(x) @ project) / n - np.eye(len(values))).max()) if len(values) else 0.0
    shares = values / np.trace(covariance) if len(values) else values

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, count = _matrix(batch["vector"], size), len(values)
            apart = (own - whole) * n - sums % n
            if len(batch) and size * float(np.abs(apart).max()) ** 2 >= 2**62:
                apart = apart.astype(object)
            squares = [str(x) for x in (apart**2).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(len(batch)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    pa.array(np.repeat(squares, count), pa.string()),
                    pa.array((centred(own) @ project).ravel()),
                    pa.array(np.tile(shares, len(batch))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, component int, deviation string, whitened double, explained double"
    rows = kept.mapInArrow(whiten, schema) if len(values) else kept.sparkSession.createDataFrame([], schema)
    return rows.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"),
    )
