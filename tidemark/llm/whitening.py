"""Whitening of embeddings: uncorrelated components of unit variance, by falling share of the variance.

The vectors are centred before they are multiplied, in one pass for the sums and one for the scatter
matrix, each added up in tasks first. Only the scatter matrix, whose size depends on the width of the
vectors and not on their number, comes to the driver. A pivoted Cholesky factorisation reduces it to a
triangular factor, and a one-sided Jacobi iteration rotates the factor's columns until they are
orthogonal: their squared lengths are the eigenvalues, and their directions the components.
Working on the factor keeps small eigenvalues as exact as large ones.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import written

#: Rows that are multiplied or returned at once.
BLOCK_ROWS = 1 << 12

#: Scaled entries beyond this count as this; blocks of such rows can still be added up in 64 bits.
GREATEST = float(1 << 49)

_LONG = 1 << 63


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L of full column rank with L @ L.T = scatter, which is triangular up to the order of its rows.

    Each step takes the dimension with the most variance left. It ends when what is left is rounding error.
    """
    left = scatter.diagonal().copy()
    factor = np.zeros_like(scatter)
    least = left.max(initial=0.0) * len(left) * np.finfo(float).eps
    for step in range(len(left)):
        pivot = int(left.argmax())
        if not left[pivot] > least:
            return factor[:, :step]
        column = scatter[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        column[left == -np.inf] = 0.0
        factor[:, step] = column / np.sqrt(column[pivot])
        left -= factor[:, step] ** 2
        left[pivot] = -np.inf
    return factor


def jacobi_rotated(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns of `factor` after rotations that make all of them orthogonal.

    A sweep meets every pair of columns once, in rounds of disjoint pairs that are rotated together.
    """
    columns = factor.T[np.argsort(-np.square(factor).sum(axis=0))].copy()
    count = len(columns)
    if count % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    seats = np.arange(len(columns))
    close = 4 * np.finfo(float).eps
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > close * size
            if turn.any():
                worst = max(worst, float((np.abs(xy[turn]) / size[turn]).max()))
                a, b, x, y, xx, yy, xy = (v[turn] for v in (a, b, x, y, xx, yy, xy))
                slope = (yy - xx) / (2 * xy)
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                columns[a] = cosine[:, None] * x - sine[:, None] * y
                columns[b] = sine[:, None] * x + cosine[:, None] * y
            seats[1:] = np.roll(seats[1:], 1)
        if worst == 0.0:
            break
    return columns[:count].T


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of a scatter matrix, falling, and their unit eigenvectors as columns."""
    columns = jacobi_rotated(pivoted_cholesky(scatter))
    lengths = np.sqrt(np.square(columns).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole numbers of blocks of rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            yield block.column("vec_id"), block.column("parts").flatten().to_numpy().reshape(-1, width)


def _scatter(parts: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the outer product of `centred(row)` with itself, for `size` columns.

    Each task adds up its own rows; Spark adds up the tasks' cells.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, block in _blocks(batches, width):
            values = centred(block)
            total += values.T @ values
        every = pa.array(np.arange(size, dtype=np.int32))
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array([i] * size, pa.int32()), every, pa.array(row)], names=["i", "j", "value"])

    found = np.zeros((size, size))
    cells = parts.mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    i, j, value = (x.to_numpy() for x in cells.toArrow().itercolumns())
    found[i, j] = value
    return found


def _sums(parts: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each dimension."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = 0, [0] * width
        for _, block in _blocks(batches, width):
            rows += len(block)
            totals = [total + more for total, more in zip(totals, block.sum(axis=0).tolist())]
        texts = pa.array([str(total) for total in totals])
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([rows] * width), texts], names=["i", "n", "total"])

    by_task = parts.mapInArrow(added, "i int, n bigint, total string")
    found = by_task.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    rows = sorted(found.collect())  # a row per dimension
    return rows[0]["n"], [int(row["total"]) for row in rows]


def whole_numbers(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """(vec_id, parts): floor(scale * entry) + offset of each entry; vectors without a finite number in each place are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(GREATEST)), F.lit(-GREATEST))
        return F.floor(scaled).cast("bigint") + offset

    return vectors.where(F.col("embedding").isNotNull()).where(finite).select("vec_id", F.transform("embedding", whole).alias("parts"))


def deviations(parts: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of (count * x - sum)^2 for each row; None where it exceeds 64 bits."""
    whole = np.array([total // count for total in sums])
    rest = np.array([total % count for total in sums])
    near = parts - whole
    reach = count * (int(np.abs(near).max(initial=0)) + 1)
    if parts.shape[1] * reach**2 < _LONG:
        return np.square(count * near - rest).sum(axis=1).tolist()
    exact = np.square(count * near.astype(object) - rest.astype(object)).sum(axis=1).tolist()
    return [x if x < _LONG else None for x in exact]


SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every vector, one row for each vector and component.

    Entries first become whole numbers x = floor(scale * entry) + offset. Returns vec_id, component (from 1, by
    falling variance), n (vectors), deviation (sum over dimensions of (n * x - sum of x)^2, exact; NULL beyond
    64 bits), whitened, explained (the component's share of all variance) and identity_error (the largest
    difference between the covariance of the whitened coordinates, measured over all rows, and the identity matrix).

    Vectors that are NULL, hold a NULL or non-finite entry, or are shorter than the longest one are left out.
    Scaled entries beyond +-2^49 count as that. Repeated rows and ids count and are returned each. Components without variance do not exist: equal
    vectors, a single vector or an empty table give no rows. Other columns of `vectors` are not read.
    """
    spark = vectors.sparkSession
    parts = written(whole_numbers(vectors, scale, offset), "whole-numbers")
    width = parts.agg(F.max(F.size("parts"))).first()[0]
    if not width:
        return spark.createDataFrame([], SCHEMA)
    parts = parts.where(F.size("parts") == width)

    count, totals = _sums(parts, width)
    # The mean is not a whole number: take away its whole part exactly, then the rest.
    whole = np.array([total // count for total in totals])
    rest = np.array([total % count / count for total in totals])

    scatter = _scatter(parts, width, lambda x: (x - whole) - rest, width)
    variances, directions = eigen(scatter / count)
    explained = (variances / np.trace(scatter / count))[:components]
    to_white = (directions / np.sqrt(variances))[:, :components]
    found = to_white.shape[1]
    if not found:
        return spark.createDataFrame([], SCHEMA)
    covariance = _scatter(parts, width, lambda x: ((x - whole) - rest) @ to_white, found) / count
    error = float(np.abs(covariance - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, width):
            white = ((block - whole) - rest) @ to_white
            each = np.repeat(np.arange(len(block)), found)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(each), count)),
                    pa.array(deviations(block, count, totals), pa.int64()).take(pa.array(each)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(block))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return parts.mapInArrow(run, SCHEMA)
