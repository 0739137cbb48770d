"""Whitening of embeddings: uncorrelated components of deviation 1, the widest first.

The components are the right singular vectors of the centred rows.  They are found
by Golub-Kahan-Lanczos bidiagonalisation: a direction is multiplied by the rows,
the result by the rows' transpose, and each product is made orthogonal to all
earlier ones.  What remains of the rows is a small bidiagonal matrix, whose
singular values and vectors give the deviations and components.

Directions go in blocks, so one pass over the rows serves several of them; the small
matrix then has blocks on its two diagonals.  A left vector has an entry for
each row and is never stored: it is kept as the weights that give it from the rows.
The rows never leave their tasks, which return sums of the size of a block.

Vectors are rounded down to whole numbers first, so sums are exact.  Rows without
a usable vector are left out (see ``vectors.whole_vectors``), repeated rows count
each time, and directions in which the rows don't differ are no components.  An
empty table, or one whose rows are all alike, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dtslens.llm.vectors import matrix_of, whole_vectors
from dtslens.session import cut_lineage

#: Directions that one pass over the rows serves.
BLOCK = 8
#: Variances below this share of the greatest are rounding errors.
LEAST_SHARE = 1e-13

Multiply = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def column_sums(vectors: DataFrame, width: int, n_columns: int, kind: str, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``work``, which turns some rows into a matrix of so many columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(matrix_of(batch.column(0))) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)],
                                             names=["place", *[f"c{k}" for k in range(n_columns)]])

    columns = ", ".join(f"c{k} {kind}" for k in range(n_columns))
    sums = vectors.select("vector").mapInArrow(run, f"place int, {columns}").groupBy("place").agg(
        *[F.sum(f"c{k}").alias(f"c{k}") for k in range(n_columns)])
    return np.array([row[1:] for row in sorted(sums.collect())])  # one row for each dimension


def orthonormal(vectors: np.ndarray, to: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
    """``n`` directions orthogonal to ``to``: those of ``vectors`` that matter, then any others."""
    for _ in range(2):
        vectors = vectors - to @ (to.T @ vectors)
    found, lengths, _ = np.linalg.svd(vectors, full_matrices=False)
    found = found[:, lengths > 1e-8 * max(lengths.max(initial=0), 1e-300)][:, :n]
    if found.shape[1] < n:
        found = np.column_stack([found, random.normal(size=(len(to), n - found.shape[1]))])
    for _ in range(2):
        found = np.linalg.qr(found - to @ (to.T @ found))[0]
    return found


def singular_vectors(multiply: Multiply, width: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and right singular vectors of rows that are known by ``multiply`` alone.

    It takes weights (one column for each left vector) and returns the rows'
    transpose times the left vectors, and the left vectors' products with each other.
    """
    random = np.random.default_rng(0)
    right = np.empty((width, 0))
    weights, back = np.empty((width, 0)), np.empty((width, 0))  # of the left vectors; rows' transpose times these
    small, now, last = np.zeros((width, width)), random.normal(size=(width, min(block, width))), slice(0, 0)
    now, greatest = orthonormal(now, right, now.shape[1], random), 0.0
    while now.shape[1]:
        columns = slice(right.shape[1], right.shape[1] + now.shape[1])
        link = back[:, last].T @ now
        start = now - weights[:, last] @ link
        transposed, products = multiply(start)
        again = weights.T @ transposed  # what rounding left of the earlier left vectors
        start, transposed, products = start - weights @ again, transposed - back @ again, products - again.T @ again
        squares, turn = np.linalg.eigh(products)
        greatest = max(greatest, squares.max())
        use = squares > max(LEAST_SHARE * greatest, 0)
        lengths, turn = np.sqrt(squares[use]), turn[:, use]
        small[:weights.shape[1], columns] = again
        small[last, columns] += link
        last = slice(weights.shape[1], weights.shape[1] + len(lengths))
        small[last, columns] = lengths[:, None] * turn.T
        weights, back = np.column_stack([weights, start @ turn / lengths]), np.column_stack([back, transposed @ turn / lengths])
        right = np.column_stack([right, now])
        now = orthonormal(back[:, last], right, min(block, width - right.shape[1]), random)
    _, values, turned = np.linalg.svd(small)
    return values ** 2, right @ turned.T


def whiten(rows: DataFrame, components: int = 32, scale: int = 64, offset: int = 0, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of vectors.
    ``deviation`` is the exact squared distance from the mean, times n squared; NULL if
    it needs more than 64 bits.  ``identity_error`` is the greatest difference between
    the covariance of all whitened vectors and the identity.  ``offset`` is added to every entry.
    """
    vectors = whole_vectors(rows, vector_column, scale, id=F.col(id_column))
    vectors = cut_lineage(vectors.withColumn("vector", F.transform("vector", lambda x: x + offset)))
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    id_type = rows.schema[id_column].dataType
    long, double = T.LongType(), T.DoubleType()
    out = T.StructType([T.StructField("id", id_type), T.StructField("component", T.IntegerType()), T.StructField("n", long),
                        T.StructField("deviation", long), *[T.StructField(c, double) for c in ("whitened", "explained", "identity_error")]])
    if not n or not width:
        return rows.sparkSession.createDataFrame([], out).withColumnRenamed("id", id_column)
    sums = column_sums(vectors, width, 1, "long", lambda x: x.sum(0)[:, None])[:, 0]

    def multiply(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def work(x: np.ndarray) -> np.ndarray:
            x = (n * x - sums) / n
            left = x @ weights
            return np.concatenate([x.T @ left, left.T @ left])

        found = column_sums(vectors, width, weights.shape[1], "double", work)
        return found[:width], found[width:]

    squares, directions = singular_vectors(multiply, width)
    use = np.flatnonzero(squares > LEAST_SHARE * squares[0])[:components]
    explained, scaled = squares[use] / max(squares.sum(), 1e-300), directions[:, use] / np.sqrt(squares[use] / n)
    error = float(np.abs(multiply(scaled)[1] / n - np.eye(len(use))).max()) if len(use) else 0.0
    id_arrow = to_arrow_type(id_type)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, apart = batch.column(0), n * matrix_of(batch.column(1)) - sums
            fits = width * float(np.abs(apart).max(initial=0)) ** 2 < 2 ** 63
            deviation = (apart if fits else apart.astype(object)) ** 2
            deviation = [d if d < 2 ** 63 else None for d in deviation.sum(1).tolist()]
            each = np.repeat(np.arange(len(ids)), len(use))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)).cast(id_arrow), pa.array(np.tile(np.arange(1, len(use) + 1, dtype=np.int32), len(ids))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array((apart / n @ scaled).ravel()), pa.array(np.tile(explained, len(ids))), pa.array(np.full(len(each), error))],
                names=out.names)

    return vectors.mapInArrow(place, out).withColumnRenamed("id", id_column)
