"""Vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled vectors of a greater squared length are left out: sums of their products could leave 64 bits.
GREATEST_SQUARE = float(1 << 55)


def whole_vectors(rows: DataFrame, vector_column: str, scale: int, **others: Column) -> DataFrame:
    """The columns ``others`` and ``vector``: each component times ``scale``, rounded down.

    Rows with a NULL vector, or with a NULL, infinite or NaN component, are left
    out.  Shorter vectors are filled up with zeros to the length of the longest.
    """
    scaled = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    chosen = rows.select(*[c.alias(name) for name, c in others.items()], scaled.alias("vector"))
    # A NULL makes the sum NULL, and NaN counts as greater than any number.
    chosen = chosen.filter(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < GREATEST_SQUARE)
    sizes = chosen.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    vector = F.transform("vector", lambda x: F.floor(x).cast("long"))
    if sizes[0] != sizes[1]:
        vector = F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[1]) - F.size("vector")))
    return chosen.withColumn("vector", vector)


def matrix_of(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
