"""Hashed character n-grams of whole texts, and the bounded samples that classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_grams(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """For each place but the last n - 1 of a byte array, a hash of so many bits for the n bytes from there on."""
    if len(data) < n:
        return np.empty(0, np.uint32)
    hashes = np.full(len(data) - n + 1, n, np.uint32)
    for k in range(n):
        hashes *= np.uint32(0x01000193)
        hashes ^= data[k:len(data) - n + 1 + k]
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - bits)
    return hashes


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str,
                    documents: int, characters: int) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``documents`` labelled documents of limited length.

    The choice depends on the ids' hashes alone.  The ids are few enough to be
    broadcast, so the texts of the other documents go nowhere.
    """
    ids = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).dropna() \
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(documents)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.filter(F.length("text") <= characters).join(F.broadcast(ids), "id").dropDuplicates(["id"]).select("text", "label")
