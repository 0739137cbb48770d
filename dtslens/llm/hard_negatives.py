"""Hard negatives for contrastive training, from exact whole-number scores.

For each anchor the most similar rows of its own label are its positives.  Its
hard negatives for a positive are the most similar rows of other labels that
score well, but clearly less than the positive does.

A score is the inner product of two vectors of whole numbers.  It is worked out
in residues: both matrices are taken modulo a few small primes, multiplied in
single precision, where such small numbers stay exact, and the scores are put
together again by the Chinese remainder theorem.  So equal scores are equal on every
machine, and ties go to the smaller id.

The anchors are sent to the tasks in portions of bounded size.  Each task scores
its rows against a portion, tile by tile, and hands on only the best few of each
anchor; a window over these picks the final ones.

Rows without an id, a label or a usable vector take no part (see
``vectors.whole_vectors``).  Ids are taken to be unique; repeated rows count once.
An anchor without positives, or a positive without negatives in range, gives no
rows, and an empty table none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dtslens.llm.vectors import matrix_of, whole_vectors
from dtslens.session import cut_lineage

#: Residues are less than half of this, so a sum of ``DIMENSIONS`` products stays below 2^24.
LARGEST_PRIME, DIMENSIONS = 509, 256
#: Bytes of anchors that are sent to the tasks at once, and how many anchors are scored at a time.
PORTION_BYTES, TILE = 32_000_000, 256
NOTHING = np.iinfo(np.int64).min


def primes_beyond(greatest: int) -> list[int]:
    """Primes that tell all numbers from -greatest to greatest apart by their residues."""
    chosen: list[int] = []
    for n in range(LARGEST_PRIME, 2, -2):
        if all(n % k for k in range(3, int(n ** 0.5) + 1, 2)):
            chosen.append(n)
        if len(chosen) > 1 and prod(chosen) > 2 * greatest:
            break
    return chosen


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2."""
    return values - prime * np.rint(values / prime)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(matrix.astype(np.float64), p).astype(np.float32) for p in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact products of two matrices' rows, from their residues.

    The result is built digit by digit: its value modulo the first prime, then
    how many times that prime is to be added, and so on.
    """
    total, step = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, prime in zip(left, right, primes):
        residue = sum(centred((a[:, k:k + DIMENSIONS] @ b[:, k:k + DIMENSIONS].T).astype(np.float64), prime)
                      for k in range(0, a.shape[1], DIMENSIONS))
        digit = centred((residue - total % prime) * pow(step, -1, prime), prime).astype(np.int64)
        total += step * digit
        step *= prime
    return total


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` different entries of each query; columns are query, score and id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    found = found[np.r_[True, (found[1:] != found[:-1]).any(1)][:len(found)]]
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < k]


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` highest allowed scores and of those that equal the last of them."""
    if scores.shape[1] > k:
        last = np.partition(np.where(allowed, scores, NOTHING), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= last[:, None])
    return np.nonzero(allowed)


def best_rows(vectors: DataFrame, anchors: dict, primes: list[int], k: int, queries: int,
              allowed: Callable[[dict, slice, np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Columns query, score and id: candidates for the ``k`` best rows of each query, from every task.

    Each anchor has so many ``queries``; ``allowed`` says for each of them which rows it takes.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kept = sent.value, np.empty((0, 3), np.int64)
        sides = residues(known["vector"], primes)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            rows, found = residues(matrix_of(batch.column("vector")), primes), [kept]
            for start in range(0, len(known["id"]), TILE):
                tile = slice(start, start + TILE)
                scores = inner_products([s[tile] for s in sides], rows, primes)
                for query, taken in enumerate(allowed(known, tile, scores, ids, labels)):
                    a, b = highest(scores, taken, k)
                    found.append(np.column_stack([(start + a) * queries + query, scores[a, b], ids[b]]))
            kept = best(np.concatenate(found), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept.T], names=["query", "score", "id"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return vectors.mapInArrow(scan, "query long, score long, id long").distinct() \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 3,
                   shares: tuple[int, int] = (50, 95), scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` and ``label`` (a whole number) are expressions over ``rows``;
    ids are whole numbers.  A negative's score is between the two ``shares``, in
    per cent of the positive's.
    """
    vectors = whole_vectors(rows, vector_column, scale, id=F.col(id_column).cast("long"), label=label.cast("long"),
                            anchor=F.coalesce(is_anchor, F.lit(False))).filter("id IS NOT NULL AND label IS NOT NULL")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    greatest, width, n_anchors = vectors.agg(F.max(square), F.max(F.size("vector")), F.count_if("anchor")).first()
    primes, n_portions = primes_beyond(greatest or 0), n_anchors * 8 * (width or 0) // PORTION_BYTES + 1
    everything = vectors.select("id", "label", "vector")

    def same_label(known, tile, scores, ids, labels):
        return [(known["label"][tile, None] == labels) & (known["id"][tile, None] != ids)]

    def within_reach(known, tile, scores, ids, labels):
        others = known["label"][tile, None] != labels
        return [others & (scores >= low[tile, None]) & (scores <= high[tile, None])
                for low, high in zip(known["low"].T, known["high"].T)]

    def portion(number: int) -> DataFrame:
        here = vectors.filter("anchor").filter(F.pmod(F.xxhash64("id"), F.lit(n_portions)) == number)
        table = here.select("id", "label", "vector").distinct().toArrow()
        anchors = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(),
                   "vector": matrix_of(table["vector"].combine_chunks()) if len(table) else np.empty((0, width or 0), np.int64)}
        found = best_rows(everything, anchors, primes, positives, 1, same_label).toArrow()
        query, rank, score, id_ = (found[c].to_numpy() for c in ("query", "rank", "score", "id"))
        # Places without a positive keep a range that no score is in.
        low, high, chosen = (np.full((len(table), positives), v, np.int64) for v in (1, 0, 0))
        low[query, rank - 1], high[query, rank - 1] = -(-score * shares[0] // 100), score * shares[1] // 100
        chosen[query, rank - 1] = id_
        pairs = rows.sparkSession.createDataFrame(pa.table({
            "query": query * positives + rank - 1, "anchor_id": anchors["id"][query], "positive_id": id_, "positive_score": score}))
        mined = best_rows(everything, anchors | {"low": low, "high": high}, primes, negatives, positives, within_reach)
        return cut_lineage(mined.join(pairs, "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))

    return reduce(DataFrame.unionByName, map(portion, range(n_portions)))
