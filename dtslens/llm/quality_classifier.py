"""Document quality from a support vector machine on Naive Bayes features.

Features say which character n-grams a text has (3 and 5 bytes) and how long its
runs of one repeated word are.  Each is scaled by the logarithm of how much more
often good than bad documents have it, and a document's features are brought to
length 1.  A linear hinge-loss model is then fitted by dual coordinate descent,
and a logistic curve, fitted on documents the model hasn't seen, turns its
margins into probabilities.

The model learns from a bounded sample of labelled documents and scores whole
texts of any length.  A NULL text counts as empty and gets the score of a text
without features.  If labels are missing or all alike, every text scores their
(smoothed) mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dtslens.llm.arrow import map_texts
from dtslens.llm.grams import hashed_grams, labelled_sample

#: Labelled documents that are learned from, and their greatest length in characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 8_000, 50_000
GRAMS, BITS, RUNS = (3, 5), 18, 16
FEATURES = (1 << BITS) + RUNS
PENALTY, PASSES = 1.0, 10
#: One sampled document in so many fits the logistic curve only.
CURVE_SHARE = 5


def features_of(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Numbers of the features that a text has; ``seen`` is working space, all False before and after."""
    data = (text or "").encode()
    letters, words = np.frombuffer(data, np.uint8), data.split()
    for n in GRAMS:
        seen[hashed_grams(letters, n, BITS)] = True
    again = np.fromiter(map(bytes.__eq__, words, words[1:]), bool, max(0, len(words) - 1))
    for run in range(RUNS):
        if not again.any():
            break
        seen[(1 << BITS) + run] = True
        again = again[1:] & again[:-1]
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    shares = np.log(counts / counts.sum(1, keepdims=True))
    return (shares[1] - shares[0]).astype(np.float32)


def scaled(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / max(float(np.sqrt(values @ values)), 1e-9)


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of the least hinge loss; every row has length 1, and 1 more for the offset."""
    weights, offset, alpha, random = np.zeros(FEATURES, np.float32), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + offset) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), PENALTY)
            step, alpha[i] = (new - alpha[i]) * signs[i], new
            if step:
                weights[rows[i]] += step * values[i]
                offset += step
    return weights, offset


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift by Newton's method; a small penalty keeps the slope finite."""
    x, curve = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve -= np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + 0.01 * np.eye(2), x.T @ (p - good) + 0.01 * curve)
    return float(curve[0]), float(curve[1])


def fit(sample: pa.Table) -> pa.Table:
    """One row with the model; ``sample`` has texts and labels."""
    good, seen = sample["label"].to_numpy() == 1, np.zeros(FEATURES, bool)
    ratios, weights, offset, curve = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, (0.0, 0.0)
    learn = np.arange(len(good)) % CURVE_SHARE > 0
    if len(set(good[learn])) < 2:
        mean = (good.sum() + 1) / (len(good) + 2)
        curve = 0.0, float(np.log(mean / (1 - mean)))
    else:
        rows = [features_of(t, seen) for t in sample["text"].to_pylist()]
        chosen = [r for r, use in zip(rows, learn) if use]
        ratios = log_count_ratios(chosen, good[learn])
        weights, offset = dual_coordinate_descent(chosen, [scaled(r, ratios) for r in chosen], np.where(good[learn], 1, -1))
        margins = [weights[r] @ scaled(r, ratios) + offset for r, use in zip(rows, learn) if not use]
        curve = logistic_curve(np.array(margins), good[~learn])
    return pa.table({"ratios": [ratios.tobytes()], "weights": [weights.tobytes()], "curve": [[float(offset), *curve]]})


def score(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Per document the probability that its label is 1.  ``labels`` has the rows to learn from."""
    sample = labelled_sample(docs, labels, label, id_column, text_column, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS)
    found = sample.groupBy().applyInArrow(fit, "ratios binary, weights binary, curve array<double>").first()
    model = docs.sparkSession.sparkContext.broadcast(found and tuple(found))

    def rows(texts):
        if not model.value:
            return [(0.5,) for _ in texts]
        ratios, weights = (np.frombuffer(x, np.float32) for x in model.value[:2])
        (offset, slope, shift), seen = model.value[2], np.zeros(FEATURES, bool)
        margins = np.array([weights[r] @ scaled(r, ratios) + offset for r in (features_of(t, seen) for t in texts)])
        return [(p,) for p in (1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))).tolist()]

    return map_texts(docs, id_column, text_column, [T.StructField("score", T.DoubleType())], rows)
