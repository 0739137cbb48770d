"""Toxic documents and the sentences that make them so, learned from document labels.

Nobody labels sentences, so this is multiple-instance learning: each sentence
has a probability of being toxic, and a document is toxic unless all of its
sentences are clean (noisy-or).  The gradient of the document's likelihood
reaches the sentences by this formula, and most of it the worst one.

Features are the first letters of words.  Only those that toxic documents have
far more often than chance explains are given a weight.

The model learns from a bounded sample of labelled documents and scores whole
texts.  A NULL or wordless text has no sentences and scores 0.  Without labels,
or without toxic ones among them, every text scores 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dtslens.llm.arrow import map_texts
from dtslens.llm.grams import hashed_grams, labelled_sample

#: Labelled documents that are learned from, and their greatest length in characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 10_000, 50_000
#: Bytes of a feature: the space before a word and so much of what follows.
STARTS, BITS = (5, 6, 8), 20
BETWEEN_WORDS = np.frombuffer(b" \t\r\n\x0b\x0c.,;:!?()\"'", np.uint8)
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
#: Standard deviations over the expected count, and documents, that a feature needs.
DEVIATIONS, DOCUMENTS = 5, 4
OFFSET, RATE, SHRINK = -9.0, 0.5, 0.02
#: Documents looked at while learning; a small sample is passed through more often.
VISITS, MOST_PASSES = 50_000, 40


class Sentences:
    """Features of a text's words, and where its sentences start among them."""

    def __init__(self, text: str | None):
        data = np.frombuffer(b" " + (text or "").encode().lower() + b" " * max(STARTS), np.uint8)
        between = np.isin(data, BETWEEN_WORDS)
        self.words = np.flatnonzero(between[:-1] & ~between[1:])  # the place before each
        sentence = np.cumsum(np.isin(data, SENTENCE_ENDS))[self.words]
        self.starts = np.flatnonzero(np.diff(sentence, prepend=-1))
        self.features = [hashed_grams(data, n, BITS)[self.words] for n in STARTS]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.empty(0)
        return np.clip(np.add.reduceat(sum(weights[f] for f in self.features), self.starts) + OFFSET, -30, 30)


def noisy_or(margins: np.ndarray) -> float:
    """Chance that at least one sentence is toxic."""
    return float(-np.expm1(-np.log1p(np.exp(margins)).sum()))


def beyond_chance(margins: np.ndarray) -> float:
    """``noisy_or`` without what a sentence adds that has no sign of toxicity, so that long clean texts stay clean."""
    added = np.log1p(np.exp(margins.astype(float))) - np.log1p(np.exp(OFFSET))
    return float(-np.expm1(-np.maximum(added, 0).sum()))


def fit(sample: pa.Table) -> pa.Table:
    """Feature numbers and weights; ``sample`` has texts and labels."""
    toxic, texts = sample["label"].to_numpy() == 1, [Sentences(t) for t in sample["text"].to_pylist()]
    counts = np.zeros((2, 1 << BITS))
    for text, label in zip(texts, toxic):
        counts[int(label), np.unique(np.concatenate(text.features))] += 1
    total, share = counts.sum(0), toxic.mean()
    spread = np.sqrt(total * share * (1 - share)) + 1e-9
    chosen = (counts[1] >= DOCUMENTS) & (counts[1] - total * share > DEVIATIONS * spread)
    weights, squares = np.zeros(1 << BITS, np.float32), np.full(1 << BITS, 0.1, np.float32)
    random = np.random.default_rng(0)
    for _ in range(min(VISITS // len(texts) + 1, MOST_PASSES)):
        for i in random.permutation(len(texts)):
            text = texts[i]
            if not len(text.starts):
                continue
            margins = text.margins(weights)
            slopes = 1 / (1 + np.exp(-margins))
            if toxic[i]:
                chance = noisy_or(margins)
                slopes *= -(1 - chance) / max(chance, 1e-6)
            if np.abs(slopes).max() < 1e-3:
                continue
            slopes = np.repeat(slopes, np.diff(text.starts, append=len(text.words)))
            for features in text.features:
                use = chosen[features]
                found, place = np.unique(features[use], return_inverse=True)
                slope = np.bincount(place, slopes[use], len(found)).astype(np.float32)
                squares[found] += slope * slope
                weights[found] -= RATE * slope / np.sqrt(squares[found])
        weights = np.sign(weights) * np.maximum(np.abs(weights) - SHRINK, 0)
    found = np.flatnonzero(weights)
    return pa.table({"features": [found.tobytes()], "weights": [weights[found].tobytes()]})


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Per document the probability that it is toxic, and the sentences that are more likely toxic than not.

    ``labels`` has the rows to learn from.
    """
    sample = labelled_sample(docs, labels, label, id_column, text_column, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS)
    found = sample.groupBy().applyInArrow(fit, "features binary, weights binary").first()
    model = docs.sparkSession.sparkContext.broadcast(tuple(found) if found else (b"", b""))
    sentence = T.StructType([T.StructField("sentence", T.StringType()), T.StructField("score", T.DoubleType())])

    def rows(texts):
        weights = np.zeros(1 << BITS, np.float32)
        weights[np.frombuffer(model.value[0], np.int64)] = np.frombuffer(model.value[1], np.float32)
        for text in texts:
            read = Sentences(text)
            margins = read.margins(weights) if model.value[0] else np.empty(0)
            yield beyond_chance(margins), [
                {"sentence": read_sentence(text, read, k), "score": float(1 / (1 + np.exp(-margins[k])))}
                for k in np.flatnonzero(margins > 0)]

    return map_texts(docs, id_column, text_column, [
        T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(sentence))], rows)


def read_sentence(text: str, read: Sentences, k: int) -> str:
    """The text from a sentence's first word up to the next sentence's."""
    ends = [*read.words[read.starts], None]
    return text.encode()[ends[k]:ends[k + 1]].decode(errors="replace").strip()
