"""Quality rules for documents, in DataFrame functions.

Fixed rules reject very short and very repetitive texts.  The rest is judged by
how much more its words and word pairs look like trusted text than like the
corpus: both are counted in a fixed number of hash buckets, each bucket gets the
logarithm of the ratio of its two shares, and a document's score is the mean
over its n-grams.  The threshold is fixed, so a document always gets the same verdict.

A NULL, empty or wordless text has no words, scores 0 and is rejected as too
short.  Repeated rows give repeated results.  Without trusted documents all
ratios are 0 and only the fixed rules decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dtslens.llm.arrow import SPACES
from dtslens.llm.columns import bind
from dtslens.llm.url_filter import among
from dtslens.session import cut_lineage

MIN_WORDS = 20
#: Per cent of the words that may stand in repeated windows.
MAX_REPEATED = 30
WINDOW = 8
BUCKETS = 1 << 14
THRESHOLD = -0.1


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of 8 words that the text has twice or more, the first time included."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def repeated(places: Column) -> Column:
        """Starts of the windows that stand next to an equal one in the sorted list."""
        same = F.filter(places, lambda p, k: (F.get(places, k - 1)["h"] == p["h"]) | (F.get(places, k + 1)["h"] == p["h"]))
        return F.array_sort(same["i"])

    def covered(starts: Column) -> Column:
        """Words in windows with these starts: up to the next start, but no more than a window."""
        gaps = F.transform(starts, lambda start, k: F.least(F.get(starts, k + 1) - start, F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), bind(bind(places, repeated), covered)).otherwise(0)

    return F.when(F.size(words) > WINDOW, bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows), count)).otherwise(0)


def base_figures(text: Column, words: Column) -> list[Column]:
    """What the fixed rules look at."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    figures = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words)}
    return [value.cast("long").alias(name) for name, value in figures.items()]


def buckets_of(words: Column) -> Column:
    """Hash buckets of all words and pairs of neighbours; the last word is paired with the end."""
    singles = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(singles, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str, text_column: str) -> Column:
    """An array literal: per bucket, the log of its share in trusted text over its share in all documents."""
    chosen = trusted.select(F.col(id_column).alias("id")).filter("id IS NOT NULL").distinct().withColumn("trusted", F.lit(1))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # Only documents that may be trusted are joined with the list; all others are counted where they are.
    maybe = among(cut_lineage(chosen), F.col("id"))
    texts = texts.filter(~maybe).withColumn("trusted", F.lit(None).cast("int")).union(texts.filter(maybe).join(chosen, "id", "left"))
    grams = texts.select("trusted", F.explode(bind(words_of(F.col("text")), buckets_of)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    n, n_trusted = [0] * BUCKETS, [0] * BUCKETS
    for row in counts.collect():  # as many rows as buckets at most
        n[row.bucket], n_trusted[row.bucket] = row.n, row.n_trusted
    total, total_trusted = sum(n), sum(n_trusted)
    shares = [(k + 1) / (total + BUCKETS) for k in n]
    # One more n-gram for each bucket, shared out as in the corpus, keeps rare buckets near a ratio of 1.
    trusted_shares = [(k + BUCKETS * share) / (total_trusted + BUCKETS) for k, share in zip(n_trusted, shares)]
    ratios = ",".join(f"{math.log(t / share):.4f}" for t, share in zip(trusted_shares, shares))
    return F.split(F.lit(ratios), ",").cast("array<double>")


def verdict_on(docs: DataFrame, trusted: DataFrame, id_column: str, text_column: str, threshold: float) -> Column:
    """The figures of the fixed rules, the score and ``kept``, in one value."""
    ratios = log_ratios(docs, trusted, id_column, text_column)
    text = F.coalesce(F.col(text_column), F.lit(""))

    def figures(words: Column) -> Column:
        total = F.aggregate(buckets_of(words), F.lit(0.0), lambda sum_, bucket: sum_ + F.get(ratios, bucket))
        return F.struct(*base_figures(text, words), (total / F.greatest(2 * F.size(words), F.lit(1))).alias("score"))

    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        return F.struct(*[found[c].alias(c) for c in names], failed.alias("base_failed"),
                        (~failed & (found["score"] >= threshold)).alias("kept"))

    return bind(bind(words_of(text), figures), verdict)


def judge(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          threshold: float = THRESHOLD, to: str = "quality") -> DataFrame:
    """``docs`` with one more column, named by ``to``: the figures of the fixed rules, the score and ``kept``.

    ``trusted`` has the ids of documents known to be good.  A column that already has the new one's name is replaced.
    """
    return docs.withColumn(to, verdict_on(docs, trusted, id_column, text_column, threshold))


def kept(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return docs.filter(verdict_on(docs, trusted, id_column, text_column, threshold)["kept"])
