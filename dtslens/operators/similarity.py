"""Packages with nearly the same SQL: an exact set-similarity join on fingerprints.

Candidate pairs come from prefix filtering: with fingerprints of every set
ordered from globally rarest to most common, two sets with Jaccard similarity
of at least t must share one of the first ``n - ceil(t * n) + 1`` fingerprints
of each.  Only those prefix entries are joined, with a size filter, so common
fingerprints shared by many packages produce no pairs on their own.  Every
candidate is then verified by an exact intersection count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_sets(members: DataFrame, key: str = "path", item: str = "fingerprint",
                 threshold: Fraction = Fraction(4, 5), min_size: int = 3) -> DataFrame:
    """Pairs ``key_a < key_b`` whose item sets hold at least ``min_size`` items each and
    have Jaccard similarity >= ``threshold``; returns jaccard and shared."""
    num, den = threshold.numerator, threshold.denominator
    m = members.select(F.col(key).alias("k"), F.col(item).alias("i")).filter(F.col("i").isNotNull()).distinct()
    freq = m.groupBy("i").agg(F.count("*").alias("_f"))
    sized = m.join(freq, "i").withColumn("n", F.count("*").over(Window.partitionBy("k")))
    sized = sized.filter(F.col("n") >= min_size)
    # ceil(t * n) = (num * n + den - 1) // den, so the prefix keeps n - ceil(t n) + 1 items.
    prefix_len = F.col("n") - F.floor((F.col("n") * num + den - 1) / den) + 1
    rank = F.row_number().over(Window.partitionBy("k").orderBy("_f", "i"))
    prefix = sized.withColumn("_r", rank).filter(F.col("_r") <= prefix_len).select("k", "i", "n")
    a = prefix.select(F.col("k").alias("ka"), "i", F.col("n").alias("na"))
    b = prefix.select(F.col("k").alias("kb"), "i", F.col("n").alias("nb"))
    cand = a.join(b, "i").filter(
        (F.col("ka") < F.col("kb"))
        & (F.col("nb") * den >= F.col("na") * num) & (F.col("na") * den >= F.col("nb") * num)
    ).select("ka", "kb", "na", "nb").distinct()
    items_a = sized.select(F.col("k").alias("ka"), "i")
    items_b = sized.select(F.col("k").alias("kb"), "i")
    shared = cand.join(items_a, "ka").join(items_b, ["kb", "i"]).groupBy("ka", "kb", "na", "nb").agg(
        F.count("*").alias("shared"))
    union = F.col("na") + F.col("nb") - F.col("shared")
    return shared.filter(F.col("shared") * den >= union * num).select(
        F.col("ka").alias(f"{key}_a"), F.col("kb").alias(f"{key}_b"),
        (F.col("shared") / union).cast("double").alias("jaccard"), F.col("shared").cast("long"))
