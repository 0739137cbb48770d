"""Migration scoring: type counts weighted by difficulty, summed per package,
turned into hours by rate band and into working days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dtslens.operators.joins import band_join, lookup

HOURS_PER_DAY = 6


def type_counts(inventory: DataFrame) -> DataFrame:
    """Inventory rows per (path, executable_type); NULL types are dropped."""
    return (
        inventory.filter(F.col("executable_type").isNotNull())
        .groupBy("path", "package_id", "executable_type")
        .agg(F.count("*").alias("total"))
    )


def package_sizes(inventory: DataFrame) -> DataFrame:
    """Inventory rows with a type, per path that has any inventory row."""
    return inventory.groupBy("path", "package_id").agg(F.count("executable_type").alias("rows"))


def score_by_type(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Type counts joined to their weight; ``estimation = difficulty * total``.

    Types without a weight drop out.  The weights table is a lookup, broadcast
    once its size is checked.
    """
    w = weights.select("executable_type", F.col("difficulty").cast("long"))
    return counts.join(lookup(w), "executable_type").select(
        "path", "package_id", "executable_type", "difficulty", "total",
        (F.col("difficulty") * F.col("total")).alias("estimation"),
    )


def package_scores(by_type: DataFrame) -> DataFrame:
    """Sum of estimations per package."""
    return by_type.groupBy("path", "package_id").agg(F.sum("estimation").cast("long").alias("score"))


def with_effort(df: DataFrame, bands: DataFrame, score: str = "score") -> DataFrame:
    """Add ``hours`` (score times the rate of its band, rounded half up) and ``days``
    (max(0.5, hours / 6 to one decimal)); a score in no band gets NULL for both."""
    b = bands.select("lo_score", "hi_score", "hours_per_point")
    joined = band_join(df, b, score)
    hours = F.round(F.col(score) * F.col("hours_per_point")).cast("long")
    # greatest() skips NULLs, so the floor of half a day applies only where hours exist.
    days = F.when(F.col("hours").isNotNull(), F.greatest(
        F.lit(0.5).cast("decimal(12,1)"),
        F.round(F.col("hours").cast("decimal(20,0)") / F.lit(HOURS_PER_DAY), 1),
    )).cast("decimal(12,1)")
    return joined.withColumn("hours", hours).withColumn("days", days).drop("hours_per_point")


def effort_estimate(scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Hours by rate band and working days for every package score."""
    return with_effort(scores, bands).select("path", "package_id", "score", "hours", "days")


def rolled_up_scores(scores: DataFrame, reach: DataFrame, corpus_paths: DataFrame) -> DataFrame:
    """Own score plus the scores of every distinct known descendant reached through calls.

    ``reach`` has ``root_path`` and ``descendant_path`` (transitive calls) and
    ``corpus_paths`` the ``path`` of every known package.  A package never adds
    itself, even on a cycle; unscored descendants add 0 but are counted.
    """
    d = reach.filter(F.col("root_path") != F.col("descendant_path")).select(
        F.col("root_path").alias("path"), F.col("descendant_path").alias("dpath"))
    known = d.join(corpus_paths.select(F.col("path").alias("dpath")), "dpath", "left_semi")
    s = scores.select(F.col("path").alias("dpath"), F.col("score").alias("dscore"))
    added = known.join(s, "dpath", "left").groupBy("path").agg(
        F.sum("dscore").alias("added"), F.count("*").alias("n_descendants"))
    return scores.join(added, "path", "left").select(
        "path",
        F.col("score").alias("own_score"),
        (F.col("score") + F.coalesce("added", F.lit(0))).cast("long").alias("total_score"),
        F.coalesce("n_descendants", F.lit(0)).cast("long").alias("n_descendants"),
    )


def reach_totals(paths: DataFrame, scores: DataFrame, reach: DataFrame, corpus_paths: DataFrame) -> DataFrame:
    """For each ``path`` of ``paths``: its own score plus the score of every distinct known
    package it reaches through calls (itself counted once, even on a cycle); unscored
    packages add 0."""
    p = paths.select("path").distinct()
    d = reach.filter(F.col("root_path") != F.col("descendant_path")).select(
        F.col("root_path").alias("path"), F.col("descendant_path").alias("member"))
    d = d.join(p, "path", "left_semi").join(
        corpus_paths.select(F.col("path").alias("member")), "member", "left_semi")
    members = p.select("path", F.col("path").alias("member")).unionByName(d)
    s = scores.select(F.col("path").alias("member"), F.col("score").alias("_s"))
    return members.join(s, "member", "left").groupBy("path").agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("total_score"))


def job_effort(contents: DataFrame, totals: DataFrame, bands: DataFrame) -> DataFrame:
    """Per job entry: the rolled-up score of its package and that effort in hours and days.

    ``contents`` has one row per job with its ``package_path`` (NULL when the
    package is missing); ``totals`` maps package paths to ``total_score``.  A job
    without a package has NULL score, hours and days.
    """
    j = contents.select("manifest", "job_name", "package_path").join(
        totals.withColumnRenamed("path", "package_path"), "package_path", "left")
    return with_effort(j, bands, "total_score").select(
        "manifest", "job_name", "package_path", "total_score", "hours", "days")
