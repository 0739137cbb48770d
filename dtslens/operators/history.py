"""Scores as they were at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators import scoring
from dtslens.operators.documents import in_scope, xml_nodes
from dtslens.operators.inventory import INVENTORY_TAGS, inventory
from dtslens.session import cut_lineage, small_document_batches


def month_of(stamp: str) -> F.Column:
    """First day of a timestamp's month."""
    return F.trunc(F.to_date(stamp), "month")


def month_end_versions(files: DataFrame) -> DataFrame:
    """Columns path, month, until and content: the versions that were current at the end of a month.

    ``month`` is the first month for which a version held, ``until`` the month in which
    a newer one replaced it, NULL if none did.  Of the rows that landed in one month only the newest
    can matter, and one that is older than what had landed before never counts.
    """
    newest = files.groupBy("path", month_of("landed_at").alias("month")).agg(
        F.max(F.struct("modified_at", "landed_at", "content")).alias("version"))
    stamp = F.struct("version.modified_at", "version.landed_at")
    order = Window.partitionBy("path").orderBy("month")
    before = F.max("stamp").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # The window sees stamps only; contents are joined back, on the same partitioning.
    newest = cut_lineage(newest)
    kept = newest.select("path", "month", stamp.alias("stamp")).withColumn("before", before) \
        .filter(F.col("before").isNull() | (F.col("stamp") > F.col("before")))
    held = kept.select("path", "month", F.lead("month").over(order).alias("until"))
    return newest.join(held, ["path", "month"]).select("path", "month", "until", "version.content")


def score_history(files: DataFrame, weights: DataFrame) -> DataFrame:
    """Per month and project: corpus packages and their score, as the deliveries up to the month's end gave them.

    Each version is parsed once, however many months it was current.  It adds its
    package and score in its first month and takes them away when it is replaced;
    running totals of these changes give the months.
    """
    versions = month_end_versions(files.filter(in_scope("path"))).withColumn("key", F.concat_ws("/", "month", "path"))
    versions = cut_lineage(versions.select("key", "path", "month", "until", tx.decoded_text("content").alias("text")))
    with small_document_batches(versions.sparkSession):
        nodes = cut_lineage(xml_nodes(versions.select(F.col("key").alias("path"), "text"), INVENTORY_TAGS))
    scores = scoring.package_scores(scoring.score_by_type(scoring.type_counts(inventory(nodes)), weights))
    parsed = nodes.filter("node_id = 0").select(F.col("path").alias("key"))
    known = versions.drop("text").join(parsed, "key").join(scores.select(F.col("path").alias("key"), "score"), "key", "left")
    known = known.select(tx.project_of("path").alias("project"), "month", "until", F.coalesce("score", F.lit(0)).alias("score"))
    changes = known.select("project", "month", F.lit(1).alias("packages"), "score").union(
        known.filter("until IS NOT NULL").select("project", "until", F.lit(-1), -F.col("score")))
    changes = changes.groupBy("project", "month").agg(F.sum("packages").alias("packages"), F.sum("score").alias("score"))

    # A project's total holds from one change up to the next, or to the last month of all.
    order = Window.partitionBy("project").orderBy("month")
    last = files.agg(F.max(month_of("landed_at")).alias("last"))
    totals = changes.select(
        "project", "month", F.sum("packages").over(order).alias("n_packages"), F.sum("score").over(order).alias("score"),
        F.add_months(F.lead("month").over(order), -1).alias("end")).filter("n_packages > 0")
    months = F.sequence("month", F.coalesce("end", last.scalar()), F.expr("INTERVAL 1 MONTH"))
    return totals.select(F.explode(months).alias("month"), "project", "n_packages", F.col("score").cast("long").alias("score"))
