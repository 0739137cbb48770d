"""Checks over delivered files: scope, flat names, validity, copies and revisions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.functions import text as tx
from dtslens.functions.manifests import is_json_object
from dtslens.operators.documents import (
    current_versions, in_scope, with_folder_keys, xml_nodes, xml_problem_udf,
)
from dtslens.operators.inventory import executable_nodes
from dtslens.operators.joins import salted_join


def scan_files(files: DataFrame, keywords: list[str] | None = None, extension: str = ".dtsx") -> DataFrame:
    """Current paths with the extension, outside archive folders, containing any keyword (any case).

    An empty or missing keyword list means no keyword filter.  The path filter
    runs before the current-version merge, so out-of-scope rows never shuffle.
    """
    f = files.select("path", "modified_at").filter(in_scope("path", extension))
    if keywords:
        cond = F.lit(False)
        for k in keywords:
            cond = cond | F.lower("path").contains(k.lower())
        f = f.filter(cond)
    return with_folder_keys(f.select("path").distinct(), extension).select("path", "project", "file_name")


def file_catalog(files: DataFrame, extension: str = ".dtsx") -> DataFrame:
    """Flat name ``<last folder>_<file name>`` of every in-scope path, with collisions flagged."""
    paths = files.select("path").filter(in_scope("path", extension)).distinct()
    named = paths.withColumn("flat_name", F.concat(tx.project_of("path"), F.lit("_"), tx.file_name_of("path")))
    counts = named.groupBy("flat_name").agg(F.count("*").alias("flat_count"))
    return named.join(counts, "flat_name").select(
        "path", "flat_name", "flat_count", (F.col("flat_count") > 1).alias("collides"))


@F.pandas_udf(T.BooleanType())
def _json_object_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: is_json_object(t) if isinstance(t, str) else False)


def validate_files(files: DataFrame, source: str, check: str | None) -> DataFrame:
    """Unusable versions of one file table with the first reason that applies.

    ``check`` is 'xml', 'json' or None (only emptiness and length).  Every
    version is checked, current or not.
    """
    c = F.col("content")
    reason = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("length") != F.length(c), F.lit("length_mismatch"))
        .when(tx.utf16_odd(c), F.lit("undecodable"))
    )
    if check == "xml":
        reason = reason.when(xml_problem_udf(tx.decoded_text(c)).isNotNull(), F.lit("malformed"))
    elif check == "json":
        reason = reason.when(~_json_object_udf(tx.decoded_text(c)), F.lit("malformed"))
    rank = {"empty": 0, "length_mismatch": 1, "undecodable": 2, "malformed": 3}
    order = F.create_map(*[x for k, v in rank.items() for x in (F.lit(k), F.lit(v))])
    bad = files.select(F.lit(source).alias("source"), "path", "modified_at", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())
    return bad.groupBy("source", "path", "modified_at").agg(
        F.min_by("reason", order[F.col("reason")]).alias("reason"))


def identical_content(files: DataFrame) -> DataFrame:
    """Paths whose current, non-empty content equals that of another path.

    Contents are compared by SHA-256 digest and length, so only 40 bytes per
    path are shuffled; the group summary is joined back with hot digests salted.
    """
    cur = current_versions(files).filter(F.length("content") > 0).select(
        "path", F.sha2("content", 256).alias("digest"), F.length("content").alias("size"))
    cur = cur.withColumn("key", F.concat_ws(":", "digest", F.col("size").cast("string"))).drop("digest", "size")
    groups = cur.groupBy("key").agg(F.min("path").alias("group_path"), F.count("*").alias("n_paths")) \
        .filter(F.col("n_paths") > 1)
    return salted_join(cur, groups, "key").select("path", "group_path", "n_paths")


def latest_two_versions(files: DataFrame, extension: str = ".dtsx") -> tuple[DataFrame, DataFrame]:
    """(latest, previous) decoded versions of in-scope paths with two or more modified_at values.

    Each is the best row among those with the greatest and second greatest
    ``modified_at`` (ties by landed_at, then content).  Only the keys are
    aggregated to find the two timestamps; contents are fetched afterwards.
    """
    f = files.filter(in_scope("path", extension))
    stamps = f.select("path", "modified_at").distinct()
    top = stamps.groupBy("path").agg(F.max("modified_at").alias("_t1"))
    second = stamps.join(top, "path").filter(F.col("modified_at") < F.col("_t1")).groupBy("path").agg(
        F.max("modified_at").alias("_t2"))
    keys = top.join(second, "path")

    def version(col):
        rows = f.join(keys, "path").filter(F.col("modified_at") == F.col(col)).drop("_t1", "_t2")
        best = rows.groupBy("path").agg(F.max(F.struct("landed_at", "content")).alias("b"))
        return best.select("path", tx.decoded_text("b.content").alias("text"))

    return version("_t1"), version("_t2")


def revision_changes(files: DataFrame) -> DataFrame:
    """Executables added or removed between the two latest versions of each package."""
    latest, previous = latest_two_versions(files)

    def exec_set(docs):
        nodes = xml_nodes(docs, tags={"Executable"})
        parsed = nodes.filter(F.col("node_id") == 0).select("path")
        ex = executable_nodes(nodes).filter(F.col("ref_id").isNotNull()).select(
            "path", "ref_id", "executable_type").distinct()
        return ex, parsed

    new, new_ok = exec_set(latest)
    old, old_ok = exec_set(previous)
    both = new_ok.join(old_ok, "path")
    new, old = new.join(both, "path", "left_semi"), old.join(both, "path", "left_semi")
    added = new.subtract(old).withColumn("change", F.lit("added"))  # takes NULL types for equal
    removed = old.subtract(new).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


# SQL stating the same results over the landing tables (no keyword filter).
SCAN_FILES_SQL = """
SELECT DISTINCT path,
       string_split(path, '/')[-2] AS project,
       string_split(path, '/')[-1] AS file_name
FROM package_files
WHERE suffix(path, '.dtsx')
  AND NOT contains(regexp_replace(path, '/[^/]*$', ''), 'Archive')
"""

FILE_CATALOG_SQL = """
WITH scoped AS (
  SELECT DISTINCT path FROM package_files
  WHERE suffix(path, '.dtsx') AND NOT contains(regexp_replace(path, '/[^/]*$', ''), 'Archive')
), named AS (
  SELECT path, string_split(path, '/')[-2] || '_' || string_split(path, '/')[-1] AS flat_name FROM scoped
)
SELECT path, flat_name,
       CAST(count(*) OVER (PARTITION BY flat_name) AS BIGINT) AS flat_count,
       count(*) OVER (PARTITION BY flat_name) > 1 AS collides
FROM named
"""

IDENTICAL_CONTENT_SQL = """
WITH ranked AS (
  SELECT path, content,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landed_at DESC, content DESC) AS rn
  FROM package_files
), cur AS (
  SELECT path, content FROM ranked WHERE rn = 1 AND octet_length(content) > 0
), groups AS (
  SELECT content, min(path) AS group_path, CAST(count(*) AS BIGINT) AS n_paths
  FROM cur GROUP BY content HAVING count(*) > 1
)
SELECT cur.path, groups.group_path, groups.n_paths FROM cur JOIN groups USING (content)
"""
