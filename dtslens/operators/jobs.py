"""Job manifests: one row per job, packages behind jobs, and a dependency audit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.functions import text as tx
from dtslens.functions.manifests import manifest_entries
from dtslens.operators.documents import latest_rows
from dtslens.operators.graph import by_labels, reachability
from dtslens.operators.workflow import dag_levels
from dtslens.session import cut_lineage

JOB_SCHEMA = T.StructType([
    T.StructField("manifest", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("depends_on", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
])

_ARROW_JOB_SCHEMA = pa.schema([
    ("manifest", pa.string()), ("job_name", pa.string()), ("package_name", pa.string()),
    ("depends_on", pa.list_(pa.string())), ("source", pa.string()),
])


def _explode_manifests(batches):
    for batch in batches:
        cols = {n: [] for n in _ARROW_JOB_SCHEMA.names}
        for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist()):
            for job, pkg, deps, source in manifest_entries(text) or ():
                cols["manifest"].append(path)
                cols["job_name"].append(job)
                cols["package_name"].append(pkg)
                cols["depends_on"].append(deps)
                cols["source"].append(source)
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_JOB_SCHEMA)


def job_rows(manifests: DataFrame) -> DataFrame:
    """One row per (manifest, job) of every manifest whose decoded content is a JSON object."""
    cur = latest_rows(manifests).select("path", tx.decoded_text("content").alias("text"))
    return cur.mapInArrow(_explode_manifests, JOB_SCHEMA)


def job_contents(jobs: DataFrame, catalog: DataFrame, tree: DataFrame) -> DataFrame:
    """Each job with the corpus package it names and that package's activity counts.

    ``catalog`` maps corpus paths to flat names; of several paths with one
    flat name the greatest wins.
    """
    target = catalog.groupBy(F.col("flat_name").alias("package_name")).agg(F.max("path").alias("package_path"))
    counts = tree.groupBy(F.col("path").alias("package_path")).agg(
        F.count_if(F.col("kind") == "activity").alias("n_activities"),
        F.count_if(F.col("kind") == "package").alias("n_calls"))
    j = jobs.join(target, "package_name", "left").join(counts, "package_path", "left")
    has = F.col("package_path").isNotNull()
    return j.select(
        "manifest", "job_name", "package_name", "depends_on", "package_path",
        F.when(has, F.coalesce("n_activities", F.lit(0))).cast("long").alias("n_activities"),
        F.when(has, F.coalesce("n_calls", F.lit(0))).cast("long").alias("n_calls"),
    )


def job_audit(jobs: DataFrame, contents: DataFrame) -> DataFrame:
    """Per job name: self reference, unknown upstream jobs, missing package and level.

    The level is 0 without (known, non-self) dependencies, else 1 + the greatest
    level among them, NULL when the job depends on a cycle.
    """
    names = jobs.select("job_name").distinct()
    deps = jobs.select("job_name", F.explode("depends_on").alias("dep")).filter(F.col("dep").isNotNull())
    known = names.select(F.col("job_name").alias("dep"), F.lit(True).alias("_known"))
    d = deps.join(known, "dep", "left")
    flags = d.groupBy("job_name").agg(
        F.max(F.col("dep") == F.col("job_name")).alias("_self"),
        F.array_sort(F.collect_set(F.when(F.col("_known").isNull(), F.col("dep")))).alias("_unknown"),
    )
    missing = contents.groupBy("job_name").agg(F.max(F.col("package_path").isNotNull()).alias("_found"))
    edges = d.filter(F.col("_known") & (F.col("dep") != F.col("job_name"))).select(
        F.lit(0).alias("_g"), F.col("job_name").alias("node"), F.col("dep").alias("pred"))
    levels = dag_levels(names.select(F.lit(0).alias("_g"), F.col("job_name").alias("node")), edges, ["_g"])
    lv = levels.select(F.col("node").alias("job_name"), "level")
    out = names.join(flags, "job_name", "left").join(missing, "job_name", "left").join(lv, "job_name", "left")
    return out.select(
        "job_name",
        F.coalesce("_self", F.lit(False)).alias("self_dep"),
        F.coalesce("_unknown", F.array().cast("array<string>")).alias("unknown_deps"),
        (~F.coalesce("_found", F.lit(False))).alias("package_missing"),
        F.col("level").cast("int").alias("level"),
    )


def schedule_gaps(job_rows: DataFrame, job_reach: DataFrame, package_tables: DataFrame) -> DataFrame:
    """Pairs of jobs of one manifest where one writes tables that the other reads and neither waits for the other.

    ``job_reach`` has a row for each job (``label``: manifest and job name) and each
    package (``node``) that it runs.  Each job has one row with all tables it writes and one with
    all it reads, so two jobs meet once and not for each table that they share.
    """
    def job(name: str) -> F.Column:
        return F.struct("manifest", F.col(name).alias("job"))

    waits = reachability(job_rows.select("manifest", "job_name", F.explode("depends_on").alias("upstream")).select(
        job("job_name").alias("parent"), job("upstream").alias("child")))
    waits = waits.select(F.col("root_path").alias("writer"), F.col("descendant_path").alias("reader"))
    ordered = waits.union(waits.select("reader", "writer"))

    packages, labels = by_labels(job_reach, "label", "node")
    tables = packages.join(package_tables.withColumnRenamed("path", "node"), "node").select("group", "table_name", "access").distinct()
    tables = cut_lineage(tables.join(labels, "group").groupBy("label", "access").agg(F.collect_set("table_name").alias("tables")))
    written, read = (tables.filter(F.col("access") == access).select(F.col("label.manifest").alias("manifest"), F.col("label").alias(end), F.col("tables").alias(access))
                     for access, end in (("write", "writer"), ("read", "reader")))
    pairs = written.join(read, "manifest").filter("writer <> reader AND arrays_overlap(write, read)")
    return pairs.join(ordered, ["writer", "reader"], "left_anti").withColumn("tables", F.array_sort(F.array_intersect("write", "read"))).select(
        "writer.manifest", F.col("writer.job").alias("writer_job"), F.col("reader.job").alias("reader_job"), "tables")


# SQL stating the job rows over manifests in UTF-8: JSON objects only, without a
# byte-order mark, the last of repeated keys, and depends_on widened to a list.
JOB_ROWS_SQL = r"""
WITH texts AS (
  SELECT path, regexp_replace(TRY(decode(content)), '^\x{FEFF}', '') AS t FROM job_manifests
), objs AS (
  SELECT path, CAST(t AS JSON) AS j FROM texts
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT'
), entries AS (
  SELECT o.path, e.key, e.value, e.id FROM objs AS o, json_each(o.j) AS e
), latest AS (
  SELECT path, key, arg_max(value, id) AS spec FROM entries GROUP BY path, key
)
SELECT path AS manifest,
       key AS job_name,
       CASE WHEN json_type(spec -> 'package_name') = 'VARCHAR' THEN spec ->> 'package_name' END AS package_name,
       CASE json_type(spec -> 'depends_on')
            WHEN 'VARCHAR' THEN [spec ->> 'depends_on']
            WHEN 'ARRAY' THEN CAST(spec -> 'depends_on' AS VARCHAR[])
            ELSE CAST([] AS VARCHAR[]) END AS depends_on,
       CASE WHEN json_type(spec -> 'source') = 'VARCHAR' THEN spec ->> 'source' END AS source
FROM latest
"""
