"""Whole jobs: each runs a report end to end, writes its tables and returns the main one.

Outputs go under ``<output root>/<job>/<run id>/``.  The root is the
``spark.dtslens.output.dir`` setting, or a folder inside the session's shared
checkpoint folder when that is unset.  Every write is a full overwrite of a
folder this run created, so a retried job replaces its own partial output.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.operators import documents as docs
from dtslens.operators import files as fl
from dtslens.operators import connections as connection_ops
from dtslens.operators import graph, inventory, jobs, lineage, mapping, moves, parameters, scope, scoring, tables, usage, workflow
from dtslens.plans import reports
from dtslens.plans.corpus import Corpus
from dtslens.session import checkpoint_dir, cut_lineage, short_lived_shuffles, small_document_batches
from dtslens.sources.csv import write_csv
from dtslens.sources.keyed import KeyedTable
from dtslens.sources.landing import FILE_COLUMNS, FolderTree, Landing

OUTPUT_CONF = "spark.dtslens.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_CONF, None)
    return configured or f"{checkpoint_dir(spark).rstrip('/')}/dtslens-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def _write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    with short_lived_shuffles(df.sparkSession), small_document_batches(df.sparkSession):
        w.parquet(path)
    # A partitioned table without rows has no file to read the schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_json(df: DataFrame, path: str) -> None:
    """Compressed, as records of parsed documents repeat every name; Spark reads them like plain ones."""
    with short_lived_shuffles(df.sparkSession), small_document_batches(df.sparkSession):
        df.write.mode("overwrite").option("compression", "gzip").json(path)


def current_packages(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the delivered package files into the package table and return one row for each path.

    ``table`` is the folder of the table, which keeps the decoded text for later jobs; by
    default a new one is built.  A path's newest version stays, whether it is in the table or
    among the new files.  Only buckets with new files are rewritten, and only
    versions that replace another are parsed.
    """
    table = table or run_folder(spark, "current_packages")
    files = Landing(spark, folder).package_files()
    stamps = KeyedTable(spark, f"{table}/versions", T.StructType([
        files.schema["path"], T.StructField("stamps", T.ArrayType(files.schema["modified_at"].dataType))]))
    stamps.upsert(files.groupBy("path").agg(F.collect_set("modified_at").alias("stamps")), lambda rows: rows.groupBy("path").agg(
        F.array_distinct(F.flatten(F.collect_list("stamps"))).alias("stamps")))

    new = docs.latest_rows(files)
    packages = KeyedTable(spark, f"{table}/packages", docs.describe_packages(new).schema)
    if packages.exists():
        new = cut_lineage(new)
        version = F.struct("modified_at", "landed_at", "content")
        stored = packages.beside(new).select("path", version.alias("stored"))
        new = new.join(stored, "path", "left").filter(F.col("stored").isNull() | (version > F.col("stored"))).drop("stored")
    with small_document_batches(spark):
        packages.put(new, docs.describe_packages)
    return packages.read().join(stamps.read().select("path", F.size("stamps").cast("long").alias("versions")), "path").select(
        "path", "project", "file_name", "package_id", "modified_at", "landed_at", "length", "versions", "in_scope", "parse_ok")


# Layout of the parsed-document records the extraction job writes: a path and its elements.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("nodes", T.ArrayType(T.StructType(docs.NODE_SCHEMA.fields[1:8]))),
])


def _parsed_documents(nodes: DataFrame) -> DataFrame:
    """One record per package holding its elements in document order.

    A group holds the elements of one document, so it is never larger than the
    document itself.
    """
    by_id = lambda a, b: F.when(a["node_id"] < b["node_id"], -1).when(a["node_id"] > b["node_id"], 1).otherwise(0)
    return nodes.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct(*docs.NODE_COLUMNS[1:])), by_id).alias("nodes"))


def extract_inventory(spark: SparkSession, folder: str, out: str | None = None,
                      previous: str | None = None) -> DataFrame:
    """Read package files, keep the corpus, parse it and write the task inventory.

    Writes into ``out``:

    * ``packages``: the package table, one current version per path (raw
      content, decoded text, folder keys, scope and parse flags);
    * ``package_versions``: the distinct (path, modified_at) seen, for version counts;
    * ``quarantine``: current in-scope versions that do not decode or parse, with the reason;
    * ``documents``: one JSON record per corpus package with its parsed elements;
    * ``inventory``: the task inventory, partitioned by project.

    With ``previous`` (the ``out`` folder of an earlier run) the new file rows
    are upserted into that run's package table: per path the greatest version
    of old and new rows wins, by the same rule as a full build.  Only paths
    whose current version changed are parsed again; the inventory rows and
    parsed documents of the others are carried over.  Returns the inventory.
    """
    out = out or run_folder(spark, "extract_inventory")
    files = Landing(spark, folder).package_files()
    if previous is None:
        stamps = files.select("path", "modified_at").distinct()
        current = docs.latest_rows(files)
    else:
        old = spark.read.parquet(f"{previous}/packages").select(*FILE_COLUMNS)
        stamps = spark.read.parquet(f"{previous}/package_versions").unionByName(
            files.select("path", "modified_at")).distinct()
        current = docs.latest_rows(old.unionByName(files.select(*FILE_COLUMNS)))
    stamps = _write_parquet(stamps, f"{out}/package_versions")
    table = docs.describe_packages(current.join(docs.version_counts(stamps), "path"))
    packages = _write_parquet(table, f"{out}/packages")
    quarantine = packages.filter(F.col("in_scope") & ~F.col("parse_ok")).select(
        "path", "modified_at", "landed_at", "length", F.col("problem").alias("reason"))
    _write_parquet(quarantine, f"{out}/quarantine")

    corpus = packages.filter(F.col("in_scope") & F.col("parse_ok"))
    if previous is None:
        changed = corpus
    else:
        # A path is unchanged when its winner is the very row of the earlier table.
        before = spark.read.parquet(f"{previous}/packages").select(
            "path", F.struct("modified_at", "landed_at", "content").alias("_before"))
        flagged = corpus.join(before, "path", "left").withColumn(
            "_same", F.coalesce(F.struct("modified_at", "landed_at", "content") == F.col("_before"), F.lit(False)))
        changed = flagged.filter(~F.col("_same")).drop("_before", "_same")
        unchanged = flagged.filter(F.col("_same")).select("path")

    nodes = cut_lineage(docs.xml_nodes(changed.select("path", "text")))
    parsed = _parsed_documents(docs.without_blank_text(nodes))
    inv = inventory.inventory(nodes.filter(F.col("tag").isin(*inventory.INVENTORY_TAGS)))
    if previous is not None:
        kept_docs = spark.read.schema(DOCUMENT_SCHEMA).json(f"{previous}/documents").join(
            unchanged, "path", "left_semi")
        parsed = parsed.unionByName(kept_docs)
        kept_rows = spark.read.parquet(f"{previous}/inventory").join(unchanged, "path", "left_semi").select(
            *inventory.INVENTORY_COLUMNS)
        inv = inv.unionByName(kept_rows)
    _write_json(parsed, f"{out}/documents")
    written = _write_parquet(inv.withColumn("project", docs.tx.project_of("path")), f"{out}/inventory",
                             partition_by="project")
    return written.select(*inventory.INVENTORY_COLUMNS)


def migration_scoring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the per-type and per-package estimation reports and the effort estimate.

    Each report is written as Parquet and, for spreadsheets, as CSV in its
    reading order: estimations by package (descending) then estimation, scores
    by package, efforts from the largest score down.  The order is applied
    only at the sink, as one range-partitioned sort.
    """
    out = out or run_folder(spark, "migration_scoring")
    c = Corpus(spark, folder)
    by_type = _write_parquet(c.score_by_type(), f"{out}/score_by_type")
    scores = _write_parquet(scoring.package_scores(by_type), f"{out}/package_scores")
    effort = _write_parquet(scoring.effort_estimate(scores, c.landing.effort_bands()), f"{out}/effort_estimate")
    write_csv(by_type.orderBy(F.desc("package_id"), "estimation", "executable_type", "path"),
              f"{out}/csv/score_by_type")
    write_csv(scores.orderBy("package_id", "path"), f"{out}/csv/package_scores")
    write_csv(effort.orderBy(F.desc("score"), "package_id", "path"), f"{out}/csv/effort_estimate")
    return effort


def lineage_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write procedure calls, their source match and every table reference per package."""
    out = out or run_folder(spark, "lineage_report")
    c = Corpus(spark, folder)
    direct = lineage.package_sql_references(c.sql_corpus())
    calls = _write_parquet(c.procedure_calls(), f"{out}/procedure_calls")
    _write_parquet(lineage.match_procedures(calls, c.bodies()), f"{out}/match_procedures")
    via = lineage.procedure_sql_references(calls, c.bodies())
    return _write_parquet(lineage.lineage_report(direct, via).orderBy("package_id", "path"), f"{out}/table_references")


def call_graph_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the call adjacency and the two-hop tree of root packages as JSON records."""
    return _write_call_trees(Corpus(spark, folder), out or run_folder(spark, "call_graph_build"))


def _write_call_trees(c: Corpus, out: str) -> DataFrame:
    # Packages with the most children first, as a reader scans a call map.
    _write_json(c.adjacency().orderBy(F.desc("n_children"), "path"), f"{out}/adjacency")
    tree = graph.root_tree(graph.dependency_tree(c.calls()), c.roots())
    trees = tree.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("child_path", "grandchild_path"))).alias("children"))
    n_children = F.size(F.array_distinct(F.filter("children.child_path", lambda c: c.isNotNull())))
    _write_json(trees.withColumn("n_children", n_children).orderBy(F.desc("n_children"), "path"), f"{out}/root_tree")
    return tree


def schedule_gaps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the pairs of jobs that share a table, one writing and one reading it, though neither waits for the other."""
    out = out or run_folder(spark, "schedule_gaps")
    c = Corpus(spark, folder)
    touched = tables.package_tables(c.sql_corpus(), c.bodies(), c.sql_nodes())
    seeds = c.job_packages().select(F.struct("manifest", F.col("job_name").alias("job")).alias("label"), F.col("path").alias("node"))
    reach = graph.spread(graph.distinct_edges(c.calls()), seeds)
    return _write_parquet(jobs.schedule_gaps(c.job_rows(), reach, touched), f"{out}/gaps")


def folder_assessment(spark: SparkSession, root: str, weights: DataFrame, keywords: Collection[str] = (),
                      out: str | None = None) -> DataFrame:
    """Assess a tree of package, parameter and script files and return one summary row per package.

    With ``keywords``, only packages and parameter files whose path below ``root``
    contains one of them (in any case) are read; scripts always are.  Writes into ``out``:

    * ``documents`` and ``inventory``: each package's parsed elements and its tasks;
    * ``adjacency`` and ``root_tree``: who calls whom, most children first;
    * ``match_procedures``: procedure calls with the script that was found;
    * ``table_references``: table references in order of package;
    * ``connection_values``: the values of each parameter file, split into columns;
    * ``summary``: the returned table.

    Each package is parsed once, and every report is read from that parse.
    """
    out = out or run_folder(spark, "folder_assessment")
    c = Corpus(spark, FolderTree(spark, root, keywords, executable_weights=weights))
    _write_json(_parsed_documents(c.nodes()), f"{out}/documents")
    _write_parquet(c.inventory().withColumn("project", docs.tx.project_of("path")), f"{out}/inventory", partition_by="project")
    _write_call_trees(c, out)
    matched = _write_parquet(lineage.match_procedures(c.procedure_calls(), c.bodies()), f"{out}/match_procedures")
    references = _write_parquet(c.lineage().orderBy("package_id", "path"), f"{out}/table_references")
    values = parameters.sources_and_catalogs(c.parameter_documents())
    _write_parquet(values, f"{out}/connection_values")

    def count(rows: DataFrame, name: str, condition: F.Column, key: str = "path") -> DataFrame:
        return rows.groupBy(F.col(key).alias("path")).agg(F.count_if(condition).alias(name))

    counts = [count(c.calls(), "n_calls", F.lit(True), "parent_path"), count(c.calls(), "n_missing_calls", ~F.col("child_known"), "parent_path"),
              count(matched, "n_missing_procedures", F.col("procedure_name").isNotNull() & ~F.col("matched")),
              count(references, "n_references", F.lit(True))]
    summary = c.corpus_paths().select("path", "package_id").join(c.package_scores().select("path", "score"), "path", "left")
    for rows in counts:
        summary = summary.join(rows, "path", "left")
    return _write_parquet(summary.fillna(0, [rows.columns[1] for rows in counts]), f"{out}/summary")


def server_cutover(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write what stops when a database server is switched off, and the tasks whose server is unknown."""
    out = out or run_folder(spark, "server_cutover")
    c = Corpus(spark, folder)
    connections = c.task_connections()
    _write_parquet(connections.filter(F.col("server").isNull()), f"{out}/unknown_servers")
    seeds = c.job_packages().select(F.col("job_name").alias("label"), F.col("path").alias("node"))
    reach = graph.spread(graph.distinct_edges(c.calls()), seeds)
    return _write_parquet(connection_ops.server_cutover(connections, reach), f"{out}/servers")


def retirement_candidates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the packages and procedures that no scheduled job reaches, and the manifests that could not be read.

    Jobs of an unreadable manifest are unknown, so what they use may be among the candidates.
    """
    out = out or run_folder(spark, "retirement_candidates")
    c = Corpus(spark, folder)
    _write_parquet(fl.validate_files(c.landing.job_manifests(), "job_manifests", "json"), f"{out}/unreadable_manifests")
    found = usage.retirement_candidates(c.corpus_paths(), graph.distinct_edges(c.calls()), c.all_sql(), c.bodies(), c.job_packages())
    return _write_parquet(found, f"{out}/candidates")


def _list_members(c: Corpus, out: str) -> DataFrame:
    """Packages of each migration list; seeds that match no package are written to ``unmatched_seeds``."""
    seeds = c.landing.scope_seeds()
    _write_parquet(scope.unmatched_seeds(seeds, c.corpus_paths()), f"{out}/unmatched_seeds")
    return cut_lineage(scope.list_members(seeds, c.corpus_paths(), graph.distinct_edges(c.calls())))


def migration_checklist(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write everything that each migration list needs on the new platform, and the seeds that match no package."""
    out = out or run_folder(spark, "migration_checklist")
    c = Corpus(spark, folder)
    texts = cut_lineage(c.all_sql())
    hours = scoring.effort_estimate(c.package_scores(), c.landing.effort_bands())
    needs = moves.migration_checklist(_list_members(c, out), c.calls(), hours, texts, c.bodies(), tables.rowset_tables(c.sql_nodes()),
                                      c.task_connections())
    return _write_parquet(needs, f"{out}/checklist")


def bridge_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the tables to copy between both platforms while one migration list has moved and all other packages have not."""
    out = out or run_folder(spark, "bridge_tables")
    c = Corpus(spark, folder)
    touched = cut_lineage(tables.package_tables(moves.in_lower_case(c.all_sql()), moves.in_lower_case(c.bodies()), c.sql_nodes()))
    return _write_parquet(moves.bridge_tables(_list_members(c, out), touched), f"{out}/tables")


def source_to_target(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write which table is filled from which, and by which task or procedure script."""
    out = out or run_folder(spark, "source_to_target")
    c = Corpus(spark, folder)
    return _write_parquet(mapping.source_to_target(c.nodes(mapping.MAPPING_TAGS), c.bodies()), f"{out}/mapping")


def table_origins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write where the data of every filled table first comes from, next to the mapping that tells."""
    out = out or run_folder(spark, "table_origins")
    return _write_parquet(mapping.table_origins(source_to_target(spark, folder, out)), f"{out}/origins")


def file_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every unusable file version of the four file tables, with the reason, to a quarantine table."""
    out = out or run_folder(spark, "file_validation")
    return _write_parquet(reports.file_validation(spark, folder), f"{out}/quarantine")


def job_contents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one JSON record per job with its package's nested activity tree,
    and the manifests that could not be read."""
    out = out or run_folder(spark, "job_contents")
    c = Corpus(spark, folder)
    nodes = c.workflow_nodes()
    tree = workflow.activity_tree(nodes, workflow.activity_predecessors(workflow.precedence_edges(nodes)))
    catalog = fl.file_catalog(c.landing.package_files()).join(c.corpus_paths().select("path"), "path", "left_semi")
    rows = jobs.job_rows(c.landing.job_manifests())
    contents = jobs.job_contents(rows, catalog, tree)
    trees = tree.groupBy(F.col("path").alias("package_path")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "depth", "kind", "label", "parent_label", "depends_on")))
        .alias("activities"))
    _write_json(contents.join(trees, "package_path", "left"), f"{out}/jobs")
    bad = fl.validate_files(c.landing.job_manifests(), "job_manifests", "json")
    _write_parquet(bad, f"{out}/malformed_manifests")
    return contents
