"""Named reports: each takes a session and a landing folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds its
plan from the landing tables through a ``Corpus``, which shares parsed stages
between the branches of one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators import documents as docs
from dtslens.operators import files as fl
from dtslens.operators import graph, history, jobs, lineage, parameters as prm, reports, scoring, scope, tables, workflow
from dtslens.operators import inventory as inv
from dtslens.operators.similarity import similar_sets
from dtslens.operators.xmlquery import find_nodes as find_nodes_op
from dtslens.operators.xmlquery import xpath_values as xpath_values_op
from dtslens.plans.corpus import Corpus

# The connections that SQL tasks use, by their GUID.
TASK_CONNECTION_XPATH = "//*[local-name()='SqlTaskData']/@*[local-name()='Connection']"
# Bytes of landed files that one batch of a stream takes when more are waiting.
WAITING_BYTES_PER_BATCH = 2 << 30


# --- files and documents -------------------------------------------------------

def current_packages(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per package path with folder keys, version count, scope and parse flags."""
    return Corpus(spark, folder).packages().select(
        "path", "project", "file_name", "package_id", "modified_at", "landed_at",
        "length", "versions", "in_scope", "parse_ok")


def scan_files(spark: SparkSession, folder: str, keywords: list[str] | None = None,
               extension: str = ".dtsx") -> DataFrame:
    """Current package files a run works on (extension, outside archives, any keyword)."""
    return fl.scan_files(Corpus(spark, folder).landing.package_files(), keywords, extension)


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flat name of every in-scope package file, with shared names flagged."""
    return fl.file_catalog(Corpus(spark, folder).landing.package_files())


def xml_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per XML element of every corpus package."""
    return Corpus(spark, folder).nodes().select(*docs.NODE_COLUMNS)


def executables(spark: SparkSession, folder: str) -> DataFrame:
    """Every executable of the corpus with rank, type, name, parent and depth."""
    return inv.executables(Corpus(spark, folder).nodes({"Executable"})).drop("node_id")


def dataflow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Data-flow components of every pipeline task."""
    return inv.dataflow_components(Corpus(spark, folder).inventory_nodes())


def task_sql(spark: SparkSession, folder: str) -> DataFrame:
    """SQL statement of every non-pipeline executable, NULL when it has none."""
    return inv.task_sql(Corpus(spark, folder).inventory_nodes())


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The task inventory of the corpus."""
    return Corpus(spark, folder).inventory()


def event_handler_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Event-handler tasks, which the inventory leaves out, with their SQL."""
    return inv.event_handler_tasks(Corpus(spark, folder).inventory_nodes())


def file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable file versions of all four file tables, with the reason."""
    land = Corpus(spark, folder).landing
    return (
        fl.validate_files(land.package_files(), "package_files", "xml")
        .unionByName(fl.validate_files(land.param_files(), "param_files", "xml"))
        .unionByName(fl.validate_files(land.procedure_files(), "procedure_files", None))
        .unionByName(fl.validate_files(land.job_manifests(), "job_manifests", "json"))
    )


def identical_content(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose current bytes equal another path's."""
    return fl.identical_content(Corpus(spark, folder).landing.package_files())


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Executables added or removed between each package's two latest versions."""
    return fl.revision_changes(Corpus(spark, folder).landing.package_files())


def find_nodes(spark: SparkSession, folder: str, name: str = "PackageName", levels_up: int = 3) -> DataFrame:
    """Elements or attributes named ``name`` with their ancestor ``levels_up`` levels above."""
    return find_nodes_op(Corpus(spark, folder).nodes(), name, levels_up)


def xpath_values(spark: SparkSession, folder: str, xpath: str = TASK_CONNECTION_XPATH) -> DataFrame:
    """Every hit of one XPath in every corpus document, labelled with the file."""
    return xpath_values_op(Corpus(spark, folder).documents(), xpath)


# --- inventory reports and scoring ----------------------------------------------

def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows per package and executable type."""
    return Corpus(spark, folder).type_counts()


def package_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows per package."""
    return scoring.package_sizes(Corpus(spark, folder).inventory())


def score_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Type counts weighted by difficulty."""
    return Corpus(spark, folder).score_by_type()


def package_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Migration effort score per package."""
    return Corpus(spark, folder).package_scores()


def effort_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Hours by rate band and working days per package score."""
    c = Corpus(spark, folder)
    return scoring.effort_estimate(c.package_scores(), c.landing.effort_bands())


def distinct_executable_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct executable types of the inventory, NULL included."""
    return reports.distinct_values(Corpus(spark, folder).inventory(), "executable_type")


def distinct_sql_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SQL statements of the inventory, NULL included."""
    return reports.distinct_values(Corpus(spark, folder).inventory(), "sql_text")


def statement_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Fill counts of the other columns per (task, statement)."""
    return reports.statement_usage(Corpus(spark, folder).inventory())


def exec_statement_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct statements mentioning EXEC in any case."""
    return reports.exec_statement_count(Corpus(spark, folder).inventory())


def parent_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Package-call tasks per package."""
    return reports.parent_packages(Corpus(spark, folder).type_counts())


def parent_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type and total inventory counts of packages named like ParentPackage."""
    return reports.parent_profile(Corpus(spark, folder).type_counts())


def type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows per project pivoted into type groups."""
    return reports.type_matrix(Corpus(spark, folder).inventory())


def project_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Packages, inventory rows, calls and score per project."""
    c = Corpus(spark, folder)
    return reports.project_summary(c.corpus_paths(), c.inventory(), c.calls(), c.package_scores())


def package_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of package size in inventory rows."""
    return reports.size_quantiles(scoring.package_sizes(Corpus(spark, folder).inventory()))


# --- procedures and lineage -----------------------------------------------------

def procedure_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (package, first procedure named by an EXEC statement)."""
    return Corpus(spark, folder).procedure_calls()


def procedure_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded procedure scripts keyed by the procedure name in their file name."""
    return lineage.procedure_bodies(Corpus(spark, folder).landing.procedure_files())


def match_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Every procedure call with the body of its script and a match flag."""
    c = Corpus(spark, folder)
    return lineage.match_procedures(c.procedure_calls(), c.bodies())


def reconcile_names(spark: SparkSession, folder: str) -> DataFrame:
    """Called names against the procedure catalog, ignoring case."""
    c = Corpus(spark, folder)
    return lineage.reconcile_names(c.procedure_calls(), c.landing.procedure_catalog())


def missing_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Called procedures with no delivered script."""
    c = Corpus(spark, folder)
    return lineage.missing_procedures(c.procedure_calls(), c.bodies())


def procedure_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Calling packages and projects per procedure."""
    return lineage.procedure_usage(Corpus(spark, folder).procedure_calls())


def top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """The ten procedures called by the most packages."""
    return lineage.top_procedures(lineage.procedure_usage(Corpus(spark, folder).procedure_calls()))


def component_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every pipeline component property."""
    return Corpus(spark, folder).properties()


def sql_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All SQL-bearing text of the corpus."""
    return Corpus(spark, folder).sql_corpus()


def package_sql_references(spark: SparkSession, folder: str) -> DataFrame:
    """Table references in each package's own SQL."""
    return lineage.package_sql_references(Corpus(spark, folder).sql_corpus())


def procedure_sql_references(spark: SparkSession, folder: str) -> DataFrame:
    """Table references reached through called procedure bodies."""
    c = Corpus(spark, folder)
    return lineage.procedure_sql_references(c.procedure_calls(), c.bodies())


def lineage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and procedure table references per package."""
    return Corpus(spark, folder).lineage()


def statement_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated SQL logic grouped by normalised fingerprint."""
    return lineage.statement_fingerprints(Corpus(spark, folder).sql_corpus())


def similar_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Package pairs whose fingerprint sets have Jaccard similarity of at least 0.8."""
    corpus = Corpus(spark, folder).sql_corpus().filter(F.col("sql_text").isNotNull())
    fps = corpus.select("path", tx.statement_fingerprint("sql_text").alias("fingerprint")).filter(
        F.col("fingerprint") != "")
    return similar_sets(fps)


def procedure_table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each stored procedure reads and writes, itself or through calls at any depth."""
    return tables.procedure_table_lineage(Corpus(spark, folder).bodies())


def procedure_call_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures reaching procedures through EXEC statements, with the fewest hops."""
    edges = lineage.procedure_call_graph(Corpus(spark, folder).bodies())
    r = graph.reachability(edges, "caller", "callee")
    return r.select(F.col("root_path").alias("caller"), F.col("descendant_path").alias("callee"),
                    F.col("min_depth").cast("int").alias("min_depth"))


def approx_tables_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct referenced tables per project."""
    return lineage.tables_per_project(Corpus(spark, folder).lineage())


def table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each package reads and writes, from SQL with comments removed."""
    return tables.table_lineage(Corpus(spark, folder))


def table_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Packages reading and writing each table, from the clean table lineage."""
    return tables.table_usage(tables.table_lineage(Corpus(spark, folder)))


def impact_analysis(spark: SparkSession, folder: str, table: str = "calendar") -> DataFrame:
    """Packages and jobs touching a table directly or through procedures and calls."""
    return tables.impact_analysis(Corpus(spark, folder), table)


# --- call graph -------------------------------------------------------------------

def package_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call edges between packages."""
    return Corpus(spark, folder).calls()


def call_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus package with its ordered callees."""
    return Corpus(spark, folder).adjacency()


def dependency_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop call tree of each package."""
    return graph.dependency_tree(Corpus(spark, folder).calls())


def root_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Packages no other package calls."""
    return Corpus(spark, folder).roots()


def transitive_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Everything each package reaches through calls, with the shortest distance."""
    return Corpus(spark, folder).reach().withColumn("min_depth", F.col("min_depth").cast("int"))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex set of the call graph."""
    c = Corpus(spark, folder)
    return graph.graph_nodes(c.corpus_paths(), c.calls())


def migration_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Bottom-up migration wave of each package: called packages move first."""
    c = Corpus(spark, folder)
    return graph.migration_waves(c.corpus_paths(), c.calls())


def call_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop tree of the root packages (see also the call-graph job)."""
    c = Corpus(spark, folder)
    return graph.root_tree(graph.dependency_tree(c.calls()), c.roots())


def missing_children(spark: SparkSession, folder: str) -> DataFrame:
    """Called paths not in the corpus, with their callers."""
    return graph.missing_children(Corpus(spark, folder).calls())


def call_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Packages that call each other in a cycle."""
    return graph.strongly_connected(graph.distinct_edges(Corpus(spark, folder).calls()))


def call_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth and reach of each root package's call tree."""
    c = Corpus(spark, folder)
    roots = c.roots()
    return graph.call_depth(roots, c.reach_from(roots))


def rolled_up_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Own score plus the scores of every package reached through calls."""
    c = Corpus(spark, folder)
    return scoring.rolled_up_scores(c.package_scores(), c.reach(), c.corpus_paths())


def migration_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lists resolved to packages and their callees, plus unmatched seeds."""
    c = Corpus(spark, folder)
    return scope.migration_scope(c.landing.scope_seeds(), c.corpus_paths(), graph.distinct_edges(c.calls()))


# --- workflow and jobs ----------------------------------------------------------------

def precedence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every precedence constraint of every corpus package."""
    return workflow.precedence_edges(Corpus(spark, folder).workflow_nodes())


def activity_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """Last and all predecessors of every waiting task."""
    return workflow.activity_predecessors(precedence_edges(spark, folder))


def _activity_tree(c: Corpus) -> DataFrame:
    nodes = c.workflow_nodes()
    return workflow.activity_tree(nodes, workflow.activity_predecessors(workflow.precedence_edges(nodes)))


def activity_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened tree of top-level tasks, sequences and package calls."""
    return _activity_tree(Corpus(spark, folder))


def dangling_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Precedence constraints naming no executable of their package."""
    nodes = Corpus(spark, folder).workflow_nodes()
    return workflow.dangling_constraints(workflow.precedence_edges(nodes), nodes)


def execution_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage of each task in precedence order."""
    nodes = Corpus(spark, folder).workflow_nodes()
    return workflow.execution_stages(inv.executables(nodes), workflow.precedence_edges(nodes))


def job_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job entry of every manifest."""
    return jobs.job_rows(Corpus(spark, folder).landing.job_manifests())


def _job_contents(c: Corpus) -> DataFrame:
    catalog = fl.file_catalog(c.landing.package_files()).join(c.corpus_paths().select("path"), "path", "left_semi")
    return jobs.job_contents(jobs.job_rows(c.landing.job_manifests()), catalog, _activity_tree(c))


def job_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every job with its package and that package's activity counts."""
    return _job_contents(Corpus(spark, folder))


def job_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Rolled-up migration score, hours and days of the package behind every job."""
    c = Corpus(spark, folder)
    contents = _job_contents(c)
    targets = contents.filter(F.col("package_path").isNotNull()).select(F.col("package_path").alias("path"))
    totals = scoring.reach_totals(targets, c.package_scores(), c.reach_from(targets), c.corpus_paths())
    return scoring.job_effort(contents, totals, c.landing.effort_bands())


def job_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Self references, unknown upstream jobs, missing packages and level of every job."""
    c = Corpus(spark, folder)
    return jobs.job_audit(jobs.job_rows(c.landing.job_manifests()), _job_contents(c))


def package_run_order(spark: SparkSession, folder: str) -> DataFrame:
    """Which package call must finish before which, within every package that calls others."""
    return workflow.package_run_order(Corpus(spark, folder).nodes(workflow.CALL_TAGS, workflow.WORKFLOW_CHILDREN_OF, blank_text=True))


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Packages and migration score of every project at the end of each month."""
    land = Corpus(spark, folder).landing
    return history.score_history(land.package_files(), land.weights())


# --- parameters --------------------------------------------------------------------------

def project_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Every project parameter with its value, sensitive values masked."""
    return Corpus(spark, folder).parameters().drop("param_id")


def positional_parameter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the seventh property of every parameter."""
    return prm.positional_values(Corpus(spark, folder).parameter_nodes())


def parameter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter values split on semicolons."""
    return prm.parameter_tokens(Corpus(spark, folder).parameters()).select(
        "path", "parameter_name", "pos", "token")


def connection_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Servers, catalogs and providers each project connects to."""
    return prm.connection_catalog(prm.parameter_tokens(Corpus(spark, folder).parameters()))


def sources_and_catalogs(spark: SparkSession, folder: str, xpath: str = prm.SEVENTH_PROPERTY_XPATH, split: bool = True) -> DataFrame:
    """Hits of an XPath in every parameter file, split on semicolons."""
    return prm.sources_and_catalogs(Corpus(spark, folder).parameter_documents(), xpath, split)


def task_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Server and catalog that every SQL task runs against."""
    return Corpus(spark, folder).task_connections()


def sensitive_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters holding a password in a value not flagged sensitive."""
    return prm.sensitive_value_audit(prm.parameter_tokens(Corpus(spark, folder).parameters()))


# --- streams -------------------------------------------------------------------------------

def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: file versions that arrived and how many came late (streamed)."""
    from dtslens.streaming.deliveries import run_late_deliveries
    return run_late_deliveries(spark, folder)


def incremental_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Task inventory kept current by a stream of package file versions.

    Files that wait are taken together up to a size, however many they are: a batch has a
    fixed cost, and their order doesn't matter.
    """
    from dtslens.streaming.inventory import run_incremental_inventory
    return run_incremental_inventory(spark, folder, bytes_per_batch=WAITING_BYTES_PER_BATCH)
