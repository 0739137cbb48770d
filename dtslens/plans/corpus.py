"""A landing folder and the intermediate tables its reports share.

``Corpus`` builds each shared stage once per instance: the current package
table (decoded text, scope and parse flags), the parsed node tables, the
inventory, the call edges and their transitive closure.  Stages that feed
several branches are checkpointed into the session's checkpoint folder, which
both avoids parsing a document twice and cuts lineage for fault tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators import documents as docs
from dtslens.operators import files as fl
from dtslens.operators import graph, inventory as inv, jobs, lineage, scoring
from dtslens.operators.connections import CONNECTION_TAGS, CONNECTION_USER_TAGS, connection_managers, task_connections
from dtslens.operators.parameters import PARAMETER_TAGS, project_parameters
from dtslens.operators.workflow import WORKFLOW_CHILDREN_OF, WORKFLOW_TAGS
from dtslens.session import cut_lineage, small_document_batches
from dtslens.sources.landing import Landing


class Corpus:
    """Shared stages over one landing folder."""

    def __init__(self, spark: SparkSession, folder: str | Landing):
        self.spark = spark
        self.landing = Landing(spark, folder) if isinstance(folder, str) else folder
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name, build, cut=True):
        if name not in self._memo:
            df = build()
            with small_document_batches(self.spark):
                self._memo[name] = cut_lineage(df) if cut else df
        return self._memo[name]

    # --- packages -------------------------------------------------------------
    def packages(self) -> DataFrame:
        """Current version of every package path with keys, text and flags."""
        return self._once("packages", lambda: docs.package_table(self.landing.package_files()).drop("content"))

    def documents(self) -> DataFrame:
        """The corpus: current, in-scope packages that decode and parse.

        Scope depends on the path alone, so out-of-scope rows (archives, other
        extensions) are dropped before the current-version merge and never
        shuffled, decoded or parsed.  When the full package table was already
        built in this corpus, it is reused instead.
        """
        parsed = [nodes for key, nodes in self._memo.items() if key.startswith("nodes:")]
        if "candidates" in self._memo and parsed and "documents" not in self._memo:
            # What was parsed already tells which versions are well-formed.
            roots = parsed[0].filter("node_id = 0").select("path")
            self._memo["documents"] = docs.with_folder_keys(self._memo["candidates"].join(roots, "path", "left_semi"))

        def build():
            if "packages" in self._memo:
                table = self._memo["packages"]
            else:
                table = docs.package_table(self.landing.package_files().filter(docs.in_scope("path")))
            return table.filter(F.col("in_scope") & F.col("parse_ok")).select(
                "path", "project", "file_name", "package_id", "text")
        return self._once("documents", build, cut="packages" not in self._memo)

    def corpus_paths(self) -> DataFrame:
        return self.documents().select("path", "project", "package_id")

    def _shred_source(self) -> DataFrame:
        """Documents to shred into nodes.

        The checked corpus when it is already built; otherwise every current,
        in-scope version with its decoded text, written once as a stage table.
        A version that does not parse yields no node rows either way, so reports
        that only need nodes skip the separate well-formedness pass and parse
        each document once.
        """
        if "documents" in self._memo:
            return self._memo["documents"]
        return self._once("candidates", lambda: docs.latest_rows(
            self.landing.package_files().filter(docs.in_scope("path"))).select(
            "path", tx.decoded_text("content").alias("text")))

    def nodes(self, tags=None, children_of=None, blank_text=False) -> DataFrame:
        """Elements of the corpus; once all are stored, those of some tags are read from there."""
        if tags and not children_of and "nodes:None:None" in self._memo:
            nodes = self._memo["nodes:None:None"].filter(F.col("tag").isin(*tags) | (F.col("node_id") == 0))
        else:
            key = f"nodes:{sorted(tags) if tags else None}:{sorted(children_of) if children_of else None}"
            nodes = self._once(key, lambda: docs.xml_nodes(self._shred_source(), tags, children_of))
        return nodes if blank_text else docs.without_blank_text(nodes)

    def sql_nodes(self) -> DataFrame:
        """Elements of the inventory and component properties, from one parse."""
        self._memo["sql_nodes"] = self.nodes(inv.INVENTORY_TAGS | lineage.PROPERTY_TAGS, blank_text=True)
        return self._memo["sql_nodes"]

    def inventory_nodes(self) -> DataFrame:
        if "sql_nodes" in self._memo:
            return self._memo["sql_nodes"].filter(F.col("tag") != "property")
        return self.nodes(inv.INVENTORY_TAGS)

    def workflow_nodes(self) -> DataFrame:
        return self.nodes(WORKFLOW_TAGS, WORKFLOW_CHILDREN_OF)

    def inventory(self) -> DataFrame:
        return self._once("inventory", lambda: inv.inventory(self.inventory_nodes()))

    def type_counts(self) -> DataFrame:
        return scoring.type_counts(self.inventory())

    def score_by_type(self) -> DataFrame:
        return scoring.score_by_type(self.type_counts(), self.landing.weights())

    def package_scores(self) -> DataFrame:
        return scoring.package_scores(self.score_by_type())

    # --- calls ----------------------------------------------------------------
    def calls(self) -> DataFrame:
        return self._once("calls", lambda: graph.package_calls(self.documents(), self.corpus_paths()))

    def adjacency(self) -> DataFrame:
        return graph.call_adjacency(self.corpus_paths(), self.calls())

    def roots(self) -> DataFrame:
        return graph.root_packages(self.corpus_paths(), self.calls(), self.adjacency())

    def reach(self) -> DataFrame:
        return self._once("reach", lambda: graph.reachability(graph.distinct_edges(self.calls())), cut=False)

    def reach_from(self, paths: DataFrame) -> DataFrame:
        """The rows of ``reach`` for the roots in ``paths``, each of which also reaches itself at depth 0.

        Only what these roots reach is walked.
        """
        seeds = paths.select(F.col("path").alias("label"), F.col("path").alias("node"))
        return graph.distances(graph.distinct_edges(self.calls()), seeds).select(
            F.col("label").alias("root_path"), F.col("node").alias("descendant_path"), "min_depth")

    # --- SQL and procedures -----------------------------------------------------
    def properties(self) -> DataFrame:
        return self._once("properties", lambda: lineage.component_properties(
            self.nodes(lineage.PROPERTY_TAGS, blank_text=True) if "inventory" in self._memo else self.sql_nodes()))

    def sql_corpus(self) -> DataFrame:
        properties = self.properties()  # first, so that one parse serves both
        return lineage.sql_corpus(self.inventory(), properties)

    def all_sql(self) -> DataFrame:
        """Columns path and sql_text: the SQL corpus and the statements of event handlers."""
        statements = self.sql_corpus().select("path", "sql_text")
        handled = inv.event_handler_tasks(self.inventory_nodes()).select("path", "sql_text")
        return statements.union(handled).filter(F.col("sql_text").isNotNull())

    def procedure_calls(self) -> DataFrame:
        return self._once("procedure_calls", lambda: lineage.procedure_calls(self.inventory()))

    def bodies(self) -> DataFrame:
        return self._once("bodies", lambda: lineage.procedure_bodies(
            docs.current_versions(self.landing.procedure_files())))

    def lineage(self) -> DataFrame:
        def build():
            direct = lineage.package_sql_references(self.sql_corpus())
            return lineage.lineage_report(direct, lineage.procedure_sql_references(self.procedure_calls(), self.bodies()))
        return self._once("lineage", build)

    # --- parameters -------------------------------------------------------------
    def parameter_documents(self) -> DataFrame:
        def build():
            cur = docs.with_folder_keys(docs.current_versions(self.landing.param_files()), ".params")
            return cur.select("path", "project", docs.tx.decoded_text("content").alias("text"))
        return self._once("param_docs", build, cut=False)

    def parameter_nodes(self) -> DataFrame:
        return docs.without_blank_text(self._once("param_nodes", lambda: docs.xml_nodes(self.parameter_documents(), PARAMETER_TAGS)))

    def connection_nodes(self) -> DataFrame:
        """Connection managers of all connection files."""
        def build():
            current = docs.latest_rows(self.landing.connection_files())
            return docs.xml_nodes(current.select("path", tx.decoded_text("content").alias("text")), CONNECTION_TAGS)
        return self._once("connection_nodes", build)

    def task_connections(self) -> DataFrame:
        return self._once("task_connections", lambda: task_connections(
            self.nodes(CONNECTION_USER_TAGS), connection_managers(self.connection_nodes())))

    # --- jobs ---------------------------------------------------------------------
    def job_rows(self) -> DataFrame:
        return self._once("job_rows", lambda: jobs.job_rows(self.landing.job_manifests()))

    def job_packages(self) -> DataFrame:
        """Columns manifest, job_name and path: the corpus packages whose flat name a job gives."""
        catalog = fl.file_catalog(self.landing.package_files()).join(self.corpus_paths().select("path"), "path", "left_semi")
        return self.job_rows().join(catalog.select(F.col("flat_name").alias("package_name"), "path"), "package_name").select(
            "manifest", "job_name", "path").distinct()

    def parameters(self) -> DataFrame:
        return self._once("parameters", lambda: project_parameters(self.parameter_nodes()))
