"""Execution order inside packages and between jobs.

Precedence constraints give task-level edges, the activity tree gives the
nesting a scheduler sees, and job manifests give job-level dependencies.
Levels in a dependency order are computed in rounds of joins (a layered
topological sort), which ends on cycles and leaves their members NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.functions.ordering import package_stages, waiting_calls
from dtslens.operators.inventory import executable_nodes
from dtslens.session import checkpoint_round

# Elements the precedence and activity reports read.
WORKFLOW_TAGS = frozenset({"Executable", "PrecedenceConstraints"})
WORKFLOW_CHILDREN_OF = frozenset({"PrecedenceConstraints"})
CALL_TAGS = WORKFLOW_TAGS | {"PackageName"}

SEQUENCE_TYPE = "STOCK:SEQUENCE"
PACKAGE_CALL_TYPE = "Microsoft.ExecutePackageTask"


def precedence_edges(nodes: DataFrame) -> DataFrame:
    """Every child of a PrecedenceConstraints element, numbered per path in document order."""
    holders = nodes.filter((F.col("tag") == "PrecedenceConstraints") & (F.col("ns") == tx.DTS_NS)).select(
        "path", F.col("node_id").alias("parent_id"))
    kids = nodes.join(holders, ["path", "parent_id"], "left_semi")
    order = Window.partitionBy("path").orderBy("node_id")
    return kids.select(
        "path",
        (F.row_number().over(order) - 1).cast("long").alias("pos"),
        F.col("attrs").getItem("From").alias("from_ref"),
        F.col("attrs").getItem("To").alias("to_ref"),
    )


def activity_predecessors(edges: DataFrame) -> DataFrame:
    """Per waiting task: the last listed predecessor and all of them in order."""
    return edges.filter(F.col("to_ref").isNotNull()).groupBy("path", F.col("to_ref").alias("ref_id")).agg(
        F.max_by("from_ref", "pos").alias("depends_on"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "from_ref"))), lambda s: s["from_ref"])
        .alias("predecessors"),
    )


def _executable_chains(nodes: DataFrame) -> DataFrame:
    """Executables with the ordered list of their enclosing executables (root first)."""
    ex = executable_nodes(nodes).withColumn(
        "direct", F.col("tag_path").endswith("/Executable/Executables/Executable"))
    anc = ex.select("path", F.col("node_id").alias("child_id"), F.explode("ancestor_ids").alias("anc_id"))
    a = ex.select("path", F.col("node_id").alias("anc_id"),
                  F.struct(F.col("node_id").alias("id"), F.col("executable_type").alias("type"),
                           F.col("ref_id").alias("ref"), F.col("object_name").alias("name"),
                           "direct").alias("info"))
    chains = anc.join(a, ["path", "anc_id"]).groupBy("path", F.col("child_id").alias("node_id")).agg(
        F.sort_array(F.collect_list("info")).alias("chain"))
    return ex.join(chains, ["path", "node_id"], "left").select(
        "path", "node_id", "ref_id", "executable_type", "object_name", "direct", "ancestor_ids",
        F.coalesce("chain", F.array().cast(chains.schema["chain"].dataType)).alias("chain"))


def activity_tree(nodes: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Per package, its top-level tasks, sequences and package calls in preorder.

    A direct child of the root's Executables is a node at depth 1 whatever its
    type.  Below a node, direct children that are sequences (recursed) or
    package calls (leaves) are nodes; anything else, and all below it, is left
    out.  Document order is preorder, so ranking nodes by node id gives the
    flattened tree.
    """
    c = _executable_chains(nodes)
    k = F.size("chain")
    root = F.col("chain")[0]
    links_direct = F.forall(F.slice("chain", 2, F.greatest(k - 1, F.lit(1))), lambda x: x["direct"])
    inner_sequences = F.forall(F.slice("chain", 3, F.greatest(k - 2, F.lit(1))), lambda x: x["type"] == SEQUENCE_TYPE)
    at_top = (k == 1) & (root["id"] == 0) & F.col("direct")
    below = (k >= 2) & (root["id"] == 0) & F.col("direct") & links_direct & \
        F.when(k > 2, inner_sequences).otherwise(F.lit(True)) & \
        F.col("executable_type").isin(SEQUENCE_TYPE, PACKAGE_CALL_TYPE)
    chosen = c.filter(at_top | below)
    is_activity = (k == 1) | (F.col("executable_type") == SEQUENCE_TYPE)
    parent = F.element_at("chain", -1)
    order = Window.partitionBy("path").orderBy("node_id")
    rows = chosen.select(
        "path",
        (F.row_number().over(order) - 1).cast("long").alias("pos"),
        root["name"].alias("package_name"),
        k.cast("int").alias("depth"),
        F.when(is_activity, F.lit("activity")).otherwise(F.lit("package")).alias("kind"),
        F.when(is_activity, F.col("ref_id")).otherwise(F.col("object_name")).alias("label"),
        F.when(k >= 2, parent["ref"]).alias("parent_label"),
        F.col("ref_id").alias("_ref"),
    )
    p = predecessors.select("path", F.col("ref_id").alias("_ref"), F.col("depends_on").alias("_dep"))
    return rows.join(p, ["path", "_ref"], "left").select(
        "path", "pos", "package_name", "depth", "kind", "label", "parent_label",
        F.when(F.col("kind") == "activity", F.col("_dep")).alias("depends_on"))


def dag_levels(vertices: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Level of each vertex in a dependency order, NULL on or behind a cycle.

    ``vertices`` has ``keys`` + ``node``; ``edges`` has ``keys`` + ``node`` +
    ``pred`` with every ``pred`` a vertex.  A vertex without predecessors is
    level 0, otherwise 1 + the greatest level of its predecessors.  Each round
    settles the vertices whose predecessors are all settled; the rounds stop
    when none is found, so members of cycles and what depends on them stay NULL.
    """
    k = keys + ["node"]
    e = checkpoint_round(edges.select(*keys, "node", "pred").distinct())
    v = vertices.select(*k).distinct()
    done = checkpoint_round(v.join(e.select(*k), k, "left_anti").withColumn("level", F.lit(0)))
    while True:
        open_edges = e.join(done.select(*k), k, "left_anti")
        settled = done.select(*keys, F.col("node").alias("pred"), F.col("level").alias("_pl"))
        ready = open_edges.join(settled, keys + ["pred"], "left").groupBy(*k).agg(
            F.count_if(F.col("_pl").isNull()).alias("_missing"), F.max("_pl").alias("_mx"))
        new = checkpoint_round(ready.filter(F.col("_missing") == 0).select(*k, (F.col("_mx") + 1).alias("level")))
        if new.isEmpty():
            break
        # Both pieces are checkpoints, so the plan stays one union deep per round.
        done = done.unionByName(new)
    return v.join(done, k, "left")


# Stands for a predecessor that is NULL; XML text cannot contain NUL.
_UNKNOWN_TASK = "\u0000unknown"


def execution_stages(execs: DataFrame, edges: DataFrame) -> DataFrame:
    """Stage of each non-root task: how many waits lie before it in precedence order.

    Predecessors that name no task count as stage 0, so a task waiting only on
    them is stage 1.  Tasks on a precedence cycle, or behind one, get NULL.
    Precedence never crosses a package, so the tasks and edges of each package
    are grouped by path and ordered in one pass (a topological sort) inside
    the task that holds them; no group is larger than its document.
    """
    tasks = execs.filter((F.col("depth") > 0) & F.col("ref_id").isNotNull()).select(
        "path", F.col("ref_id").alias("node"), F.lit(None).cast("string").alias("pred")).distinct()
    e = edges.filter(F.col("to_ref").isNotNull()).select(
        "path", F.col("to_ref").alias("node"),
        F.coalesce(F.col("from_ref"), F.lit(_UNKNOWN_TASK)).alias("pred"))
    e = e.join(tasks.select("path", "node"), ["path", "node"], "left_semi").distinct()
    return tasks.unionByName(e).groupBy("path").applyInPandas(
        package_stages, "path string, ref_id string, stage int")


def package_run_order(nodes: DataFrame) -> DataFrame:
    """Pairs of package calls in one package of which the second waits for the first, with the packages they name.

    A call waits if constraints lead to it, or to a container around it, from the
    other or a container around that.  Element ids number a document in order, so what a
    container holds is a range of ids.  Only packages with two calls or more are looked at,
    each in one task.
    """
    tasks = executable_nodes(nodes).filter(F.col("ref_id").isNotNull()).join(
        nodes.select("path", "node_id", "last_id"), ["path", "node_id"])
    first = tasks.groupBy("path", "ref_id").agg(F.min(F.struct("node_id", "last_id", "executable_type")).alias("task"))
    first = first.select("path", F.col("ref_id").alias("ref"), "task.node_id", "task.last_id",
                         F.when(F.col("task.executable_type") == PACKAGE_CALL_TYPE, "call").otherwise("task").alias("kind"))
    calls = first.filter("kind = 'call'")
    callers = calls.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
    edges = precedence_edges(nodes).filter("from_ref IS NOT NULL AND to_ref IS NOT NULL").select(
        "path", F.col("from_ref").alias("ref"), F.lit("edge").alias("kind"), "to_ref").distinct()
    rows = first.unionByName(edges, allowMissingColumns=True).join(callers, "path", "left_semi")
    pairs = rows.groupBy("path").applyInPandas(waiting_calls, "path string, before_ref string, after_ref string")

    names = nodes.filter(F.col("tag") == "PackageName").groupBy("path", "owner_id").agg(F.min_by("text", "node_id").alias("package"))
    named = calls.join(names.withColumnRenamed("owner_id", "node_id"), ["path", "node_id"], "left")
    for end in ("before", "after"):
        pairs = pairs.join(named.select("path", F.col("ref").alias(f"{end}_ref"), F.col("package").alias(f"{end}_package")),
                           ["path", f"{end}_ref"])
    return pairs.select("path", "before_ref", "after_ref", "before_package", "after_package")


def dangling_constraints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Constraints whose From or To is NULL or names no executable of the document."""
    refs = executable_nodes(nodes, include_event_handlers=True).filter(
        F.col("ref_id").isNotNull()).select("path", "ref_id").distinct()
    f = refs.select("path", F.col("ref_id").alias("from_ref"), F.lit(True).alias("_fok"))
    t = refs.select("path", F.col("ref_id").alias("to_ref"), F.lit(True).alias("_tok"))
    j = edges.join(f, ["path", "from_ref"], "left").join(t, ["path", "to_ref"], "left")
    bad_from = F.col("_fok").isNull()
    bad_to = F.col("_tok").isNull()
    return j.filter(bad_from | bad_to).select(
        "path", "pos",
        F.when(bad_from & bad_to, "both").when(bad_from, "from").otherwise("to").alias("bad_end"))
